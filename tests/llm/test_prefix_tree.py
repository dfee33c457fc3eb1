import hashlib
import random

import pytest

from meteoflow.llm import prefix_tree

TURN = "conv_id long, turn int, role string, text string, path string, depth string"


def expected(rows):
    """Every prefix of every conversation, with its members and children."""
    turns = {}
    for c, n, role, text in rows:
        if c is not None:
            turns.setdefault(c, []).append((n is not None, n or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members, children = {}, {}
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    leaves, saved, nodes = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, [])
        leaves[p] = sum(leaves[q] for q in below) or 1
        saved[p] = sum(saved[q] for q in below) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(turns[c]) == len(p))
        nodes.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("range_rows, id_block", [(1, 3), (9, 1000)])
def test_nodes_equal_all_prefixes(spark, monkeypatch, range_rows, id_block):
    monkeypatch.setattr(prefix_tree, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(prefix_tree, "ID_BLOCK", id_block)
    monkeypatch.setattr(prefix_tree, "RANGES_MERGED", 4)
    random_ = random.Random(5)
    # Made-up turns: few different ones, so that conversations share beginnings; a third are equal, one is very long.
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", random_.choice(["hi", "yes", "né"]) if n else "hello") for c in range(40) for n in range(random_.randint(1, 6))]
    rows += [(100 + c, n, "user", "the same question") for c in range(20) for n in range(3)]
    rows += [(-7, n, "user", "the same question" if n < 3 else f"part {n}") for n in range(120)]
    rows += [(200, None, None, None), (200, 1, "user", None), (200, 1, "user", "b"), (200, 1, "user", "a"), (200, 1, "user", "a"), (None, 0, "user", "nobody's"), (201, 0, "user", "x" * 50_000)]
    turns = prefix_tree.conversation_turns(spark.createDataFrame([r + ("", "") for r in rows], TURN))
    assert sorted([tuple(r) for r in prefix_tree.prefix_nodes(turns).collect()], key=str) == expected(rows)


def test_conversations_without_turns_and_no_conversations(spark):
    kind = "conv_id long, turns array<struct<role: string, text: string>>"
    nodes = prefix_tree.prefix_nodes(spark.createDataFrame([(4, []), (2, [])], kind)).collect()
    assert [tuple(n)[:7] for n in nodes] == [(2, 0, None, 2, 0, 1, 0)]
    assert nodes[0]["ends_sha256"] == hashlib.sha256(b"2,4").hexdigest()
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], kind)).count() == 0
