"""The tree of conversation beginnings: which conversations share their first turns, and what sharing would save.

A node stands for the first ``depth`` turns of all conversations that begin with them. Conversations with equal turns
are put together first. Then the tree is peeled from its deepest nodes: those that end at a depth meet the nodes that
were left from below, equal ones become one, its figures are final, it loses its last turn and is grouped again.

Conversations are dealt in the order of their turns, so those with a common beginning lie side by side, and every range
is peeled on its own. Only the beginnings of a range's first and last conversation can go on in its neighbours. These
few nodes stay open and are peeled again, over ever fewer ranges, until one is left. So neither the root nor a beginning
that most conversations share meets in one task, and a very long conversation costs no further jobs.

Odd input: turns with equal numbers are ordered by role and text, a null number comes first, null roles and texts count
as empty, repeated turns stay, rows without ``conv_id`` are ignored, an empty table gives no nodes. A conversation
is held whole by one task, and the square of its number of turns bounds what an open end takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import settle

#: Neighbouring ids whose conversations are put together at once, and about how many rows one range holds.
ID_BLOCK, RANGE_ROWS = 65_536, 10_000
#: How many ranges become one when open ends are peeled again, and copies of what is looked up for a node with many children.
RANGES_MERGED, COPIES = 16, 16

_PATH = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("chars", pa.int64())]))
_FIGURES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PEELED = f"depth long, a long, b long, up_a long, up_b long, parent_conv_id long, {_NODE}, path array<struct<a: long, b: long, chars: long>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its roles and texts in order, from one row per turn."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turn = F.struct("turn", text("role"), text("text"))
    listed = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn), _null_first).alias("turns"))
    return listed.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _null_first(x, y):
    rank = lambda t: F.struct(t["turn"].isNotNull(), t["turn"], t["role"], t["text"])
    return F.when(rank(x) < rank(y), -1).when(rank(x) > rank(y), 1).otherwise(0)


def _ends(conversations: DataFrame) -> DataFrame:
    """One row per distinct conversation: its ``path`` of prefix ids, how many there are and a digest of their ids."""
    seen = F.transform("turns", lambda t: F.struct(F.xxhash64(t["role"], t["text"]).alias("a"), F.xxhash64(F.lit(1), t["text"], t["role"]).alias("b"),
                                                   F.length(t["text"]).cast("long").alias("chars")))
    prefix = lambda t, i: F.struct(F.xxhash64(F.slice("seen", 1, i + 1)).alias("a"), F.xxhash64(F.lit(1), F.slice("seen", 1, i + 1)).alias("b"), t["chars"].alias("chars"))
    paths = conversations.select("conv_id", seen.alias("seen")).select("conv_id", F.transform("seen", prefix).alias("path"))
    last = F.get("path", F.size("path") - 1)
    blocks = (paths.groupBy(last["a"].alias("a"), last["b"].alias("b"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.first("path").alias("path"), F.array_sort(F.collect_list("conv_id")).alias("ids")))
    rows = blocks.select("a", "b", "path", F.get("ids", F.lit(0)).alias("conv_id"), F.size("ids").cast("long").alias("n_convs"),
                         F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"), "block")
    return (rows.repartition("a", "b").sortWithinPartitions("a", "b", "block").drop("block")
            .mapInArrow(_whole_ends, f"{_NODE}, path array<struct<a: long, b: long, chars: long>>"))


def _whole_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the id blocks of each conversation together, reading one after the other."""
    import hashlib

    key, held = None, None

    def row() -> dict:
        path, conv_id, n, digest = held
        return {"conv_id": conv_id, "n_convs": n, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": digest.hexdigest(), "path": path}

    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 5 + [pa.string(), _PATH]
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip([*_FIGURES, "ends_sha256", "path"], kinds))))

    for part in batches:
        rows = []
        for a, b, path, conv_id, n, ids in zip(*[c.to_pylist() for c in part.columns]):
            if held and (a, b) == key:
                held[2] += n
                held[3].update(b"," + ids.encode())
                continue
            if held:
                rows.append(row())
            key, held = (a, b), [path, conv_id, n, hashlib.sha256(ids.encode())]
        yield batch(rows)
    if held:
        yield batch([row()])


def _peel(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Nodes of one range, whose rows come sorted by ``path``; what may go on in other ranges keeps its path."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    paths = rows["path"].chunk(0)
    begin = paths.offsets.to_numpy()
    size, begin = np.diff(begin), begin[:-1]
    a, b, chars = (np.append(paths.values.field(i).to_numpy(zero_copy_only=False), 0) for i in range(3))
    figures = {f: rows[f].to_numpy() for f in _FIGURES}
    digest = rows["ends_sha256"].combine_chunks()
    has_end = digest.is_valid().to_numpy(zero_copy_only=False)
    #: What is left from below: for each node a row that begins with it, and its figures.
    left = {f: np.zeros(0, np.int64) for f in ("row", *_FIGURES)}
    waiting: dict | None = None
    for depth in range(int(size.max()), -1, -1):
        own = np.flatnonzero(size == depth)
        row = np.concatenate((own, left["row"]))
        from_below = np.arange(len(row)) >= len(own)
        order = np.argsort(row, kind="stable")
        row, from_below = row[order], from_below[order]
        at = begin[row] + depth - 1 if depth else np.full(len(row), len(a) - 1)
        key_a, key_b = a[at], b[at]
        first = np.flatnonzero(np.concatenate(([True], (key_a[1:] != key_a[:-1]) | (key_b[1:] != key_b[:-1])))) if len(row) else np.zeros(0, int)
        group = np.zeros(len(row), int)
        group[first[1:]] = 1
        group = np.cumsum(group)
        merged = {f: np.concatenate((figures[f][own], left[f]))[order] for f in _FIGURES}
        merged["n_children"] = np.where(from_below, 1, merged["n_children"])
        node = {f: (np.minimum if f == "conv_id" else np.add).reduceat(v, first) if len(first) else v for f, v in merged.items()}
        ends = np.full(len(first), -1)
        ended = ~from_below & has_end[row]
        ends[group[ended]] = row[ended]
        node |= {"row": row[first], "a": key_a[first], "b": key_b[first], "ends": ends}
        open_ = np.zeros(len(first), bool)
        if not last:
            for edge in (0, len(size) - 1):
                if size[edge] >= depth:
                    i = begin[edge] + depth - 1 if depth else len(a) - 1
                    open_ |= (node["a"] == a[i]) & (node["b"] == b[i])
        if waiting is not None:
            up = group[from_below]
            yield _nodes(waiting, depth + 1, digest, node["a"][up], node["b"][up], np.where(open_[up], 0, node["conv_id"][up]), open_[up])
        if open_.any():
            yield _nodes({k: v[open_] for k, v in node.items()}, depth, digest, paths=paths)
        done = {k: v[~open_] for k, v in node.items()}
        text = chars[begin[done["row"]] + depth - 1] if depth else np.zeros(len(done["row"]), np.int64)
        done["saved_tokens"] = done["saved_tokens"] + (done["n_convs"] - 1) * text
        done["n_leaves"] = np.where(done["n_children"] == 0, 1, done["n_leaves"])
        waiting, left = done, {f: done[f] for f in ("row", *_FIGURES)}
    if len(waiting["row"]):
        none = np.zeros(len(waiting["row"]), np.int64)
        yield _nodes(waiting, 0, digest, none, none, none, none == 0)


def _nodes(node: dict, depth: int, digest: pa.Array, up_a=None, up_b=None, parent=None, unknown=None, paths: pa.Array | None = None) -> pa.RecordBatch:
    """Rows for some nodes of one depth; ``paths`` is given for those that stay open."""
    n = len(node["row"])
    none = lambda kind: pa.nulls(n, kind)
    known = paths is None
    long = pa.int64()
    path = none(_PATH)
    if not known:
        cut = np.arange(depth)
        starts = paths.offsets.to_numpy()[node["row"]]
        values = paths.values.take(pa.array((starts[:, None] + cut).ravel(), long))
        path = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * depth, pa.int32()), values)
    columns = {
        "depth": pa.array(np.full(n, depth), long), "a": pa.array(node["a"], long), "b": pa.array(node["b"], long),
        "up_a": pa.array(up_a, long) if known else none(long), "up_b": pa.array(up_b, long) if known else none(long),
        "parent_conv_id": pa.array(parent, long, mask=unknown) if known else none(long),
        **{f: pa.array(node[f], long) for f in _FIGURES},
        "ends_sha256": digest.take(pa.array(node["ends"], long, mask=node["ends"] < 0)), "path": path}
    return pa.RecordBatch.from_pydict(columns)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over conversations with ``conv_id`` (unique) and ``turns`` (role and text).

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent. ``n_convs`` counts members, ``n_children``
    the nodes one turn longer, ``n_leaves`` the childless nodes from here on. ``saved_tokens`` adds up, from here on, the
    code points of each node's last text that its other members repeat. ``ends_sha256`` is the digest of the ids of the
    conversations that end here, comma-joined in ascending order.
    """
    rows = settle(_ends(conversations))
    ranges = rows.count() // RANGE_ROWS + 1
    rounds = []
    while True:
        alone = ranges == 1
        dealt = rows.repartitionByRange(ranges, "path") if not alone else rows.coalesce(1)
        peeled = settle(dealt.sortWithinPartitions("path").mapInArrow(lambda batches: _peel(batches, alone), _PEELED))
        rounds.append(peeled.where("path IS NULL").drop("path"))
        if alone:
            break
        rows = peeled.where("path IS NOT NULL").select(*_FIGURES, "ends_sha256", "path")
        ranges = -(-ranges // RANGES_MERGED)
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES[1:], F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    nodes, late = rounds[0], rounds[0].limit(0)
    for later in rounds[1:]:
        nodes, late = nodes.union(later), late.union(later)
    found = nodes.where("parent_conv_id IS NOT NULL OR depth = 0").select(*columns)
    copies = late.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("found"),
                         F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    orphans = nodes.where("parent_conv_id IS NULL AND depth > 0").withColumn("copy", F.pmod(F.col("a"), F.lit(COPIES)).cast("int"))
    return found.union(orphans.join(copies, ["depth", "up_a", "up_b", "copy"]).withColumn("parent_conv_id", F.col("found")).select(*columns))
