import hashlib

import pytest

from meteoflow.llm import manifest

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, tree string, at string, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_and_ways(nodes):
    """Root of a tree, and the siblings on the way of each node, level by level."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    ways[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, members = [h(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in members[j]] for run in runs]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: root_and_ways([leaf(r) for r in own[s]]) for s in sources}
    root, tops = root_and_ways([trees[s][0] for s in sources])
    return sorted([(r[0], leaf(r), trees[s][0], root, way + top) for s, top in zip(sources, tops) for r, way in zip(own[s], trees[s][1])], key=str)


@pytest.mark.parametrize("levels", [1, 5])
def test_manifest_equals_a_tree_built_step_by_step(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "big" if i % 3 else f"s{i % 7}é", None if i % 5 else "en", i, f"text {i}\n" * (i % 4)) for i in range(0, 90, 2)]
    rows += [(1, None, None, None, None), (3, "", "en", 0, ""), (None, "big", "de", 4, "none"), (5, "lone", "de", 9000, "ü" * 9000)]
    rows += [(7, "twice", "en", 1, "b"), (7, "twice", "en", 1, "a"), (7, "twice", "en", 1, "a")]
    found = manifest.build_manifest(spark.createDataFrame([r + ("x", "y", "z") for r in rows], DOCUMENT), keep=("tree",))
    got = found.withColumn("folded", manifest.fold("leaf")).withColumn("sum", manifest.proof_digest()).collect()
    ways = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [(s["left"], s["right"]) for s in r["proof"]]) for r in got]
    assert sorted(ways, key=str) == expected(rows)
    assert all(r["folded"] == r["root"] and r["tree"] == "x" for r in got)
    assert all(r["sum"] == h(*[s["left"] + s["right"] for s in r["proof"]]) for r in got)


def test_manifest_of_one_and_of_no_document(spark):
    one = manifest.build_manifest(spark.createDataFrame([(1, "a", "en", 1, "x", "", "", "")], DOCUMENT)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == leaf((1, "a", "en", 1, "x")) and one["proof"] == []
    assert manifest.build_manifest(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_a_changed_text_does_not_fold_to_the_root(spark):
    documents = spark.createDataFrame([(i, "a", "en", 1, f"line\n{i}", "", "", "") for i in range(5)], DOCUMENT)
    from pyspark.sql import functions as F

    changed = documents.withColumn("changed", manifest.leaf_digest(F.replace("text", F.lit("\n"), F.lit(""))))
    found = manifest.build_manifest(changed, keep=("changed",))
    assert found.where(manifest.fold("changed") == F.col("root")).count() == 0
