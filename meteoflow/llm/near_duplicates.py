"""MinHash near-duplicates: bottom-k sketches from one hash function, inverted lists, exact confirmation.

A document is the set of its distinct word shingles. Equal sets are merged first. Each remaining set keeps its
``SKETCH`` smallest shingle hashes. Inverted lists over the rarest retained values propose pairs, the sketch of
the pair's union estimates their similarity, and the full sets decide.

Long lists never turn into all their pairs. First every member meets the list's smallest document, and what that
links becomes one component. Lists that still hold several components are then compared in blocks of bounded size,
which give back connections, at most one for each member of a block, and no pairs.

Odd input: null, empty and blank texts have an empty set and are linked with nothing; texts shorter than a
shingle are one shingle; repeated texts link with each other; an empty table gives an empty result. Only
``doc_id`` (unique, not null) and ``text`` are read, so further columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm import textbytes
from meteoflow.llm.blocks import block_pairs, lowest_reachable, runs, spans
from meteoflow.llm.components import components, settle

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Hashes that a sketch retains.
SKETCH = 32
#: Two sets of 80 % similarity share this many retained values, but for about one pair in a million.
SURE_SHARED = 14
#: Pairs go to the full comparison unless their estimate lies five standard errors below the threshold.
ESTIMATE_MARGIN = 0.35


def _shingle_sets(texts: textbytes.Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, as positive 63-bit numbers."""
    first, last, owner = texts.words()
    hashes = texts.hashes(first, last, fold_case=True)
    shingles, at = textbytes.windows(hashes, owner, size)
    shingles >>= np.uint64(1)
    words = np.searchsorted(owner, np.arange(texts.n + 1))
    cuts = np.searchsorted(at, words)
    for i in range(texts.n):
        own = shingles[cuts[i]:cuts[i + 1]]
        if not len(own):
            short = hashes[words[i]:words[i + 1]]
            own = textbytes.windows(short, np.zeros(len(short)), len(short))[0] >> np.uint64(1) if len(short) else own
        own = np.sort(own)
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def sketches(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, two 64-bit fingerprints of the whole set, and the retained hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in textbytes.slices(batch.column("text")):
                sizes, prints, kept = [], [], []
                for own in _shingle_sets(texts, shingle_words):
                    sizes.append(len(own))
                    prints.append((own.sum(dtype=np.uint64), textbytes.mix(own).sum(dtype=np.uint64)))
                    kept.append(own[:SKETCH])
                one, two = np.array(prints, np.uint64).reshape(-1, 2).astype(np.int64).T
                cuts = np.concatenate(([0], np.cumsum([len(x) for x in kept]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two),
                    pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(kept).astype(np.int64)))],
                    names=["doc_id", "n_shingles", "one", "two", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, one long, two long, sketch array<long>")


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """Whole shingle sets of the wanted ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in textbytes.slices(batch.column("text")):
                own = list(_shingle_sets(texts, shingle_words))
                cuts = np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()),
                    pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(own).astype(np.int64)))], names=["id", "shingles"])

    texts = documents.select("doc_id", "text").join(wanted.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    return texts.mapInArrow(run, "id long, shingles array<long>")


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose union sketch does not rule the threshold out."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("sketch").alias(f"{c}_sketch"), F.col("n_shingles").alias(f"{c}_n"))
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, F.lit(SKETCH))
    shared = F.size(F.array_intersect(union, F.array_intersect("a_sketch", "b_sketch")))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * MIN_PERCENT)
            .where(shared >= (MIN_PERCENT / 100 - ESTIMATE_MARGIN) * F.size(union)).select("a", "b"))


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Pairs whose full sets reach the threshold."""
    side = lambda c: full.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
            .where(100 * F.col("both") >= MIN_PERCENT * (F.size("a_set") + F.size("b_set") - F.col("both"))).select("a", "b"))


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """``value`` and ``id``: each set under its rarest retained values, as many as a similar set cannot all miss."""
    entries = sets.select("id", "n_shingles", F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    needed = F.least(F.ceil(F.col("n_shingles") * MIN_PERCENT / 100), F.lit(SURE_SHARED))
    rare = (entries.join(shared, "value").groupBy("id", "n_shingles")
            .agg(F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("own"))
            .withColumn("room", (F.size("own") - needed + 1).cast("int")))
    return (rare.where("room > 0").select("id", F.explode(F.slice("own", F.lit(1), F.col("room"))).alias("e"))
            .select("id", "e.value"))


def _links_in_blocks(groups: DataFrame, full: DataFrame) -> DataFrame:
    """Links among the members of each group, reduced to one row for each member that gets connected."""
    order = ["group", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, order):
            ids, sets = table["id"].to_numpy(), table["shingles"].combine_chunks()
            own, component = table["block"].to_numpy(), table["component"].to_numpy()
            cuts = np.asarray(sets.offsets)
            values = np.asarray(sets.values)
            a, b = [], []
            for i, j in spans(table, order):
                linked = _linked(values[cuts[i]:cuts[j]], np.diff(cuts[i:j + 1]))
                linked |= component[i:j, None] == component[None, i:j]
                if len(set(own[i:j])) > 1:
                    linked &= own[i:j, None] != own[None, i:j]
                low = lowest_reachable(linked)
                a.append(ids[i:j])
                b.append(ids[i:j][low])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return block_pairs(groups.join(full, "id"), ["group"], "id").mapInArrow(run, "a long, b long")


def _linked(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of some sets, laid end to end, reach the threshold with each other."""
    n = len(sizes)
    order = np.argsort(values, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    column = np.cumsum(np.append(0, np.diff(values[order]) != 0))
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((n, 4096), np.float32)
        part[owner[i:j], column[i:j] - start] = 1
        both += part @ part.T
    return 100 * both >= MIN_PERCENT * (sizes[:, None] + sizes[None, :] - both)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked document) and ``kept`` of every document."""
    every = settle(sketches(documents, shingle_words))
    same = ["n_shingles", "one", "two"]
    sets = settle(every.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")))
    lists = settle(_inverted_lists(sets))

    hubs = lists.groupBy("value").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("value", "b")
    members = settle(lists.join(hubs, "value"))
    full = settle(_full_sets(documents, members.select("id").distinct(), shingle_words))
    first = members.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    linked = settle(_confirmed(_likely(first, sets), full))
    found = components(linked)

    placed = settle(members.join(found, "id", "left").select("value", "id", F.coalesce("component", "id").alias("component")))
    sizes = placed.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("value").agg(F.max_by("component", F.struct("n", -F.col("component"))).alias("group"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").select("value", "group"))
    groups = placed.join(mixed, "value").select("group", "id", "component").distinct()
    late = settle(_links_in_blocks(groups, full))
    found = components(linked.union(late))
    classes = sets.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (every.join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
