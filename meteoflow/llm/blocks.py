"""Comparing the members of large groups block by block, so that no group ever sits in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group that one block holds, about.
BLOCK_ROWS = 512


def block_pairs(rows: DataFrame, key: list[str], member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal each group's rows over pairs of blocks, sorted so that ``runs`` can read one pair after the other.

    Groups of one row are left out. Every two members of a group meet in exactly one pair of blocks, given by the
    added columns ``low`` and ``high``; ``block`` is the row's own. Members with equal blocks meet where both are equal.
    """
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    count = F.ceil(F.col("members") / block_rows).cast("int")
    dealt = (rows.join(counts, key).withColumn("block", F.pmod(F.xxhash64(member), count).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("members", "other"))
    order = [*key, "low", "high"]
    return dealt.repartition(*order).sortWithinPartitions(*order)


def runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Whole runs of equal ``key`` from sorted batches; several small runs come together in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = _changes(batch, key)
        if held and all(held[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in key):
            if not len(cuts):
                held.append(batch)
                continue
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[0])])
            held, batch, cuts = [], batch.slice(cuts[0]), cuts - cuts[0]
            cuts = cuts[1:]
        elif held:
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([batch.slice(0, cuts[-1])])
            batch = batch.slice(cuts[-1])
        held = [batch]
    if held:
        yield pa.Table.from_batches(held)


def _changes(batch: pa.RecordBatch | pa.Table, key: list[str]) -> np.ndarray:
    """Rows whose key differs from that of the row before."""
    differs = np.zeros(max(batch.num_rows - 1, 0), bool)
    for k in key:
        values = batch.column(k).to_numpy() if isinstance(batch, pa.Table) else batch.column(k).to_numpy(zero_copy_only=False)
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def spans(table: pa.Table, key: list[str]) -> list[tuple[int, int]]:
    """Begin and end of each run of equal ``key`` in a table of whole runs."""
    cuts = [0, *_changes(table, key).tolist(), table.num_rows]
    return list(zip(cuts, cuts[1:]))


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the smallest index that links lead to."""
    label = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new
