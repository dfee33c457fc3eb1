"""Near-duplicate vectors by randomly rotated binary codes.

Vectors are scaled to length one and rotated at random; the signs are the code. With the stored correction factor
a code gives an unbiased estimate of an inner product, and the factor also bounds its error. Vectors with the same
label and the same bits in some band of the code meet in blocks. Pairs whose upper bound reaches the threshold are
computed again in double precision, and that value alone decides. The number of bits in a band grows with the
logarithm of the row count and the number of bands with it, so that a pair right at the threshold is missed about
twice in ten thousand times and closer pairs hardly ever.

Equal vectors are merged first. Blocks give back counts and connections, at most one row for each vector.

Odd input: vectors that are null, empty, zero or hold a null or non-finite component, and rows with a null label,
link with nothing; repeated vectors link with each other; vectors of different lengths never link; an empty table
gives an empty result. ``vec_id`` is unique and not null; other columns than the three named ones are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.blocks import block_pairs, lowest_reachable, runs, spans
from meteoflow.llm.components import components, settle

MIN_COSINE = 0.98
#: Share of pairs right at the threshold that no band may bring together.
MISSED = 0.0002
#: Standard errors between an estimate and its upper bound.
BOUND = 4.0


def band_plan(rows: int) -> tuple[int, int]:
    """Bits of a band and number of bands for so many vectors."""
    bits = max(8, math.ceil(math.log2(max(rows, 2))) + 2)
    alike = (1 - math.acos(MIN_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - alike))


@lru_cache(maxsize=4)
def rotations(size: int, bits: int) -> np.ndarray:
    """At least ``bits`` code directions: orthogonal matrices side by side, the same on every worker."""
    random = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-bits // size))])


def _encode(unit: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Signs (one column for each direction) and correction factors: each vector's product with its own code."""
    turned = unit @ rotations(unit.shape[1], bits)
    return turned > 0, np.abs(turned).sum(axis=1) / turned.shape[1] * math.sqrt(unit.shape[1])


def _unit(flat: np.ndarray, n: int) -> np.ndarray:
    x = flat.astype(np.float64).reshape(n, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _banded(vectors: DataFrame, bits: int, bands: int) -> DataFrame:
    """One row for each vector and band, with the band's bits as ``bucket``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.diff(np.asarray(lists.offsets))
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                code, _ = _encode(_unit(part.column("embedding").flatten().to_numpy(), part.num_rows), bits * bands)
                keys = code[:, :bits * bands].reshape(len(code), bands, bits) @ weight
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, bands)), pa.array(np.tile(np.arange(bands, dtype=np.int32), len(ids))), pa.array(keys.ravel()),
                    pa.array(np.repeat(sizes[sizes == size].astype(np.int32), bands))], names=["id", "band", "bucket", "size"])

    return vectors.select("id", "embedding").mapInArrow(run, "id long, band int, bucket long, size int")


def _links(unit: np.ndarray, code: np.ndarray, factor: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which vectors of a pair of blocks link: estimates first, exact products where the bound leaves it open."""
    signs = np.where(code, 1.0, -1.0)
    size, width = unit.shape[1], code.shape[1]
    estimate = (signs @ (unit @ rotations(size, width)).T) * math.sqrt(size) / width / factor[:, None]
    error = BOUND * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(size - 1, 1))
    a, b = np.nonzero(np.triu(estimate + error[:, None] >= MIN_COSINE, 1))
    if len(set(own)) > 1:
        a, b = a[own[a] != own[b]], b[own[a] != own[b]]
    linked = np.zeros((len(unit), len(unit)), bool)
    for i in range(0, len(a), 1 << 16):
        p, q = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        near = np.einsum("ij,ij->i", unit[p], unit[q]) >= MIN_COSINE
        linked[p[near], q[near]] = True
    return linked | linked.T


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest linked id) and ``kept`` of every vector."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    fine = embeddings.where(usable).select("vec_id", "label", F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("embedding"))
    merged = settle(fine.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    bits, bands = band_plan(merged.count())
    placed = settle(_banded(merged, bits, bands).join(merged.select("id", "label"), "id"))
    key = ["label", "size", "band", "bucket"]
    crowded = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meeting = placed.join(crowded, key).join(merged.select("id", "embedding", "copies"), "id")
    order = [*key, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, order):
            ids, own, band, copies = (table[c].to_numpy() for c in ("id", "block", "band", "copies"))
            vectors = table["embedding"].combine_chunks()
            cuts, values = np.asarray(vectors.offsets), np.asarray(vectors.values)
            out = []
            for i, j in spans(table, order):
                unit = _unit(values[cuts[i]:cuts[j]], j - i)
                code, factor = _encode(unit, bits * bands)
                linked = _links(unit, code, factor, own[i:j])
                low = lowest_reachable(linked)
                a, b = np.nonzero(linked)
                earlier = (code[a, :bits * band[i]] == code[b, :bits * band[i]]).reshape(len(a), band[i], bits).all(axis=2).any(axis=1)
                links = np.bincount(a[~earlier], copies[i:j][b[~earlier]], j - i)
                some = (links > 0) | (low != np.arange(j - i))
                out.append((ids[i:j][some], ids[i:j][low][some], links[some].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["a", "b", "links"])

    found = settle(block_pairs(meeting, key, "id").mapInArrow(run, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    classes = (merged.join(counts, "id", "left").join(joined, "id", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = fine.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (embeddings.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
