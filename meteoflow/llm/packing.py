"""Packing token sequences by cutting-stock column generation.

Documents are cut into pieces of at most one sequence. A histogram of piece lengths, in steps of ``STEP`` tokens,
sets up a linear program over packing patterns; a knapsack dynamic program prices new patterns until no pattern
saves anything worth having. Whole repeats of the patterns, and a first-fit packing of what rounding leaves, are
then handed out: within each length the pieces are ranked, and the rank names the sequence.

The driver sees the histogram and the patterns, which the sequence length bounds, never the pieces.

Odd input: a null or empty text is the separator alone; repeated documents are packed like any others; an empty
table gives an empty result. Columns of the documents other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.components import settle

SEQUENCE_TOKENS = 1024
#: Lengths are rounded up to this many tokens for planning; a multiple of it must be the sequence length.
STEP = 8
SEPARATOR = 0
#: Planning stops when the patterns are proven to be this close to the least number of sequences.
GAP = 0.0005
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_values() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary in tokenizer JSON whose ids rise in merge order."""
    model, letters = json.loads(vocabulary), byte_values()
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: where they start, their length, and their ids as little-endian 32-bit numbers."""
    with open(tokenizer_file, "rb") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + separator
                total = len(ids) // 4
                rows += [(doc, at, min(sequence_tokens, total - at), ids[4 * at:4 * (at + sequence_tokens)], total)
                         for at in range(0, total, sequence_tokens)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                names=["doc_id", "start", "length", "ids", "doc_tokens"]) if rows else pa.RecordBatch.from_pylist([], _PIECE)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long")


_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    return load_encoder(vocabulary)


def _best_pattern(value: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable pattern, any number of each size, by dynamic programming over the room."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        best[r] = best[r - 1]
        if fits:
            total = best[r - sizes[:fits]] + value[:fits]
            i = int(total.argmax())
            if total[i] > best[r] + 1e-12:
                best[r], taken[r] = total[i], i
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= sizes[taken[r]]
    return float(best[room]), pattern


def plan(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns (how many of each size) with their repeats, which together hold every piece exactly once."""
    sizes = np.array(sorted(s for s, n in counts.items() if n))
    if not len(sizes):
        return []
    need = np.array([counts[s] for s in sizes], float)
    columns = np.diag((room // sizes).astype(float))
    amount = need / np.diag(columns)
    while True:
        price = np.linalg.solve(columns.T, np.ones(len(sizes)))
        worth, pattern = _best_pattern(price, sizes, room)
        if worth <= 1 + GAP:
            break
        step = np.linalg.solve(columns, pattern)
        limits = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(limits.argmin())
        amount = np.maximum(amount - limits[out] * step, 0)
        amount[out] = limits[out]
        columns[:, out] = pattern
    whole = np.floor(amount + 1e-9).astype(np.int64)
    packed = [(int(n), {int(s): int(k) for s, k in zip(sizes, columns[:, i]) if k}) for i, n in enumerate(whole) if n]
    left = need.astype(np.int64) - columns.astype(np.int64) @ whole
    while left.any():
        pattern, free = {}, room
        for i in range(len(sizes) - 1, -1, -1):
            k = int(min(left[i], free // sizes[i]))
            if k > 0:
                pattern[int(sizes[i])] = k
                left[i] -= k
                free -= k * int(sizes[i])
        packed.append((1, pattern))
    return packed


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``."""
    spark = pieces.sparkSession
    pieces = settle(pieces.withColumn("_size", F.ceil(F.col("length") / STEP).cast("int")))
    parts = pieces.withColumn("_part", F.spark_partition_id())
    tally = parts.groupBy("_size", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = tally.select("_size", "_part", (F.sum("_n").over(Window.partitionBy("_size").orderBy("_part")) - F.col("_n")).alias("_before"))
    counts = {r["_size"]: r["n"] for r in tally.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    rows, sequence, given = [], 0, dict.fromkeys(counts, 0)
    for repeats, pattern in plan(counts, sequence_tokens // STEP):
        for size, k in pattern.items():
            rows.append((size, given[size], given[size] + k * repeats, k, sequence))
            given[size] += k * repeats
        sequence += repeats
    slots = F.broadcast(spark.createDataFrame(rows, "_size int, _from long, _to long, _each int, _base long"))
    local = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("doc_id", "start")) - 1
    ranked = parts.withColumn("_rank", local).join(before, ["_size", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = (ranked.join(slots, "_size").where("_rank >= _from AND _rank < _to")
              .withColumn("sequence_id", F.col("_base") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return placed.withColumn("offset", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).select(
        *[c for c in pieces.columns if c != "_size"], "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack: every piece with its ids, sequence and place."""
    return pack(cut(documents, tokenizer_file, sequence_tokens), sequence_tokens)
