"""Quality rules: fixed text statistics, then a calibrated n-gram classifier decides what is kept.

The classifier is a logistic regression over hashed word n-grams (one and two words) and three-byte character
n-grams. It is fitted on a bounded sample of labelled documents, calibrated on rows kept out of the fit, and
scores whole texts in Arrow batches.

Odd input: a null or empty text has no words, fails the base rules and is not kept; repeated rows each get
their own result; an empty table gives an empty result; without usable labels only the base rules decide.
Only ``doc_id`` and ``text`` of the documents are read, so further columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflow.llm import textbytes
from meteoflow.llm.learning import calibrate, descend, labelled_sample, sigmoid

#: Hash buckets of each n-gram family.
BUCKETS = 1 << 16
FAMILIES = 3
#: Labelled documents used for fitting, at most; every fourth of them calibrates.
SAMPLE_ROWS = 3000
#: Documents whose calibrated probability of good quality is below this are dropped.
KEEP_FROM = 0.15
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
_SYMBOLS = textbytes.byte_class("#*$%&|<>")
_WORD_START = textbytes.LEADING & textbytes.NOT_SPACE


@dataclass(frozen=True)
class NgramModel:
    """One weight per family and bucket, and the calibration of the summed score."""

    weights: np.ndarray
    slope: float
    intercept: float


def _grams(texts: textbytes.Texts, hashes: np.ndarray, owner: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text index of every n-gram, by family."""
    mask = np.uint64(BUCKETS - 1)
    pairs, at = textbytes.windows(hashes, owner, 2)
    d = texts.data.astype(np.uint32)
    triples = (((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(2654435761)) >> np.uint32(16)) & np.uint32(BUCKETS - 1)
    place = np.repeat(np.arange(texts.n), texts.ends - texts.starts)
    inside = place[:-2] == place[2:]
    return [((hashes & mask).astype(np.int64), owner), ((pairs & mask).astype(np.int64), owner[at]),
            (triples[inside].astype(np.int64), place[:-2][inside])]


def _shares(grams: np.ndarray, owner: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
    """Mean of the grams' values in every text, 0 without grams."""
    return np.bincount(owner, values[grams], n) / np.maximum(np.bincount(owner, minlength=n), 1)


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NgramModel:
    """Train on the labelled sample; its n-gram counts are gathered sparsely, never as texts."""
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for i, j, texts in textbytes.slices(batch.column("text")):
                first, last, owner = texts.words()
                keys, shares = [], []
                for k, (grams, own) in enumerate(_grams(texts, texts.hashes(first, last), owner)):
                    key, count = np.unique(own * BUCKETS + grams, return_counts=True)
                    total = np.bincount(own, minlength=texts.n)
                    keys.append((key // BUCKETS) * (FAMILIES * BUCKETS) + k * BUCKETS + key % BUCKETS)
                    shares.append(count / total[key // BUCKETS])
                key, share = np.concatenate(keys), np.concatenate(shares)
                order = np.argsort(key, kind="stable")
                key, share = key[order], share[order]
                cuts = np.searchsorted(key, np.arange(texts.n + 1) * (FAMILIES * BUCKETS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quality[i:j], pa.int32()),
                     pa.ListArray.from_arrays(cuts, pa.array((key % (FAMILIES * BUCKETS)).astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(share.astype(np.float32)))], names=["quality", "grams", "shares"])

    table = labelled_sample(documents, labels, sample_rows).mapInArrow(
        sparse, "quality int, grams array<int>, shares array<float>").toArrow().combine_chunks()
    truth = table["quality"].to_numpy().astype(np.float64)
    n, size = len(truth), FAMILIES * BUCKETS
    if not n:
        return NgramModel(np.zeros(size, np.float32), 0.0, 40.0)
    lengths = np.array([len(x) for x in table["grams"]])
    grams = np.concatenate([c.flatten().to_numpy() for c in table["grams"].chunks])
    shares = np.concatenate([c.flatten().to_numpy() for c in table["shares"].chunks]).astype(np.float64)
    row = np.repeat(np.arange(n), lengths)
    fitted = np.arange(n) % 4 != 0
    off_mask = fitted / max(fitted.sum(), 1)

    def gradient(w: np.ndarray) -> np.ndarray:
        z = np.bincount(row, w[grams] * shares, n) + w[size]
        off = (sigmoid(z) - truth) * off_mask
        return np.append(np.bincount(grams, off[row] * shares, size) + 1e-6 * w[:size], off.sum())

    w = descend(gradient, np.zeros(size + 1), 80, 0.4)
    score = np.bincount(row, w[grams] * shares, n)
    apart = ~fitted if n >= 40 else fitted | ~fitted
    slope, intercept = calibrate(score[apart], truth[apart])
    return NgramModel(w[:size].astype(np.float32), slope, intercept)


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, probability double")


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Words of each text inside a window that the text holds twice or more."""
    h, at = textbytes.windows(hashes, owner, REPEAT_WINDOW)
    key = textbytes.mix(h ^ textbytes.mix(owner[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(key) else at
    edge = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(hashes) + 1)[:len(hashes) + 1]
    return np.bincount(owner, np.cumsum(edge)[:len(hashes)] > 0, n).astype(np.int64)


def _repeated_lines(texts: textbytes.Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    first, last, owner = texts.lines()
    worded = texts.count(textbytes.NOT_SPACE, first, last) > 0
    first, last, owner = first[worded], last[worded], owner[worded]
    key = np.unique(np.stack([owner.astype(np.uint64), texts.hashes(first, last)]), axis=1)
    return np.bincount(owner, minlength=texts.n) - np.bincount(key[0].astype(np.int64), minlength=texts.n)


def judge(documents: DataFrame, model: NgramModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Statistics and verdict of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i, j, texts in textbytes.slices(batch.column("text")):
                first, last, owner = texts.words()
                hashes = texts.hashes(first, last)
                n_words = np.bincount(owner, minlength=texts.n)
                repeated = _repeated_words(hashes, owner, texts.n)
                z = sum(_shares(g, o, texts.n, model.weights[k * BUCKETS:(k + 1) * BUCKETS])
                        for k, (g, o) in enumerate(_grams(texts, hashes, owner)))
                probability = sigmoid(model.slope * z + model.intercept)
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()), *(pa.array(x, pa.int64()) for x in (
                        n_words, texts.count(_WORD_START), texts.count(_SYMBOLS), _repeated_lines(texts), repeated)),
                    pa.array(failed), pa.array(~failed & (probability >= keep_from)), pa.array(probability)],
                    names=[c.split()[0] for c in SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(score, SCHEMA)


def filter_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labels and judge every document."""
    return judge(documents, fit(documents, labels))
