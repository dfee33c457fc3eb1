"""Quality classifier: a linear-chain conditional random field labels every line good or bad.

Each line is described by its own statistics and those of the lines beside it. Lines take their document's
label for training. Forward-backward gives the probability that a line is good; the mean over a document's
lines, weighted by length, is calibrated into the document's score.

Odd input: a null or empty text has no lines and scores the share of good documents in the training rows;
repeated rows each get their own score; an empty table gives an empty result; without usable labels every
score is the prior. Only ``doc_id`` and ``text`` are read, so further columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm import textbytes
from meteoflow.llm.learning import calibrate, descend, labelled_sample, sigmoid

#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 4000
#: Documents that score at least this are predicted good.
GOOD_FROM = 0.3
_CLASSES = [textbytes.byte_class(x) for x in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "#*$%&<>@^~=+_\\", "!", "|", ".,;:?", "(){}[]\"'/")]
_CLASSES.append(np.arange(256) >= 128)


@dataclass(frozen=True)
class LineField:
    """Weights of the state "good" over line features, log transition weights, and the score's calibration."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    intercept: float
    prior: float


def describe(texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows, text index and byte length of every line with a word."""
    first, last, owner = texts.lines()
    kept = texts.count(textbytes.NOT_SPACE, first, last) > 0
    first, last, owner = first[kept], last[kept], owner[kept]
    n, size = len(first), (last - first).astype(np.float64)
    begin, end, _ = texts.words()
    hashes = texts.hashes(begin, end, fold_case=True)
    line = np.searchsorted(last, begin, side="right")
    words = np.maximum(np.bincount(line, minlength=n), 1)
    follows = np.bincount(line[1:][(hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])], minlength=n)
    order = np.lexsort((hashes, line))
    again = np.bincount(line[order][1:][(hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1])], minlength=n)
    own = [texts.count(c, first, last) / size for c in _CLASSES] + [follows / words, again / words]
    own = own + [np.sqrt(x) for x in own] + [np.log1p(words) / 5, size / words / 20, (words < 3).astype(float)]
    own = np.stack(own, axis=1) if n else np.zeros((0, 2 * (len(_CLASSES) + 2) + 3))
    inner = (owner[1:] == owner[:-1])[:, None] if n else np.zeros((0, 1), bool)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * inner, own[1:] * inner
    return np.hstack([own, before, after, np.ones((n, 1))]).astype(np.float32), owner, size


def _scaled(m: np.ndarray) -> np.ndarray:
    return m / m.max(axis=(1, 2), keepdims=True)


def marginals(good: np.ndarray, owner: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of states of a line and the one before it.

    Runs forward-backward for all texts at once as a doubling scan over 2 x 2 matrices. The matrix of a text's
    first line has equal rows, which makes everything before it irrelevant.
    """
    n = len(good)
    if not n:
        return np.zeros(0), np.zeros((0, 2, 2))
    starts = np.append(True, owner[1:] != owner[:-1])
    emit = np.exp(np.stack([-np.clip(good, -30, 30) / 2, np.clip(good, -30, 30) / 2], axis=1))
    step = _scaled(np.where(starts[:, None, None], 1.0, np.exp(transitions)) * emit[:, None, :])
    longest = int(np.diff(np.flatnonzero(np.append(starts, True))).max())
    ahead, back, d = step.copy(), step.copy(), 1
    while d < longest:
        ahead[d:] = _scaled(ahead[:-d] @ ahead[d:])
        back[:-d] = _scaled(back[:-d] @ back[d:])
        d *= 2
    alpha = ahead[:, 0, :]
    beta = np.ones((n, 2))
    beta[:-1] = back[1:].sum(axis=2)
    beta[:-1][starts[1:]] = 1.0
    both = alpha * beta
    pairs = np.zeros((n, 2, 2))
    pairs[1:] = alpha[:-1, :, None] * step[1:] * beta[1:, None, :]
    pairs[starts] = 0
    total = pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs / np.where(total == 0, 1, total)


def _document_score(p: np.ndarray, owner: np.ndarray, size: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Length-weighted share of good lines, and which texts have lines at all."""
    total = np.bincount(owner, size, n)
    return np.bincount(owner, size * p, n) / np.where(total == 0, 1, total), total > 0


def fit(documents: DataFrame, labels: DataFrame, where: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> LineField:
    """Train on a bounded sample of the label rows that ``where`` admits."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_pylist()
            for i, j, texts in textbytes.slices(batch.column("text")):
                rows, owner, size = describe(texts)
                cuts = np.searchsorted(owner, np.arange(texts.n + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(quality[i:j], pa.int32()), pa.array([rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([size[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["quality", "rows", "sizes"])

    table = labelled_sample(documents, labels, sample_rows, where).mapInArrow(
        lines, "quality int, rows binary, sizes binary").toArrow()
    truth = table["quality"].to_numpy().astype(np.float64)
    n = len(truth)
    width = describe(textbytes.Texts(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)))[0].shape[1]
    prior = float((truth.sum() + 1) / (n + 2)) if n else 0.5
    size = np.frombuffer(b"".join(table["sizes"].to_pylist()), np.float64)
    if not len(size):
        return LineField(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(prior / (1 - prior))), prior)
    x = np.frombuffer(b"".join(table["rows"].to_pylist()), np.float32).reshape(-1, width)
    owner = np.repeat(np.arange(n), [len(b) // 8 for b in table["sizes"].to_pylist()])
    y = truth[owner]
    inner = np.append(False, owner[1:] == owner[:-1])
    seen = np.array([[(inner & (y == 0)).sum(), 0], [0, (inner & (y == 1)).sum()]], float)

    def gradient(w: np.ndarray) -> np.ndarray:
        p, pairs = marginals(x @ w[:width].astype(np.float32), owner, w[width:].reshape(2, 2))
        return np.append(x.T @ (p - y).astype(np.float32), (pairs.sum(axis=0) - seen).ravel()) / len(y) + 1e-4 * w

    w = descend(gradient, np.zeros(width + 4), 150, 0.15)
    weights, transitions = w[:width], w[width:].reshape(2, 2)
    score, some = _document_score(marginals(x @ weights, owner, transitions)[0], owner, size, n)
    return LineField(weights, transitions, *calibrate(score[some], truth[some]), prior)


SCHEMA = "doc_id long, score double, n_lines long, n_bad_lines long"


def score(documents: DataFrame, model: LineField) -> DataFrame:
    """Calibrated quality of every document, with how many of its lines are more likely bad than good."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for i, j, texts in textbytes.slices(batch.column("text")):
                rows, owner, size = describe(texts)
                p, _ = marginals(rows @ m.weights, owner, m.transitions)
                mean, some = _document_score(p, owner, size, texts.n)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()),
                    pa.array(np.where(some, sigmoid(m.slope * mean + m.intercept), m.prior)),
                    pa.array(np.bincount(owner, minlength=texts.n), pa.int64()),
                    pa.array(np.bincount(owner, p < 0.5, texts.n).astype(np.int64))],
                    names=["doc_id", "score", "n_lines", "n_bad_lines"])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is never used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def classify(documents: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """Fit on the labels that are not held out, then score and predict every document."""
    model = fit(documents, labels, ~held_out())
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"),
        "n_lines", "n_bad_lines")
