"""Small pieces shared by the trained filters: labelled samples, gradient steps and probability calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, where: Column | None = None) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of their id.

    ``where`` restricts the label rows that may be used. Documents without a label, and labels without a
    document or with a null quality, are left out. Columns: ``text``, ``quality``.
    """
    wanted = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        wanted = wanted.where(where)
    chosen = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "quality")
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", F.col("quality").cast("int").alias("quality")))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adaptive-moment gradient descent with a rate that falls to zero."""
    w, m, v = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def calibrate(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into probabilities of label 1 (logistic calibration).

    With one class only, or no rows, the share of label 1 is returned for every score.
    """
    n, good = len(truth), float(truth.sum())
    prior = float(np.log((good + 1) / (n - good + 1)))
    if good in (0, n):
        return 0.0, prior
    target = np.where(truth == 1, (good + 1) / (good + 2), 1 / (n - good + 2))
    spread = float(scores.std()) or 1.0
    z = (scores - scores.mean()) / spread

    def gradient(w: np.ndarray) -> np.ndarray:
        off = sigmoid(w[0] * z + w[1]) - target
        return np.array([(off * z).mean(), off.mean()])

    slope, shift = descend(gradient, np.array([1.0, prior]), 400, 0.1)
    slope = max(slope, 1e-6) / spread
    return float(slope), float(shift - slope * scores.mean())
