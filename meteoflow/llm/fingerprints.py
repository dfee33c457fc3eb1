"""Fingerprints of texts whose size follows the text: every shingle hash below a fixed fraction of all values is kept.

Whether a hash is kept does not depend on the rest of the text. So the fingerprint of two texts together is the union of
theirs, and how much of a short text lies within a very long one can be told as well as how alike two texts are.
A shingle is a run of ``SHINGLE_WORDS`` words, or the whole text if it has fewer. A fingerprint is the kept hashes, 32
bits each, ascending, in base64.

Where no hash lies below the bound, the smallest one stands in. It is told by its size, and only keeps short texts apart.
Odd input: null, empty and blank texts have the empty fingerprint; two empty fingerprints are alike, an empty and
another one are not; repeated shingles count once; texts with equal words have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.textbytes import mix, slices, windows

SHINGLE_WORDS = 5
#: One in how many hashes is kept. Half of all web texts have under 300 words, which leaves them about 75.
ONE_IN = 4
_BOUND = 2 ** 32 // ONE_IN


def _encode(kept: np.ndarray) -> str:
    return base64.b64encode(kept.astype(">u4").tobytes()).decode("ascii")


def _decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u4")


def sketch(texts: pa.Array) -> list[str]:
    """The fingerprint of every text."""
    found = []
    for _, _, part in slices(texts):
        first, last, owner = part.words()
        words = part.hashes(first, last)
        hashes, at = windows(words, owner, SHINGLE_WORDS)
        of = owner[at]
        count = np.bincount(owner, minlength=part.n)
        short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
        begin = np.cumsum(count) - count
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = count[short] > k
            whole[more] = mix(whole[more] * np.uint64(0xA24BAED4963EE407) + words[begin[short[more]] + k])
        values = np.concatenate((hashes, whole)) >> np.uint64(32)
        of = np.concatenate((of, short))
        lowest = np.full(part.n, 2 ** 32, np.uint64)
        np.minimum.at(lowest, of, values)
        keep = (values < _BOUND) | (values == lowest[of])
        kept = np.unique((of[keep].astype(np.uint64) << np.uint64(32)) | values[keep])
        cuts = np.searchsorted(kept >> np.uint64(32), np.arange(part.n + 1))
        kept = kept.astype(np.uint32)
        found += [_encode(kept[i:j]) for i, j in zip(cuts, cuts[1:])]
    return found


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column."""
    return pa.array(sketch(texts), pa.string())


def _share(of: Callable[[int, int, int], float]) -> Callable[[pd.Series, pd.Series], pd.Series]:
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: str | None, b: str | None) -> float:
            if (a or "") == (b or ""):
                return 1.0
            x, y = _decode(a), _decode(b)
            return of(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))

        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype="float64")

    return compare


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How much of what two texts hold together they share, from their fingerprints: 0 to 1."""
    return _share(lambda both, x, y: both / (x + y - both))(left, right)


@F.pandas_udf(T.DoubleType())
def containment(part: pd.Series, whole: pd.Series) -> pd.Series:
    """How much of one text lies within another, from their fingerprints: 0 to 1."""
    return _share(lambda both, x, y: both / x if x else 1.0)(part, whole)


@F.pandas_udf(T.StringType())
def together(left: pd.Series, right: pd.Series) -> pd.Series:
    """The fingerprint of two texts taken together, from theirs."""
    def one(a: str | None, b: str | None) -> str:
        values = np.union1d(_decode(a), _decode(b))
        kept = values[values < _BOUND]
        return _encode(kept if len(kept) else values[:1])

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype="object")
