"""Vectorised views of an Arrow text column: words, lines and their hashes, straight from the UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters; a line ends at a line feed. Null
texts count as empty. Working memory is about sixty bytes per byte of text handled at once; ``slices`` keeps
that to a few megabytes of text unless one text alone is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20_240_117)
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def byte_class(characters: str) -> np.ndarray:
    """Lookup table: which bytes are one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


class Texts:
    """Some texts side by side in one byte array; text i is ``data[starts[i]:ends[i]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends, self.n = data, starts, ends, len(starts)

    def _split(self, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every run of true bytes; no run crosses from one text to the next."""
        before = np.concatenate(([False], solid[:-1]))
        before[self.starts[self.starts < len(solid)]] = False
        after = np.concatenate((solid[1:], [False]))
        after[self.ends[self.ends > 0] - 1] = False
        return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1

    def owner(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.ends, at, side="right")

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text index of every word."""
        first, last = self._split(~_SPACE[self.data])
        return first, last, self.owner(first)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text index of every line that has at least one byte."""
        first, last = self._split(self.data != 10)
        return first, last, self.owner(first)

    def hashes(self, first: np.ndarray, last: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; ``fold_case`` reads A-Z as a-z."""
        if not len(self.data):
            return np.zeros(len(first), np.uint64)
        total = np.zeros(len(self.data) + 1, np.uint64)
        values = (_FOLDED if fold_case else _VALUES)[self.data]
        np.cumsum(values * _power(_BASE, len(self.data)), out=total[1:])
        back = _power(_INVERSE, len(self.data) + 1)
        return mix((total[last] - total[first]) * back[first] + (last - first).astype(np.uint64))

    def count(self, table: np.ndarray, first: np.ndarray | None = None, last: np.ndarray | None = None) -> np.ndarray:
        """Bytes of a class in each range (in each text by default)."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return total[self.ends if last is None else last] - total[self.starts if first is None else first]


#: Bytes that begin a code point.
LEADING = np.array([b & 0xC0 != 0x80 for b in range(256)])
NOT_SPACE = ~_SPACE


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into consecutive row ranges (begin, end, texts) of about ``SLICE_BYTES`` each."""
    done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        n = len(chunk)
        offsets = np.frombuffer(chunk.buffers()[1], np.int64, n + 1 + chunk.offset)[chunk.offset:] if n else np.zeros(1, np.int64)
        data = np.frombuffer(chunk.buffers()[2], np.uint8) if n and chunk.buffers()[2] else np.zeros(0, np.uint8)
        i = 0
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
            j = min(j, n)
            own = offsets[i:j + 1] - offsets[i]
            yield done + i, done + j, Texts(data[offsets[i]:offsets[j]], own[:-1], own[1:])
            i = j
        done += n


def windows(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first-word index of every window of ``size`` consecutive words within one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(0xA24BAED4963EE407) + words[at + k])
    return h, at
