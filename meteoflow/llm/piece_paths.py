"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The model compiles into three parts: the normaliser (spaces become piece marks, one is put in front), the pieces,
and byte fallback for characters without a piece. Composed with an input they form a lattice whose arcs are pieces.
In a merge-trained model the weight of an arc depends on the piece before it: zero if merging the two texts alone
gives back exactly these two pieces, infinite otherwise. One path has a finite weight, and it is the encoding that
the merges produce. No piece reaches across the start of a word or joins punctuation with letters, so such parts are solved one by
one and remembered.

Odd input: null and empty texts have no pieces; a text that holds the piece mark itself decodes it to a space; repeated texts repeat their result; an
empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 400_000
_NORMAL, _BYTE = 1, 6


class PieceTransducer:
    """A compiled model. Merge-trained models without a character map are supported."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only merge-trained models with the identity normaliser are supported")
        self.prefix = MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.score = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece reaches across the start of a word")
        # Every beginning of a piece leads on; the id is -1 where no piece ends.
        self.arcs = {p[:k]: -1 for p in self.ids for k in range(1, len(p))} | self.ids
        self.words: dict[str, list[int]] = {}
        self.follows: dict[int, bool] = {}
        signs = "".join(map(re.escape, self._joined_with(".")))
        self.split = re.compile(f"{MARK}*[{signs}]+|{MARK}*[^{signs}{MARK}]+|{MARK}+").findall

    def _joined_with(self, sign: str) -> set[str]:
        """Characters that pieces connect with a sign, directly or through others; no piece joins these with the rest."""
        beside: dict[str, set[str]] = {}
        for piece in self.ids:
            for a, b in zip(piece, piece[1:]):
                if MARK not in (a, b):
                    beside.setdefault(a, set()).add(b)
                    beside.setdefault(b, set()).add(a)
        found, new = {sign}, {sign}
        while new:
            new = {b for a in new for b in beside.get(a, ())} - found
            found |= new
        return found

    def _merged(self, text: str) -> list[str]:
        """What repeated merging of the best-scored neighbours makes of a text, the leftmost first among equals."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        merges: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                both = parts[i] + parts[after[i]]
                piece = self.ids.get(both)
                if piece is not None:
                    heapq.heappush(merges, (-self.score[piece], i, both))

        for i in range(len(parts)):
            offer(i)
        while merges:
            _, i, both = heapq.heappop(merges)
            j = after[i]
            if parts[i] is None or j < 0 or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _may_follow(self, before: int, piece: int) -> bool:
        a, b = self.pieces[before], self.pieces[piece]
        known = self.follows[before << 32 | piece] = self._merged(a + b) == [a, b]
        return known

    def _path(self, word: str) -> list[int]:
        """The one path of finite weight through the lattice of a word, searched by the longest arcs first."""
        n, arcs, follows = len(word), self.arcs, self.follows
        taken: list[int] = []
        waiting: list[list[tuple[int, int]]] = []
        at, before = 0, -1
        while True:
            options = []
            for end in range(at + 1, n + 1):
                piece = arcs.get(word[at:end])
                if piece is None:
                    break
                if piece >= 0:
                    options.append((piece, end))
            if at < n and word[at] not in self.ids:
                options.append((-2 - ord(word[at]), at + 1))
            while True:
                while not options:
                    options = waiting.pop()
                    taken.pop()
                    before = taken[-1] if taken else -1
                piece, end = options.pop()
                if before < 0 or piece < 0:
                    break
                fits = follows.get(before << 32 | piece)
                if self._may_follow(before, piece) if fits is None else fits:
                    break
            taken.append(piece)
            if end == n:
                break
            waiting.append(options)
            at, before = end, piece
        return [i for p in taken for i in ((p,) if p >= 0 else [self.bytes[b] for b in chr(-2 - p).encode()])]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self.words) > REMEMBERED:
            self.words.clear()
        out: list[int] = []
        for word in self.split(self.prefix + text.replace(" ", MARK)):
            path = self.words.get(word)
            if path is None:
                blank = len(word) - len(word.lstrip(MARK))
                path = self.words[word] = self._blanks(word) if blank > 1 else self._path(word)
            out += path
        return out

    def _blanks(self, word: str) -> list[int]:
        """Runs of marks merge by equal scores, where the order of merges decides and no local weight can."""
        return [i for part in self._merged(word) for i in ([self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()])]

    def decode(self, ids: list[int]) -> str:
        data = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids)
        return data.decode("utf-8", "replace").replace(MARK, " ")[len(self.prefix):]


@lru_cache(maxsize=1)
def _compiled(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the piece ids of the whole text, and ``round_trip``: whether they decode to exactly that text."""
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [transducer.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                                                  pa.array([transducer.decode(x) == t for x, t in zip(ids, texts)])], names=["doc_id", "ids", "round_trip"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, round_trip boolean")
