"""Secret scan: values assigned to credential names and long mixed strings are candidates, and a random forest removes
the false positives among them.

The forest looks at a candidate's length, character transitions, dictionary coverage, path-like parts and the words and
signs beside it. The dictionary is the words that most documents hold. The forest learns from labelled findings: those
of ``secret_examples``, in which credentials and harmless values stand in the same places, and strings of the corpus
that neither a credential name nor a published format goes with.

Odd input: null and empty texts have no findings and stay as they are; repeated texts give repeated findings; an
empty table gives an empty result. ``redact`` passes all columns but ``text`` through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm import textbytes
from meteoflow.llm.secret_examples import examples

MIN_LENGTH = 16
#: Findings of the corpus used for training, at most, labelled texts made for it, and words of the dictionary.
SAMPLE_FINDINGS, EXAMPLES, DICTIONARY_WORDS = 2000, 8000, 5000
SECRET_FROM = 0.5
REPLACEMENT = "[secret]"
TREES, DEPTH = 30, 9
_NEARBY = 32
_CANDIDATE = textbytes.byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-+/=.~")
_SIGN = textbytes.byte_class(":=")
_DIGIT = textbytes.byte_class("0123456789")
#: Words that name a credential.
_NAMES = re.compile(r"token|secret|passw|pwd|api[_-]?key|access[_-]?key|private|credential|auth|bearer", re.I)
#: Openings of published credential formats.
_FORMATS = re.compile(r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza|eyJ")
#: A credential name as a whole word or part of a name, up to where its value is assigned.
_ASSIGNED = re.compile(rb"(?:token|secret(?:[_-]?key)?|passw(?:or)?d|passphrase|pwd|(?:api|access|private)[_-]?key|credentials?|auth|bearer)"
                       rb"(?![a-z])[\w-]*[\"']?\s*$", re.I)
_SET = re.compile(r"[:=]+>?[ \t]*[\"']?$")
#: An assigned value: all between quotes, or up to white space, a quote, a tag or the next URL parameter.
_VALUE = re.compile(rb"""[:=]+>?[ \t]*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"'&<>]*[^\s"'&<>,;.]))""")
#: Runs of letters that may be words, a capital beginning a new one, and constants of programming languages.
_PARTS = re.compile(r"[A-Z]?[a-zà-ÿ]+|[A-Z]+(?![a-z])")
_CONSTANT = re.compile(r"(?:null|none|nil|true|false|undefined|str(?:ing)?|x+|\*+|[01])\W*$", re.I)


def _assigned(texts: textbytes.Texts) -> np.ndarray:
    """Begin and end of every value assigned to a credential name, in order and without overlap."""
    data, found, done = texts.data.tobytes(), [], 0
    signs = np.flatnonzero(_SIGN[texts.data])
    for at, owner in zip(signs.tolist(), texts.owner(signs).tolist()):
        if at >= done and _ASSIGNED.search(data[max(int(texts.starts[owner]), at - _NEARBY + 4):at]):
            value = _VALUE.match(data, at, int(texts.ends[owner]))
            if value and value[value.lastindex] != REPLACEMENT.encode():
                found.append(value.span(value.lastindex))
                done = found[-1][1]
    return np.array(found, np.int64).reshape(-1, 2)


def _candidates(texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text index of values assigned to credential names and of long runs with a digit.

    An equals sign belongs to a run only as padding at its end; elsewhere it parts a name from its value.
    """
    solid = _CANDIDATE[texts.data]
    first, last = texts._split(texts.data == ord("="))
    inner = last < texts.ends[texts.owner(first)]
    inner[inner] = solid[last[inner]]
    for a, b in zip(first[inner], last[inner]):
        solid[a:b] = False
    first, last = texts._split(solid)
    long = last - first >= MIN_LENGTH
    first, last = first[long], last[long]
    some = texts.count(_DIGIT, first, last) > 0
    first, last = first[some], last[some]
    given = _assigned(texts)
    apart = np.searchsorted(given[:, 1], first, side="right") == np.searchsorted(given[:, 0], last, side="left")
    first, last = np.concatenate((first[apart], given[:, 0])), np.concatenate((last[apart], given[:, 1]))
    order = np.argsort(first)
    return first[order], last[order], texts.owner(first[order])


def _describe(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    n = len(value)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    counts = np.bincount(list(value.encode("ascii", "replace")))
    share = counts[counts > 0] / n
    sign = _SET.search(before)
    name = sign and _ASSIGNED.search(before[:sign.start()].encode())
    signs = sign.group().strip(" \t\"'") if sign else ""
    lead = before[:sign.start()].rpartition("\n")[2] if sign else ""
    return [n, kinds.count(0) / n, kinds.count(1) / n, kinds.count(2) / n, kinds.count(3) / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            float(-(share * np.log2(share)).sum()), sum(c in "0123456789abcdefABCDEF" for c in value) / n,
            sum(len(w) for w in _PARTS.findall(value) if w.lower() in words) / n, value.count("/") + value.count("."), value.count("-") + value.count("_"),
            float(bool(_FORMATS.match(value))), float(bool(_NAMES.search(before))), float(bool(name)), float(signs == "="), float(signs == ":"), float(signs == "=="),
            float(before[-1:] in ("\"", "'") and after[:1] in ("\"", "'")), float(bool(_CONSTANT.match(value))), float(any(c in value for c in "(){}[]<>$")),
            float(" " in lead.strip()), float(after[:1] == " "), float(after[:1] in ("", "\n"))]


def findings(documents: DataFrame) -> DataFrame:
    """Every candidate: ``doc_id``, byte range, text, and the text before and after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in textbytes.slices(batch.column("text")):
                rows = [(o, *_cut(texts, a, b, o)) for a, b, o in zip(*_candidates(texts))]
                ids = batch.column("doc_id").slice(i, j - i).take(pa.array([r[0] for r in rows], pa.int64())).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([r[k] for r in rows], kind) for k, kind in (
                    (1, pa.int64()), (2, pa.int64()), (3, pa.string()), (4, pa.string()), (5, pa.string())))], names=_FINDING)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, end long, value string, before string, after string")


_FINDING = ["doc_id", "start", "end", "value", "before", "after"]


def _cut(texts: textbytes.Texts, a: int, b: int, owner: int) -> tuple[int, int, str, str, str]:
    begin, end = texts.starts[owner], texts.ends[owner]
    read = lambda i, j: texts.data[i:j].tobytes().decode("utf-8", "ignore")
    return int(a - begin), int(b - begin), read(a, b), read(max(begin, a - _NEARBY), a), read(b, min(end, b + _NEARBY))


def common_words(documents: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The words that most documents hold, in lower case."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-zà-ÿ]{3,}"), F.lit(0)))).alias("word")
    return [r["word"] for r in documents.select(words).groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: the feature and threshold of each node, in heap order, and the share of secrets at the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    words: frozenset[str]

    def probability(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """How likely each candidate, given with the text before and after it, is a secret."""
        x = np.array([_describe(*f, self.words) for f in found], float)
        total = np.zeros(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += value[node - (2**DEPTH - 1)]
        return total / len(self.feature)


def grow(x: np.ndarray, y: np.ndarray, words: frozenset[str]) -> Forest:
    """Random forest: bootstrap rows, a random third of the features at each node, splits by Gini impurity."""
    random = np.random.default_rng(7)
    inner = 2**DEPTH - 1
    feature, threshold, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    for t in range(TREES if len(y) else 0):
        rows = {0: random.integers(0, len(y), len(y))}
        for node in range(inner):
            own = rows.pop(node)
            best = (np.inf, 0, np.inf)
            if 0 < y[own].sum() < len(own):
                for f in random.choice(x.shape[1], x.shape[1] // 3 + 1, replace=False):
                    for cut in np.unique(np.quantile(x[own, f], np.linspace(0.05, 0.95, 12), method="lower")):
                        right = x[own, f] > cut
                        n, k = right.sum(), y[own][right].sum()
                        if 0 < n < len(own):
                            m, j = len(own) - n, y[own].sum() - k
                            best = min(best, (k * (n - k) / n + j * (m - j) / m, f, cut))
            feature[t, node], threshold[t, node] = best[1:]
            right = x[own, best[1]] > best[2]
            for child, part in ((2 * node + 1, own[~right]), (2 * node + 2, own[right])):
                part = part if len(part) else own
                if child < inner:
                    rows[child] = part
                else:
                    value[t, child - inner] = y[part].mean()
    return Forest(feature, threshold, value, words)


def labelled(texts: list[tuple[str, str | None]]) -> tuple[list[tuple[str, str, str]], list[bool]]:
    """The candidates in some texts, and whether each is the credential given beside its text."""
    found, label = [], []
    for _, _, part in textbytes.slices(pa.array([t for t, _ in texts])):
        for a, b, o in zip(*_candidates(part)):
            found.append(_cut(part, a, b, o)[2:])
            label.append(found[-1][0] == texts[o][1])
    return found, label


def learn(documents: DataFrame, sample: int = SAMPLE_FINDINGS) -> Forest:
    """Train for a corpus: its own words, and at most ``sample`` of its strings that are ordinary ones."""
    words = common_words(documents)
    found, label = labelled(examples(words, EXAMPLES, seed=1))
    ordinary = findings(documents).where(~F.col("before").rlike(f"(?i){_NAMES.pattern}") & ~F.col("value").rlike(f"^({_FORMATS.pattern})"))
    own = [tuple(r) for r in ordinary.orderBy(F.xxhash64("doc_id", "start", "value")).select("value", "before", "after").limit(sample).collect()]
    known = frozenset(words)
    return grow(np.array([_describe(*f, known) for f in found + own], float), np.array(label + [False] * len(own), float), known)


def scan(found: DataFrame, forest: Forest, secret_from: float = SECRET_FROM) -> DataFrame:
    """The findings that the forest takes for secrets, with their probability."""
    shared = found.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = shared.value.probability(list(zip(*[batch.column(c).to_pylist() for c in ("value", "before", "after")])))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _FINDING[:4]), pa.array(p)], names=[*_FINDING[:4], "probability"])

    return found.select(*_FINDING).mapInArrow(run, "doc_id long, start long, end long, value string, probability double").where(
        F.col("probability") >= secret_from)


def redact(documents: DataFrame, forest: Forest, secret_from: float = SECRET_FROM) -> DataFrame:
    """The documents with every secret replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            out = []
            for i, j, texts in textbytes.slices(batch.column(at)):
                own = batch.column(at).slice(i, j - i).to_pylist()
                first, last, owner = _candidates(texts)
                if len(first):
                    p = shared.value.probability([_cut(texts, a, b, o)[2:] for a, b, o in zip(first, last, owner)])
                    for o in np.unique(owner[p >= secret_from]):
                        text, end = [], texts.starts[o]
                        for k in np.flatnonzero((owner == o) & (p >= secret_from)):
                            text += [texts.data[end:first[k]].tobytes(), REPLACEMENT.encode()]
                            end = last[k]
                        own[o] = b"".join([*text, texts.data[end:texts.ends[o]].tobytes()]).decode()
                out += own
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
