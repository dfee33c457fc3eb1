import random
import re

import numpy as np

from meteoflow.llm import near_duplicates, repeated_passages, vector_codes
from meteoflow.llm.components import components


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 10), (7, 7), (2, 5), (None, 1)], "a long, b long")
    assert dict(components(edges).collect()) == {2: 2, 3: 2, 4: 2, 5: 2, 8: 8, 9: 8, 10: 8}


def linked(texts):
    """Component of every text by comparing all pairs of four-word shingle sets."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    return [len(s) for s in sets], label


def test_near_duplicates_equal_all_pairs(documents, prose):
    base = prose(1, 200).split(" ")
    texts = [None, "", "  ", "one two", "One TWO", "two one", prose(2, 100), prose(2, 100).upper()]
    for k in range(40):
        copy = list(base)
        for i in range(k // 4):
            copy[(37 * k + 11 * i) % len(copy)] = f"new{k}x{i}"
        texts.append(" ".join(copy))
    sizes, want = linked(texts)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(texts), 4).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["kept"] for i in range(len(texts))] == [i == c for i, c in enumerate(want)]
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_repeated_passages_keep_their_first_copy(documents, prose):
    passage, short = prose(1, 72), prose(2, 20)
    texts = [f"{prose(3, 60)}\n{passage}\n{short}", f"{short}\n{passage}\nthe end", None, "", prose(4, 100), prose(4, 100), passage + "\n" + prose(5, 12)]
    got = {r["doc_id"]: r["text"] for r in repeated_passages.drop_repeated_passages(documents(texts)).collect()}
    assert got == {0: texts[0], 1: f"{short}\nthe end", 2: None, 3: "", 4: texts[4], 5: "", 6: prose(5, 12)}
    assert repeated_passages.drop_repeated_passages(documents([])).count() == 0


def without_repeats(texts, size):
    """Every text without the word runs of ``size`` or more that occur earlier, as lists of words, by looking at all runs."""
    first, out = {}, []
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(w) - size + 1):
            doc, at = first.setdefault(tuple(w[s:s + size]), (i, s))
            if doc < i or at + size <= s:
                gone.update(range(s, s + size))
        out.append([x for k, x in enumerate(w) if k not in gone])
    return out


def test_repeated_passages_may_begin_and_end_inside_lines(documents, prose):
    flat = lambda seed, words: prose(seed, words, words)
    passage = flat(1, 50)
    texts = [f"{flat(2, 9)} {passage} {flat(3, 9)}", f"{flat(4, 9)} {passage} {flat(5, 9)}", f"{flat(6, 5)} {passage}\n{flat(7, 5)}",
             f" {passage} {flat(8, 5)}", f"{flat(9, 5)}\n{passage}", f"{flat(10, 9)} {passage.rsplit(' ', 1)[0]} {flat(11, 9)}"]
    got = {r["doc_id"]: (r["text"], r["removed_words"]) for r in repeated_passages.drop_repeated_passages(documents(texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{flat(4, 9)} {flat(5, 9)}", 50), 2: (f"{flat(6, 5)}\n{flat(7, 5)}", 50),
                   3: (f" {flat(8, 5)}", 50), 4: (flat(9, 5), 50), 5: (texts[5], 0)}


def test_repeated_passages_equal_all_runs(documents, prose):
    draw = random.Random(4)
    source = [prose(i, 300, 7 + i).split(" ") for i in range(6)]
    texts = [None, "a " * 200, "b " * 130 + "c", "\n".join(["one two three"] * 60), " \n" + prose(0, 120)]
    for _ in range(120):
        parts = [draw.choice(source) for _ in range(draw.randint(1, 5))]
        texts.append(" ".join(" ".join(p[(a := draw.randint(0, 200)):a + draw.randint(5, 120)]) for p in parts))
    got = {r["doc_id"]: r for r in repeated_passages.drop_repeated_passages(documents(texts)).collect()}
    want = without_repeats(texts, 50)
    assert [re.findall(r"[^\x20\x09-\x0D]+", got[i]["text"] or "") for i in range(len(texts))] == want
    assert all(got[i]["removed_words"] == len((t or "").split()) - len(want[i]) for i, t in enumerate(texts))


def test_marks_are_few(documents, prose):
    """Windows of 41 places share their smallest one with about twenty neighbours."""
    texts = documents([prose(i, 2000) for i in range(5)]).withColumnRenamed("doc_id", "_doc")
    assert 300 < repeated_passages._marks(texts, 50).count() < 700


def test_repeated_passages_with_columns_of_their_own_names(spark, prose):
    rows = [(i, prose(1, 60), 5, "d", "s", "l") for i in range(2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, removed_words int, _doc string, spans string, left string")
    got = repeated_passages.drop_repeated_passages(documents).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"], r["removed_words"], r["_doc"], r["spans"], r["left"]) for r in got] == [(0, prose(1, 60), 0, "d", "s", "l"), (1, "", 60, "d", "s", "l")]


def test_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centre = random.standard_normal((6, 24))
    rows = [(i, (centre[i % 6] + random.standard_normal(24) * 0.08).astype(np.float32).tolist(), i % 2) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, rows[0][1], None), (242, None, 0), (243, [0.0] * 24, 0), (244, [float("nan")] * 24, 0), (245, [None] * 24, 0), (246, [1.0], 0), (247, [], 0)]
    got = {r["vec_id"]: r for r in vector_codes.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:241]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:241]])
    want = ((x @ x.T >= 0.98) & (label[:, None] == label[None])).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(241)])
    assert len(got) == len(rows) and want.sum() > 1000 and (found <= want).all() and found.sum() >= 0.995 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(241, 248)) and got[240]["component_id"] == 0
