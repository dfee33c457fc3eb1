import re

from meteoflow.llm import line_field, ngram_quality


def labelled(spark, documents, prose):
    """Made-up labelled rows: prose is good, the same with signs after every word is bad."""
    good = [prose(i, 60) for i in range(60)]
    bad = [re.sub(r"(\w+)", r"\1$$$", prose(100 + i, 60)) for i in range(60)]
    return documents(good + bad), spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")


def statistics(text):
    """The fixed statistics, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_statistics_and_verdicts(spark, documents, prose):
    known, labels = labelled(spark, documents, prose)
    model = ngram_quality.fit(known, labels)
    texts = [None, "", " \n\t ", "é ü ß", prose(1, 80), prose(1, 80), "a b c d e " * 30, "x|y\nx|y\n\nx|y #*$", prose(500, 3000), "$$$ " + prose(7, 50).replace(" ", "$$$ ")]
    got = {r["doc_id"]: r for r in ngram_quality.judge(documents(texts), model).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = statistics(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert [got[i]["kept"] for i in (0, 1, 4, 5, 6, 8, 9)] == [False, False, True, True, False, True, False]
    assert ngram_quality.judge(documents([]), model).count() == 0


def test_without_labels_only_the_base_rules_decide(spark, documents, prose):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in ngram_quality.filter_quality(documents([prose(1, 50), "few words"]), none).collect()] == [True, False]
    assert {r["score"] for r in line_field.classify(documents([prose(1, 50), None]), none).collect()} == {0.5}


def test_line_classifier_on_held_out_rows(spark, documents, prose):
    known, labels = labelled(spark, documents, prose)
    rows = {r["doc_id"]: r for r in line_field.classify(known, labels).collect()}
    held = [i for i in rows if rows[i]["held_out"]]
    assert held and all(rows[i]["predicted"] == int(i < 60) and 0 <= rows[i]["score"] <= 1 for i in held)
    model = line_field.fit(known, labels)
    odd = {r["doc_id"]: r for r in line_field.score(documents([None, "", "\n \n", prose(3, 5000, 3)]), model).collect()}
    assert odd[0]["score"] == odd[1]["score"] == odd[2]["score"] == model.prior and odd[3]["score"] > 0.5
