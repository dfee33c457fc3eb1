import pytest
from pyspark.sql import functions as F

from meteoflow.llm.fingerprints import containment, fingerprint, likeness, together


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    both = rows.select("i", fingerprint("a").alias("a"), fingerprint("b").alias("b"), fingerprint(F.concat_ws("\n", "a", "b")).alias("joined"))
    return both.select("*", likeness("a", "b").alias("like"), containment("a", "b").alias("within"), together("a", "b").alias("union")).orderBy("i").collect()


def test_estimates_follow_the_shingles(spark, prose):
    long, other = prose(1, 20_000), prose(2, 3000)
    pairs = [(prose(3, 3000), prose(3, 3000)[:9000] + other[:5000]), (other, long + "\n" + other), (other, long), (long, other)]
    for row, (a, b) in zip(compare(spark, pairs), pairs):
        a, b = shingles(a), shingles(b)
        assert row["like"] == pytest.approx(len(a & b) / len(a | b), abs=0.06)
        assert row["within"] == pytest.approx(len(a & b) / len(a), abs=0.06)


def test_short_empty_and_missing_texts(spark):
    pairs = [(None, ""), (" \n", ""), ("", "one"), ("one two", "one  two\n"), ("one two", "two one"), ("a b c d e", "a b c d e"), ("a a a a a a a", "a a a a a")]
    assert [r["like"] for r in compare(spark, pairs)] == [1, 1, 0, 1, 0, 1, 1]


def test_fingerprints_merge(spark, prose):
    """The union of two fingerprints is that of both texts, but for the four shingles across the seam."""
    row = compare(spark, [(prose(1, 2000), prose(2, 500))])[0]
    seam = spark.createDataFrame([(row["joined"], row["union"])], "a string, b string").select(likeness("a", "b")).first()[0]
    assert seam > 0.99
    assert spark.createDataFrame([("", "")], "a string, b string").select(together("a", "b")).first()[0] == ""
