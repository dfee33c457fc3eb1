"""De-duplication of passages by winnowing: runs of words are deleted wherever they are not the first copy.

A passage is a run of ``PASSAGE_WORDS`` words or more, wherever it begins or ends in a line. Within every run of that
length, the short run of words whose opening has the smallest hash is its mark, so any two copies share one. Neighbouring runs mostly
have the same mark; together they are its stretch. Marks that occur once are dropped. Where the stretches of a mark are
equal, the later ones go whole. Only where they differ are their runs compared at every word, which extends a match
both ways to where it ends. The first copy stays, by document id and then by position; a copy never overlaps the
passage it repeats.

White space does not count for the comparison. Of the white space on the two sides of a deleted passage one stays,
the one with a line break if there is one. Odd input: a null text stays null, an empty text stays empty, repeated
documents lose every passage they repeat, a passage repeated back to back keeps one copy, an empty table stays empty.
All columns but ``text`` pass through untouched, except that ``removed_words`` is replaced; ``doc_id`` must be unique
and not null.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.session import checkpoint_dir

#: Runs with fewer words are never deleted.
PASSAGE_WORDS = 50
#: Words of a mark.
MARK_WORDS = 10
#: Low bits of a hash that give way to its place, so that the smallest one tells where it is.
_PLACE = (1 << 25) - 1
_SPACE = "\\x20\\x09-\\x0D"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word_hashes() -> Column:
    return F.transform(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), f"[{_SPACE}]+"), lambda w: F.xxhash64(w))


def _stored(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder in columns and read again."""
    path = posixpath.join(checkpoint_dir(df.sparkSession), f"passages-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marks(texts: DataFrame, passage_words: int) -> DataFrame:
    """Every mark with the passages it stands for, which begin at the words from ``low`` to ``high``.

    ``mark`` is the hash of the mark, ``around`` that of its whole stretch and where the mark lies in it.
    """
    size = min(MARK_WORDS, passage_words)
    reach = passage_words - size + 1

    def least(h: Column) -> Column:
        """For every word, the smallest hash of three words in the passage from there, with its place in the low bits.

        The minimum of a window comes from those of two overlapping ones half as long.
        """
        def lower(step: int) -> Callable[[Column], Column]:
            return lambda all_: F.transform(all_, lambda x, i: F.least(x, F.get(all_, i + step)))

        first = lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, min(3, size))]).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long"))
        found, covered = F.transform(h, first), 1
        while covered < reach:
            step = min(covered, reach - covered)
            found = _let(found, lower(step))
            covered += step
        return found

    def stretches(h: Column, found: Column) -> Column:
        last = F.size(h) - passage_words
        begins = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (F.get(found, i) != F.get(found, i - 1)))

        def stretch(low: Column, high: Column, at: Column) -> Column:
            return F.struct(low.alias("low"), high.alias("high"), F.xxhash64(F.slice(h, at + 1, size)).alias("mark"),
                            F.xxhash64(at - low, F.slice(h, low + 1, high - low + passage_words)).alias("around"))

        return _let(begins, lambda b: F.transform(b, lambda low, k: _let(
            F.struct((F.coalesce(F.get(b, k + 1), last + 1) - 1).alias("high"), F.get(found, low).bitwiseAND(_PLACE).cast("int").alias("at")),
            lambda end: stretch(low, end["high"], end["at"]))))

    found = _let(_word_hashes(), lambda h: F.when(F.size(h) >= passage_words, _let(least(h), lambda found: stretches(h, found))))
    return texts.select("_doc", F.inline(found))


def _passages(texts: DataFrame, marks: DataFrame, passage_words: int) -> DataFrame:
    """Every passage of some stretches: its document, first word ``low``, and ``key``, the hash of its words."""
    wanted = marks.groupBy("_doc").agg(F.collect_list(F.struct("low", "high")).alias("_marks"))

    def keys(h: Column) -> Column:
        return F.flatten(F.transform("_marks", lambda m: F.transform(F.sequence(m["low"], m["high"]), lambda s: F.struct(
            s.alias("low"), F.xxhash64(F.slice(h, s + 1, passage_words)).alias("key")))))

    return texts.join(wanted, "_doc").select("_doc", F.inline(_let(_word_hashes(), keys)))


def _with_first(places: DataFrame, key: str, passage_words: int) -> DataFrame:
    """Add ``later``: whether an earlier place has the same key and does not overlap."""
    firsts = places.groupBy(key).agg(F.min(F.struct("_doc", "low")).alias("origin"), F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")
    later = (F.col("_doc") > F.col("origin._doc")) | (F.col("low") >= F.col("origin.low") + passage_words)
    return places.join(firsts, key, "left").withColumn("later", F.coalesce(later, F.lit(False))).drop("origin")


def repeated_words(texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``_doc`` and ``spans``: the word ranges (from 0, end excluded) that repeat an earlier passage, in order.

    ``texts`` has the columns ``_doc`` and ``text``. What is returned still reads it, so that a later join can share the
    shuffle of the texts.
    """
    marks = _stored(_marks(texts, passage_words))
    # Stored, so that Spark knows its size and can split a mark that very many documents hold.
    shared = _stored(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("places"), (F.min("around") != F.max("around")).alias("mixed")).where("places > 1").drop("places"))
    marks = _stored(_with_first(_stored(marks.join(shared, "mark")), "around", passage_words))
    passages = _passages(texts, marks.where("mixed AND NOT later"), passage_words)
    spans = marks.where("later").select("_doc", F.col("low").alias("begin"), (F.col("high") + passage_words).alias("end")).union(
        _with_first(passages, "key", passage_words).where("later").select("_doc", "low", F.col("low") + passage_words))
    order = Window.partitionBy("_doc").orderBy("begin", "end")
    apart = F.col("begin") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (joined.groupBy("_doc", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
            .groupBy("_doc").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans")))


def _without(spans: Column) -> Column:
    """The text without these word ranges, and how many words went."""
    def build(words: Column) -> Column:
        lead = F.when(F.col("text").rlike(f"^[{_SPACE}]"), 1).otherwise(0)
        total = F.size(words)
        space = lambda word: F.regexp_extract(word, f"[{_SPACE}]*$", 0)

        def kept(span: Column, i: Column) -> Column:
            begin = F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"] + lead)
            end = F.least(span["end"] + lead, total)
            last, gone = F.get(words, span["begin"] + lead - 1), F.get(words, end - 1)
            stays = (end < total) & (last.contains("\n") | ~gone.contains("\n"))
            return F.when(span["begin"] + lead == 0, F.lit("")).otherwise(F.concat(
                F.array_join(F.slice(words, begin + 1, span["begin"] + lead - begin - 1), ""),
                F.when(stays, last).otherwise(F.concat(F.regexp_replace(last, f"[{_SPACE}]+$", ""), space(gone)))))

        rest = F.array_join(F.slice(words, F.least(F.element_at(spans, -1)["end"] + lead, total) + 1, total), "")
        count = F.aggregate(spans, F.lit(0), lambda n, s: n + F.least(s["end"] + lead, total) - lead - s["begin"])
        return F.struct(F.concat(F.array_join(F.transform(spans, kept), ""), rest).alias("text"), count.alias("words"))

    return _let(F.split("text", f"(?<=[{_SPACE}])(?=[^{_SPACE}])"), build)


def drop_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without the passages that repeat an earlier one, and ``removed_words``, how many words went."""
    # Never null, so that Spark adds no filter and both joins below share one shuffle of the texts.
    key = F.coalesce("doc_id", F.lit(0)).alias("_doc")
    texts = documents.select(key, "text")
    edited = texts.join(repeated_words(texts, passage_words), "_doc", "left").withColumn("left", F.when(F.col("spans").isNotNull(), _without(F.col("spans"))))
    edited = edited.select("_doc", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("left.text")).alias("_text"), F.coalesce("left.words", F.lit(0)).alias("_words"))
    kept = [c for c in documents.columns if c != "removed_words"]
    rest = documents.select(key, F.struct(*[c for c in kept if c != "text"]).alias("_rest"))
    return edited.join(rest, "_doc").select(*[F.col("_text" if c == "text" else f"_rest.`{c}`").alias(c) for c in kept], F.col("_words").alias("removed_words"))
