"""Preference formatting: one prompt and two masked completions from a chosen and a rejected conversation.

The longest run of equal first turns becomes the prompt, rendered once. What follows on either side becomes a
completion with a loss mask: run lengths in characters, trained only where the assistant speaks.

Odd input: null roles and texts count as empty text; identical rows count once; turns with equal numbers are
ordered by role and text; a side without turns, or one that ends with the prompt, gives an empty completion and
``usable`` false; an empty table gives an empty result. Rows with a null pair or another side are ignored, and so
are further columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _mask(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.length(_head(t)).alias("length"), F.lit(False).alias("trained")),
        F.struct(F.length(_body(t)).alias("length"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One example for each pair.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))
    sides = (turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
             .groupBy("pair_id").agg(side("chosen").alias("c"), side("rejected").alias("r")))
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.zip_with(F.slice("c", F.lit(1), shorter), F.slice("r", F.lit(1), shorter),
                      lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    differs = F.array_position(same, F.lit(False))
    split = sides.withColumn("n", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = lambda c: F.slice(c, F.col("n") + 1, F.size(c))
    return split.select(
        "pair_id", F.col("n").alias("prompt_turns"), _render(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        _render(rest("c")).alias("chosen"), _mask(rest("c")).alias("chosen_mask"),
        _render(rest("r")).alias("rejected"), _mask(rest("r")).alias("rejected_mask"),
        ((F.size("c") > F.col("n")) & (F.size("r") > F.col("n"))).alias("usable"))
