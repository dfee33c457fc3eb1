"""Connected components of a graph held as an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.session import checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Materialise a table in the shared checkpoint folder, where it survives the loss of executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every node has one parent at most and no parent has a parent."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    bent = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR (up > 0 AND down > 0)")
    return bent.isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and loops do not matter, rows with a null
    end are ignored. Returns ``id`` and ``component``. Only minima are gathered per node, so a node with very
    many neighbours costs one row for each input partition.
    """
    edges = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_forest_of_stars(edges):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))).union(
            edges.join(lowest, "a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = settle(small.select("e.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
