"""Hourly per-city rollup kept up to date by a stream.

Each micro-batch is reduced to mergeable sums per city and hour, which are
added to the stored ones, so a row counts however late it comes.  Messages
already counted are remembered by their identity and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.alerts import level_of_rank, level_rank
from meteoflow.operators.enrich import enrich, registry_zones
from meteoflow.sources.topic import MESSAGE_IDENTITY, decode_messages, dedup_messages, read_topic_stream
from meteoflow.streaming.store import TableStore
from meteoflow.functions.timeparse import utc_hour

ROLLUP_KEYS = ["city", "hour"]


def rollup_parts(enriched: DataFrame) -> DataFrame:
    """Mergeable aggregates per (city, hour): counts, sums, extremes, worst level rank."""
    rows = enriched.where(F.col("event_time").isNotNull())
    return (rows.groupBy("city", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature_c").alias("temp_min"),
                 F.sum("temperature_c").alias("temp_sum"), F.count("temperature_c").alias("temp_count"), F.max("temperature_c").alias("temp_max"),
                 F.max("wind_speed_kmh").alias("wind_max"), F.sum("precipitation_mm").alias("precip_sum"),
                 F.max(level_rank(F.col("alert_level"))).alias("worst_rank")))


def merge_parts(parts: DataFrame) -> DataFrame:
    """Aggregates of the same city and hour put together."""
    kept = {"readings": F.sum, "temp_min": F.min, "temp_sum": F.sum, "temp_count": F.sum, "temp_max": F.max,
            "wind_max": F.max, "precip_sum": F.sum, "worst_rank": F.max}
    return parts.groupBy(*ROLLUP_KEYS).agg(*[merge(name).alias(name) for name, merge in kept.items()])


def finish(parts: DataFrame) -> DataFrame:
    mean = F.when(F.col("temp_count") > 0, F.col("temp_sum") / F.col("temp_count"))
    return (parts.withColumn("temp_avg", mean).withColumn("worst_level", level_of_rank(F.col("worst_rank")))
            .drop("temp_sum", "temp_count", "worst_rank"))


def hourly_rollup_stream(spark: SparkSession, stations: DataFrame, topic_folder: str, out: str,
                         max_files_per_trigger: int | None = None) -> TableStore:
    """Run the streaming rollup over a topic folder until drained; returns its store."""
    store = TableStore(spark, f"{out}/tables")
    zones = registry_zones(stations)
    identity = "topic string, partition int, offset long"

    def merge(messages: DataFrame, epoch: int) -> None:
        if store.is_committed(epoch):
            return
        fresh = dedup_messages(messages).join(store.read("counted", identity), MESSAGE_IDENTITY, "left_anti").persist()
        changed = rollup_parts(enrich(decode_messages(fresh, deduplicate=False), stations, zones))
        previous = store.read("current", changed.schema)
        change = store.change()
        change.add("counted", fresh.select(*MESSAGE_IDENTITY))
        change.replace("current", merge_parts(previous.unionByName(changed)))
        change.commit(epoch)
        fresh.unpersist()

    query = (read_topic_stream(spark, topic_folder, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def read_rollup(store: TableStore, spark: SparkSession, stations: DataFrame) -> DataFrame:
    from meteoflow.schemas import MESSAGE_SCHEMA
    empty = enrich(decode_messages(spark.createDataFrame([], MESSAGE_SCHEMA)), stations, registry_zones(stations))
    return finish(store.read("current", rollup_parts(empty).schema))
