"""Stream-backed queries: run the consumer over a landed topic folder, then read
the tables it committed.  Each call uses a new output folder under the shared
checkpoint folder, so runs never see each other's state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import history
from meteoflow.schemas import ALERT_TABLE_COLUMNS, CURRENT_COLUMNS, MESSAGE_COLUMNS
from meteoflow.session import run_folder
from meteoflow.sources.tables import read_table, table_path
from meteoflow.sources.topic import dedup_messages, read_topic_stream
from meteoflow.streaming.consumer import ObservationConsumer, run_consumer
from meteoflow.streaming.store import TableStore

# Reporting instant of the landed span (end of the observed period, UTC).
REPORT_AS_OF = "2025-04-25 11:40:00"


def consume(spark: SparkSession, folder: str, topic_folder: str | None = None, out: str | None = None, on_write=None, max_files_per_trigger: int | None = None,
            expire: bool = False) -> ObservationConsumer:
    """Run the consumer over the topic folder until it is drained; return it for reads.

    ``folder`` holds the registry and the earlier alert log; the topic is read
    from ``topic_folder`` (default: the table ``messages`` of ``folder``).
    ``expire`` deletes history and alerts older than a day from the store.
    """
    return consume_topic(spark, topic_folder or table_path(folder, "messages"), read_table(spark, folder, "stations"),
                         read_table(spark, folder, "alert_log"), out or run_folder(spark, "observation_stream"),
                         max_files_per_trigger, on_write=on_write, expire=expire)


def consume_topic(spark: SparkSession, topic_folder: str, stations: DataFrame, earlier_alerts: DataFrame, out: str,
                  max_files_per_trigger: int | None = None, **options) -> ObservationConsumer:
    """Run the consumer over a topic into the folder ``out``, from where an earlier run left off."""
    consumer = ObservationConsumer(spark, stations, earlier_alerts, TableStore(spark, f"{out}/tables"), **options)
    run_consumer(spark, read_topic_stream(spark, topic_folder, max_files_per_trigger), consumer, f"{out}/checkpoint")
    return consumer


def observation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Whole consumer job; returns the final current table."""
    return consume(spark, folder, expire=True).current().select(*CURRENT_COLUMNS)


def current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current table maintained by per-batch upserts."""
    return observation_stream(spark, folder)


def stream_history_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """History left by the stream job, expired at as_of."""
    return history.retain(consume(spark, folder, expire=True).history_rows(), as_of)


def stream_alert_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Alert log left by the stream job: earlier alerts plus logged ones, expired at as_of."""
    return history.retain(consume(spark, folder, expire=True).alerts(), as_of).select(*ALERT_TABLE_COLUMNS)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored current table as the dashboard reads it."""
    return consume(spark, folder).current().select(
        "city", "country", "timestamp", "event_time", "temperature_c", "wind_speed_kmh", "alert_level",
        "alert_message")


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream into a committed table, each message once."""
    out = run_folder(spark, "stream_source")
    store = TableStore(spark, f"{out}/tables")

    def land(batch: DataFrame, epoch: int) -> None:
        if store.is_committed(epoch):
            return
        change = store.change()
        change.add("topic", dedup_messages(batch))
        change.commit(epoch)

    query = (read_topic_stream(spark, table_path(folder, "messages")).writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    from meteoflow.schemas import MESSAGE_SCHEMA
    return dedup_messages(store.read("topic", MESSAGE_SCHEMA)).select(*MESSAGE_COLUMNS)

