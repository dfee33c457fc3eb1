"""The producer job: landed provider responses -> keyed reading messages.

Writes the accepted messages to a topic folder (Parquet with Kafka's message
columns, partitioned by a hash of the key so one city keeps one partition),
quarantines responses that cannot be aligned and records fetched/published
counts per response.  A Kafka sink takes the same key/value columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timeparse import parse_instant
from meteoflow.operators import ingest
from meteoflow.operators.scan import prefix_scan, segment
from meteoflow.schemas import MESSAGE_SCHEMA
from meteoflow.session import run_folder
from meteoflow.sources.tables import read_table

TOPIC = "station_readings"


def _next_offsets(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """Number of the next mark of a topic folder, and for each partition its ``next`` offset and latest ``arrival``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_marks")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path):
        last = max(int(s.getPath().getName()) for s in files.listStatus(path))
        return last + 1, spark.read.parquet(f"{folder}/_marks/{last:012d}")
    written = spark.read.schema(MESSAGE_SCHEMA).parquet(folder) if files.exists(path.getParent()) else spark.createDataFrame([], MESSAGE_SCHEMA)
    return 0, written.groupBy("partition").agg((F.max("offset") + 1).alias("next"), F.max("timestamp").alias("arrival"))


def write_topic(messages: DataFrame, folder: str, order: Sequence[str] = ("key", "value"), partitions: int = 12,
                topic: str = TOPIC) -> None:
    """Append keyed messages to a topic folder in the given order; all messages of one key share a partition.

    Offsets count on, without gaps, from the marks that the folder holds. The marks are moved before the messages
    are written, so a writer that fails leaves a gap and no offset is ever used twice. Only one writer at a time gets
    through. Messages of one call arrive at one time, never before earlier ones.
    """
    spark = messages.sparkSession
    number, marks = _next_offsets(spark, folder)
    keyed = messages.select(*dict.fromkeys(["key", "value", *order]), F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"))
    counted = prefix_scan(segment(keyed, ["partition"], order), ["partition"], order, sums={"place": F.lit(1)})
    marks = {r["partition"]: (r["next"], r["arrival"]) for r in marks.collect()}
    counts = {r["partition"]: r["count"] for r in counted.groupBy("partition").count().collect()}
    now = spark.range(1).select(F.date_trunc("millisecond", F.current_timestamp())).first()[0]
    arrival = max([now, *[a for _, a in marks.values()]])
    moved = [(p, marks.get(p, (0, None))[0] + counts.get(p, 0), arrival) for p in {*marks, *counts}]
    spark.createDataFrame(moved, "partition int, next long, arrival timestamp").write.parquet(f"{folder}/_marks/{number:012d}")
    start = F.create_map(*[F.lit(x) for p in counts for x in (p, marks.get(p, (0, None))[0])]) if counts else F.create_map().cast("map<int, int>")
    columns = {"topic": F.lit(topic), "offset": start[F.col("partition")] + F.col("place") - 1, "timestamp": F.lit(arrival), "timestampType": F.lit(0)}
    (counted.withColumns(columns).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
     .write.mode("append").parquet(folder))


def write_kafka(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish keyed messages to Kafka (needs the spark-sql-kafka connector).

    Kafka assigns the partition from the key, so all readings of a city keep
    their order within one partition, as the consumer's arrival order expects.
    """
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish(encoded: DataFrame, topic_folder: str) -> None:
    """Publish records in the order they were fetched, so that the latest fetch of a city is its last message."""
    fetched = encoded.withColumn("fetched", parse_instant(F.col("timestamp")))
    write_topic(fetched, topic_folder, ["fetched", "response_id", "ordinal"])


def run_producer(responses: DataFrame, stations: DataFrame, out: str) -> dict[str, str]:
    """Run the whole producer job into ``out``; returns the written folders."""
    aligned = ingest.station_align(responses, stations)
    gated = ingest.required_fields_gate(ingest.observation_normalize(aligned)).persist()
    encoded = ingest.encode_messages(gated.where("accepted"))
    folders = {"topic": f"{out}/topic", "quarantine": f"{out}/response_quarantine",
               "counts": f"{out}/publish_counts", "records": f"{out}/records"}
    chunks = responses.dropDuplicates(["response_id"]).select("response_id", "chunk")
    (encoded.join(chunks, "response_id")
     .select("response_id", "chunk", F.col("ordinal").cast("int"), "city", "key", "value")
     .write.mode("errorifexists").parquet(folders["records"]))
    publish(encoded, folders["topic"])
    ingest.response_quarantine(responses, stations).write.mode("errorifexists").parquet(folders["quarantine"])
    ingest.publish_counts(gated, responses).write.mode("errorifexists").parquet(folders["counts"])
    gated.unpersist()
    return folders


def ingest_responses_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer and return the published records with their keys and values."""
    out = run_folder(spark, "producer")
    folders = run_producer(read_table(spark, folder, "responses"), read_table(spark, folder, "stations"), out)
    return spark.read.parquet(folders["records"])


def responses_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The whole system: responses are published to a topic, the consumer reads it from empty tables; its current table."""
    from meteoflow.streaming.jobs import consume_topic

    out = run_folder(spark, "system")
    stations = read_table(spark, folder, "stations")
    topic = run_producer(read_table(spark, folder, "responses"), stations, out)["topic"]
    earlier = spark.createDataFrame([], "id long, city string, timestamp string, local_timestamp string, alert_level string, alert_message string")
    current = consume_topic(spark, topic, stations, earlier, f"{out}/service").current()
    return current.drop("partition", "offset", "arrival", "batch_id")
