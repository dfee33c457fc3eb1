"""The reading topic: de-duplication, decoding and quarantine of messages.

A message is identified by (topic, partition, offset).  Its value is UTF-8
JSON holding the 13-field observation record.  Decoding is one ``from_json``
per message with a fixed schema (no inference); members of the wrong type,
NaN and infinities become NULL while the rest of the record survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.formatting import finite
from meteoflow.rules import TRIGGER_SECONDS
from meteoflow.schemas import (DECODED_COLUMNS, MESSAGE_SCHEMA, OBSERVATION_FIELDS,
                               OBSERVATION_SCHEMA)

MESSAGE_IDENTITY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrival", "partition", "offset"]

# Text members are read as variants, which keep the difference between "42" and 42.
_DECODE_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
                               for f in OBSERVATION_SCHEMA.fields])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_objects(text: Column, schema: T.StructType) -> Column:
    """The JSON objects that ``text`` consists of, as an array; see ``only_object``."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _JSON_OPTIONS)


def only_object(objects: Column) -> Column:
    """The object if there is exactly one, else NULL.

    Read as the only element of an array, an object with text after it does not parse. ``objects`` is used twice, so it
    should be a column of its own.
    """
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that ``text`` consists of, or NULL if it is anything else."""
    return only_object(parse_objects(text, schema))


def text_member(value: Column) -> Column:
    """A variant as text if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Keep each landed message once: rows sharing (topic, partition, offset) are copies.

    Re-published copies (same key and value at a new offset) are different
    messages and stay.  The aggregation is keyed by the message identity
    (never hot) and combines copies map-side before the shuffle; grouping on
    the identity alone avoids hashing the payload.
    """
    return messages.dropDuplicates(MESSAGE_IDENTITY)


def micro_batch_id(arrival: Column, trigger_seconds: int = TRIGGER_SECONDS) -> Column:
    """The trigger window an arrival falls in: floor(epoch seconds / trigger)."""
    return F.floor(F.unix_micros(arrival) / F.lit(trigger_seconds * 1_000_000)).cast("bigint")


def decode_messages(messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS,
                    deduplicate: bool = True, keep_text: bool = False) -> DataFrame:
    """Decode message values into observation records tagged with arrival and batch.

    Returns ``partition, offset, arrival, batch_id, malformed`` followed by the
    13 record fields.  ``malformed`` is true when the value is not a JSON
    object (truncated, empty, ``null``); all fields are then NULL.
    ``keep_text`` adds the value as text and the topic.
    """
    src = dedup_messages(messages) if deduplicate else messages
    text = F.col("value").cast("string")
    parsed = src.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), text.alias("value_text"),
                        parse_objects(text, _DECODE_SCHEMA).alias("__objects"))
    record = parsed.withColumn("__rec", only_object(F.col("__objects")))
    fields = []
    for name, dtype in OBSERVATION_FIELDS:
        value = F.col("__rec")[name]
        if isinstance(dtype, T.DoubleType):
            value = finite(value)
        elif isinstance(dtype, T.StringType):
            value = text_member(value)
        fields.append(value.alias(name))
    # The fields come out of a one-element generator so that filters on them
    # stay above the parse: each value is parsed once, never re-parsed inside a
    # pushed-down filter.  The record itself must not come out of it: Spark
    # takes it for so wide that it expects next to nothing of the columns
    # selected from it, and would broadcast them whole in a join.
    return record.select(
        "partition", "offset", "arrival",
        micro_batch_id(F.col("arrival"), trigger_seconds).alias("batch_id"), "value_text", "topic",
        F.inline(F.array(F.struct(F.col("__rec").isNull().alias("malformed"), *fields))),
    ).select(*DECODED_COLUMNS, *(["value_text", "topic"] if keep_text else []))


def quarantine_readings(messages: DataFrame, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Decoded messages without a city, with the reason and the raw value text.

    They are counted by the batch quality checks but never reach the keyed
    tables, where a NULL key would break the upsert.
    """
    decoded = decode_messages(messages, trigger_seconds, keep_text=True)
    return (decoded.where(F.col("city").isNull())
            .select("partition", "offset", "arrival", "batch_id",
                    F.when(F.col("malformed"), "malformed").otherwise("no city").alias("reason"),
                    "value_text"))


def read_topic_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic, a folder of Parquet files or a single file, as an unbounded stream.

    A topic that does not exist raises an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no topic at {topic}")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(topic)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", fail_on_data_loss: bool = True) -> DataFrame:
    """The live topic from Kafka; same columns as the topic folder.

    Messages that expired before they were read stop the stream unless ``fail_on_data_loss`` is false.

    Requires the spark-sql-kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load()
            .select(*[f.name for f in MESSAGE_SCHEMA.fields]))
