"""Schemas of the records the service exchanges and stores."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13-field observation record carried as JSON on the reading topic.
OBSERVATION_FIELDS = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp", T.StringType()),
    ("temperature_c", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("apparent_temperature_c", T.DoubleType()),
    ("precipitation_mm", T.DoubleType()),
    ("wind_speed_kmh", T.DoubleType()),
    ("wind_gusts_kmh", T.DoubleType()),
    ("weather_code", T.IntegerType()),
    ("pressure_hpa", T.DoubleType()),
]
OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])
OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]
READING_COLUMNS = [n for n, t in OBSERVATION_FIELDS if n not in ("city", "country", "timestamp")]

# Landed topic message, as written by a Kafka sink or a topic folder.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Readings under `current` of one provider response element.
PROVIDER_CURRENT_FIELDS = [
    ("temperature_2m", T.DoubleType()),
    ("relative_humidity_2m", T.DoubleType()),
    ("apparent_temperature", T.DoubleType()),
    ("is_day", T.IntegerType()),
    ("precipitation", T.DoubleType()),
    ("weather_code", T.IntegerType()),
    ("wind_speed_10m", T.DoubleType()),
    ("wind_gusts_10m", T.DoubleType()),
    ("surface_pressure", T.DoubleType()),
]
PROVIDER_CURRENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PROVIDER_CURRENT_FIELDS])
PROVIDER_COLUMNS = [n for n, _ in PROVIDER_CURRENT_FIELDS]

# Provider field -> observation field.
PROVIDER_TO_OBSERVATION = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "apparent_temperature": "apparent_temperature_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_gusts_10m": "wind_gusts_kmh",
    "weather_code": "weather_code",
    "surface_pressure": "pressure_hpa",
}

# Columns of a decoded message (topic identity, arrival, micro-batch, record).
DECODED_COLUMNS = ["partition", "offset", "arrival", "batch_id", "malformed"] + OBSERVATION_COLUMNS

# Columns of an enriched reading, in stored order.
ENRICHED_COLUMNS = [
    "partition", "offset", "arrival", "batch_id", "city", "country", "latitude", "longitude",
    "timestamp", "event_time", "local_timestamp", "temperature_c", "humidity_pct",
    "apparent_temperature_c", "precipitation_mm", "wind_speed_kmh", "wind_gusts_kmh",
    "weather_code", "weather_description", "pressure_hpa", "alert_level", "alert_message",
]
HISTORY_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "alert_message"]
CURRENT_COLUMNS = ["city"] + [c for c in ENRICHED_COLUMNS if c != "city"]
CANDIDATE_COLUMNS = ["partition", "offset", "arrival", "batch_id", "city", "timestamp", "event_time",
                     "local_timestamp", "alert_level", "alert_message"]
ALERT_TABLE_COLUMNS = ["id", "partition", "offset", "city", "timestamp", "event_time",
                       "local_timestamp", "alert_level", "alert_message"]
