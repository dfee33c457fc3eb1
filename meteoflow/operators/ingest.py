"""Producer side: plan provider requests, align responses to stations, gate
records and encode them as keyed topic messages.  Unusable responses are
quarantined with a reason instead of failing a whole poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.formatting import shortest_decimal
from meteoflow.functions.localtime import zone_intervals
from meteoflow.schemas import OBSERVATION_COLUMNS, PROVIDER_COLUMNS, PROVIDER_TO_OBSERVATION
from meteoflow.sources.responses import parse_responses, response_elements


def request_plan(stations: DataFrame) -> DataFrame:
    """One request per registry chunk: coordinates comma-joined in ordinal order.

    A chunk holds at most the provider's per-request station limit, so its
    coordinate list is small by construction.
    """
    pts = F.sort_array(F.collect_list(F.struct("ordinal", "latitude", "longitude")))
    grouped = stations.groupBy("chunk").agg(
        F.count(F.lit(1)).cast("int").alias("station_count"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("__missing"),
        pts.alias("__pts"))
    joined = lambda field: F.array_join(F.transform("__pts", lambda p: shortest_decimal(p[field])), ",")
    complete = F.col("__missing") == 0
    return grouped.select("chunk", "station_count",
                          F.when(complete, joined("latitude")).alias("latitude"),
                          F.when(complete, joined("longitude")).alias("longitude"),
                          F.lit(rules.REQUEST_VARIABLES).alias("current"),
                          F.lit(rules.REQUEST_TIMEZONE).alias("timezone"))


def chunk_sizes(stations: DataFrame) -> DataFrame:
    return stations.groupBy("chunk").agg(F.count(F.lit(1)).cast("int").alias("__expected"))


def response_status(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Per distinct response: element count, expected count and rejection reason."""
    staged = response_elements(responses)
    counted = staged.select("response_id", "chunk", "__kind",
                            F.when(F.col("__kind") != "malformed", F.size("__elements")).cast("int").alias("element_count"))
    with_size = counted.join(chunk_sizes(stations), "chunk", "left")
    reason = (F.when(F.col("__kind") == "malformed", "malformed")
              .when(F.col("__expected").isNull(), "unknown chunk")
              .when(F.col("element_count") < F.col("__expected"), "short"))
    return with_size.select("response_id", "chunk", reason.alias("reason"), "element_count",
                            F.col("__expected").alias("expected_count"))


def response_quarantine(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Responses that cannot be aligned, with the reason."""
    return response_status(responses, stations).where(F.col("reason").isNotNull())


def station_align(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Element i of an accepted response belongs to station ordinal i of its chunk."""
    accepted = response_status(responses, stations).where(F.col("reason").isNull()).select("response_id")
    parsed = parse_responses(responses).join(accepted, "response_id", "left_semi")
    reg = stations.select("chunk", F.col("ordinal").alias("position"), "ordinal", "city", "country",
                          "latitude", "longitude")
    return (parsed.join(reg, ["chunk", "position"])
            .select("response_id", "chunk", "ordinal", "city", "country", "latitude", "longitude", "fetched_at",
                    "has_current", *PROVIDER_COLUMNS))


def observation_normalize(aligned: DataFrame) -> DataFrame:
    """Provider readings renamed to the 13-field record, stamped with the fetch time."""
    renamed = [F.col(src).alias(dst) for src, dst in PROVIDER_TO_OBSERVATION.items()]
    out = aligned.select("response_id", "ordinal", "city", "country", "latitude", "longitude",
                         F.col("fetched_at").alias("timestamp"), *renamed)
    return out.select("response_id", "ordinal", *OBSERVATION_COLUMNS)


def required_fields_gate(records: DataFrame) -> DataFrame:
    """accepted, or the first missing required field as the reason."""
    first_missing = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in rules.REQUIRED_FIELDS])
    return records.withColumn("reason", first_missing).withColumn("accepted", F.col("reason").isNull())


def encode_messages(records: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = city as UTF-8 (NULL for an empty city),
    value = the 13-field record as JSON with NULLs written as null."""
    value = F.to_json(F.struct(*OBSERVATION_COLUMNS), {"ignoreNullFields": "false"})
    key = F.when(F.col("city") != "", F.encode(F.col("city"), "UTF-8"))
    return records.withColumns({"key": key, "value": F.encode(value, "UTF-8")})


def publish_counts(gated: DataFrame, responses: DataFrame) -> DataFrame:
    """Per aligned response: records fetched and records accepted for publishing."""
    counts = gated.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if("accepted").cast("bigint").alias("published"))
    chunks = responses.dropDuplicates(["response_id"]).select("response_id", "chunk")
    return counts.join(chunks, "response_id").select("response_id", "chunk", "fetched", "published")


def produce(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """The producer job: aligned, gated and encoded records, accepted ones only."""
    gated = required_fields_gate(observation_normalize(station_align(responses, stations)))
    return encode_messages(gated.where("accepted"))


def station_registry_check(stations: DataFrame) -> DataFrame:
    """Stations with problems, listed in a fixed order."""
    valid = zone_intervals(stations).select(F.col("zone").alias("__valid_zone")).distinct()
    lat, lon, zone = F.col("latitude"), F.col("longitude"), F.col("zone")
    joined = stations.join(valid, zone == F.col("__valid_zone"), "left")
    problems = F.array_compact(F.array(
        F.when(lat.isNull() | lon.isNull(), F.lit("missing coordinates")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("coordinates out of range")),
        F.when(zone.isNull(), F.lit("missing zone")),
        F.when(zone.isNotNull() & F.col("__valid_zone").isNull(), F.lit("invalid zone")),
        F.when(F.col("country").isNull(), F.lit("missing country"))))
    return (joined.select("station_id", "city", problems.alias("problems"))
            .where(F.size("problems") > 0))
