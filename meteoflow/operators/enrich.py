"""Enrichment of decoded readings: event time, local time, condition, grade, message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.alerts import alert_level, alert_message, weather_description
from meteoflow.functions.localtime import join_local_time, zone_intervals
from meteoflow.functions.timeparse import parse_instant
from meteoflow.schemas import ENRICHED_COLUMNS

DEFAULT_ZONE = "UTC"


_ZONE_CACHE: dict[tuple[str, int], DataFrame] = {}


def registry_zones(stations: DataFrame) -> DataFrame:
    """Zone intervals for every zone named by the registry, plus the UTC default.

    The dimension depends only on the registry, so it is built once per
    registry and session and kept cached (it is small by construction).
    """
    spark = stations.sparkSession
    key = (spark.sparkContext.applicationId, stations.select("zone").semanticHash())
    cached = _ZONE_CACHE.get(key)
    if cached is None:
        names = stations.select("zone").unionByName(spark.createDataFrame([(DEFAULT_ZONE,)], "zone string"))
        cached = zone_intervals(names).cache()
        _ZONE_CACHE[key] = cached
    return cached


def station_zone(stations: DataFrame) -> DataFrame:
    """city -> registry zone (NULL when the registry has none)."""
    return stations.select("city", F.col("zone").alias("__station_zone"))


def timezone_lookup(decoded: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct non-NULL city of the stream with its registry zone, default UTC.

    Matching is exact (case, spaces and accents count); invalid zone text is
    passed through as it is.
    """
    cities = decoded.where(F.col("city").isNotNull()).select("city").distinct()
    return (cities.join(station_zone(stations), "city", "left")
            .select("city", F.coalesce("__station_zone", F.lit(DEFAULT_ZONE)).alias("zone")))


def with_zone(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach ``zone`` by exact city match; the registry is a dimension joined by key."""
    return (readings.join(station_zone(stations), "city", "left")
            .withColumn("zone", F.coalesce("__station_zone", F.lit(DEFAULT_ZONE)))
            .drop("__station_zone"))


def add_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time``; out of a one-element generator, so that filters on it do not parse the text again."""
    return decoded.select("*", F.explode(F.array(parse_instant(F.col("timestamp")))).alias("event_time"))


def add_local_timestamp(readings: DataFrame, stations: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """``local_timestamp`` of readings that carry ``event_time`` and ``timestamp``."""
    zoned = with_zone(readings, stations)
    iv = intervals if intervals is not None else registry_zones(stations)
    return join_local_time(zoned, iv, "zone", "event_time", "timestamp").drop("zone")


def add_grading(readings: DataFrame, legacy_text: bool = False) -> DataFrame:
    """``weather_description``, ``alert_level`` and ``alert_message`` from the readings."""
    desc = weather_description(F.col("weather_code"))
    level = alert_level(F.col("temperature_c"), F.col("wind_speed_kmh"), F.col("precipitation_mm"),
                        F.col("weather_code"))
    graded = readings.withColumns({"weather_description": desc, "alert_level": level})
    return graded.withColumn("alert_message", alert_message(
        F.col("city"), F.col("alert_level"), F.col("weather_description"), F.col("temperature_c"),
        F.col("wind_speed_kmh"), F.col("precipitation_mm"), legacy_text=legacy_text))


def enrich(decoded: DataFrame, stations: DataFrame, intervals: DataFrame | None = None,
           legacy_text: bool = False) -> DataFrame:
    """Enriched readings: every decoded row with a city, nothing dropped for bad values.

    Rows without a city are left to the quarantine.  The only joins are with
    the station registry (by city) and the broadcast zone-interval dimension.
    """
    with_city = decoded.where(F.col("city").isNotNull())
    timed = add_event_time(with_city)
    local = add_local_timestamp(timed, stations, intervals)
    return add_grading(local, legacy_text).select(*ENRICHED_COLUMNS)
