"""Dashboard and report views over the current snapshot and the stored tables."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import rules
from meteoflow.functions.alerts import level_attribute
from meteoflow.functions.formatting import fixed, with_unit
from meteoflow.operators.scan import stored, with_position

CONDITION_COLUMNS = ["city", "country", "latitude", "longitude", "timestamp", "local_timestamp", "temperature_c",
                     "humidity_pct", "apparent_temperature_c", "precipitation_mm", "wind_speed_kmh",
                     "wind_gusts_kmh", "weather_code", "weather_description", "pressure_hpa", "alert_level",
                     "alert_message"]


def _decimal_parts(col: str) -> dict[str, Column]:
    """A double as written in decimal: ``digits`` times ten to the ``power``."""
    text = F.col(col).cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?\d+)\.(\d+)(?:E(-?\d+))?$", i)
    digits = F.concat(part(1), part(2)).try_cast("decimal(20,0)")
    return {"digits": digits, "power": F.when(digits.isNotNull(), F.coalesce(part(3).try_cast("int"), F.lit(0)) - F.length(part(2)))}


@F.pandas_udf(T.DoubleType())
def _exact_mean(sums: pd.Series, count: pd.Series) -> pd.Series:
    """Mean from the sum of digits for each power of ten, rounded once to one decimal half away from zero."""
    def mean(parts, n) -> float | None:
        total = sum((Fraction(int(p["digits"])) * Fraction(10) ** int(p["power"]) for p in parts), Fraction(0))
        tenths = math.floor(abs(total) * 10 / int(n) + Fraction(1, 2)) if n else None
        return None if tenths is None else math.copysign(1, total) * float(Fraction(tenths, 10))

    return pd.Series([mean(s, n) for s, n in zip(sums, count)], dtype="float64")


def _headline(rows: DataFrame, keys: list[str], counts: dict[str, Column]) -> DataFrame:
    """Row counts, mean temperature and strongest wind per key.

    Temperatures are added up for each power of ten, which is exact whatever their size, and needs a few sums per key.
    """
    parts = rows.withColumns(_decimal_parts("temperature_c")).groupBy(*keys, "power").agg(
        F.sum("digits").alias("digits"), F.count("digits").alias("n"), F.max("wind_speed_kmh").alias("wind_speed_kmh"),
        *[F.count_if(c).alias(name) for name, c in counts.items()])
    sums = F.collect_list(F.when(F.col("n") > 0, F.struct("power", F.col("digits").cast("string").alias("digits"))))
    whole = parts.groupBy(*keys).agg(sums.alias("sums"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), _rounded_max("wind_speed_kmh").alias("max_wind_kmh"),
                                     *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return whole.withColumn("avg_temp_c", F.when(F.col("n") > 0, _exact_mean("sums", "n")))


def _rounded_max(col: str):
    return F.round(F.max(col), 1)


def current_conditions(latest: DataFrame) -> DataFrame:
    """The snapshot in city code-point order with its 1-based position."""
    return with_position(latest.select(*CONDITION_COLUMNS), ["city"]).select(
        F.col("position").cast("int"), *CONDITION_COLUMNS)


def summary_stats(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Headline figures in one pass: the snapshot and history rows are unioned and
    aggregated together, so no join of single-row results is needed."""
    snap = latest.select(F.lit(True).alias("__snap"), "temperature_c", "wind_speed_kmh", "alert_level")
    hist = history.select(F.lit(False).alias("__snap"), F.lit(None).cast("double").alias("temperature_c"),
                          F.lit(None).cast("double").alias("wind_speed_kmh"), F.lit(None).cast("string").alias("alert_level"))
    both = snap.unionByName(hist)
    counts = {"city_count": F.col("__snap"), "active_alerts": F.col("__snap") & (F.col("alert_level") != rules.NORMAL), "data_points": ~F.col("__snap")}
    return _headline(both, [], counts).select("city_count", "avg_temp_c", "max_wind_kmh", "active_alerts", "data_points")


def country_summary(latest: DataFrame) -> DataFrame:
    """Headline figures per country of the snapshot (NULL country is one group)."""
    counts = {"city_count": F.lit(True), "active_alerts": F.col("alert_level") != rules.NORMAL}
    return _headline(latest, ["country"], counts).select("country", "city_count", "avg_temp_c", "max_wind_kmh", "active_alerts")


def wind_ranking(latest: DataFrame) -> DataFrame:
    """Cities with a wind reading from calmest to windiest, with a label."""
    rows = latest.where(F.col("wind_speed_kmh").isNotNull()).select("city", "wind_speed_kmh")
    ranked = with_position(rows, ["wind_speed_kmh", "city"])
    return ranked.select(F.col("position").cast("int"), "city", "wind_speed_kmh",
                         F.concat(fixed(F.col("wind_speed_kmh")), F.lit(" km/h")).alias("label"))


def map_points(latest: DataFrame) -> DataFrame:
    """Markers for cities with both coordinates: colour by level, readings, tooltip."""
    temp = with_unit(F.col("temperature_c"), "°C")
    return (latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("city", "latitude", "longitude",
                    level_attribute(F.col("alert_level"), "marker_color").alias("marker_color"),
                    "weather_description", F.upper("alert_level").alias("level_text"),
                    temp.alias("temperature_text"), with_unit(F.col("wind_speed_kmh"), " km/h").alias("wind_text"),
                    F.concat(F.col("city"), F.lit(" — "), temp).alias("tooltip")))


def condition_cards(latest: DataFrame) -> DataFrame:
    """Per-city card data: place, local time, condition, level styling, readings."""
    return latest.select(
        "city", "country", "local_timestamp", "weather_description", "alert_level",
        level_attribute(F.col("alert_level"), "color").alias("color"),
        level_attribute(F.col("alert_level"), "icon").alias("icon"),
        with_unit(F.col("temperature_c"), "°C").alias("temperature_text"),
        with_unit(F.col("apparent_temperature_c"), "°C").alias("apparent_text"),
        with_unit(F.col("wind_speed_kmh"), "").alias("wind_text"),
        with_unit(F.col("precipitation_mm"), "").alias("precipitation_text"),
        with_unit(F.col("humidity_pct"), "%", decimals=0).alias("humidity_text"))


def daily_summary(latest: DataFrame) -> DataFrame:
    """The scheduled report: one line per city of current conditions, by city."""
    rows = latest.select(
        "city", F.coalesce(F.col("country"), F.lit(rules.DASH)).alias("country"),
        with_unit(F.col("temperature_c"), "°C").alias("temperature_text"),
        F.concat(F.coalesce(fixed(F.col("wind_speed_kmh")), F.lit(rules.DASH)), F.lit(" km/h")).alias("wind_text"),
        "alert_level", level_attribute(F.col("alert_level"), "color").alias("color"))
    return with_position(rows, ["city"]).select(F.col("position").cast("int"), "city", "country",
                                                "temperature_text", "wind_text", "alert_level", "color")


def default_pair(latest: DataFrame) -> DataFrame:
    """The first two cities by code point, as the default comparison (a top-2)."""
    two = latest.select("city").orderBy("city").limit(2)
    agg = two.agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("city")).alias("__c"))
    return agg.where(F.col("__n") == 2).select(F.col("__c")[0].alias("city_a"), F.col("__c")[1].alias("city_b"))


def level_attributes(enriched: DataFrame) -> DataFrame:
    """Colour, icon and marker colour of every level present in the data."""
    levels = enriched.select("alert_level").distinct()
    return levels.select("alert_level", level_attribute(F.col("alert_level"), "color").alias("color"),
                         level_attribute(F.col("alert_level"), "icon").alias("icon"),
                         level_attribute(F.col("alert_level"), "marker_color").alias("marker_color"))


def compare_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests that name two different cities."""
    return (requests.select("request_id", "city_a", "city_b").distinct()
            .where(F.col("city_a").isNotNull() & F.col("city_b").isNotNull() & (F.col("city_a") != F.col("city_b"))))


def city_compare(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Current conditions of both cities of each valid request side by side."""
    req = compare_requests(requests)
    # Read for either side, and working it out means decoding every reading.
    latest = stored(latest.select("city", "temperature_c", "wind_speed_kmh", "alert_level"))
    side = lambda s: latest.select(F.col("city").alias(f"city_{s}"), F.col("temperature_c").alias(f"temperature_{s}"),
                                   F.coalesce(F.col("wind_speed_kmh"), F.lit(0.0)).alias(f"wind_{s}"),
                                   F.col("alert_level").alias(f"alert_level_{s}"))
    return (req.join(side("a"), "city_a").join(side("b"), "city_b")
            .select("request_id", "city_a", "city_b", "temperature_a", "temperature_b", "wind_a", "wind_b",
                    "alert_level_a", "alert_level_b"))


def city_compare_history(compare: DataFrame, window_rows: DataFrame) -> DataFrame:
    """The window history of each side of each valid request (series not aligned)."""
    sides = compare.select("request_id", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("city_a").alias("city")),
        F.struct(F.lit("b").alias("side"), F.col("city_b").alias("city")))).alias("__s"))
    sides = sides.select("request_id", "__s.side", "__s.city")
    return (sides.join(window_rows.select("city", "partition", "offset", "parsed_time", "temperature_c"), "city")
            .select("request_id", "side", "city", "partition", "offset", "parsed_time", "temperature_c"))
