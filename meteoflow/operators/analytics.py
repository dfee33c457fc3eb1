"""Analytical queries over enriched readings: rollups, gaps, sketches, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.alerts import level_of_rank, level_rank
from meteoflow.operators.scan import prefix_scan, segment, stored
from meteoflow.functions.timeparse import utc_hour, utc_wall_clock

_HOUR_US = 3_600_000_000
# Tasks that share the readings of one city where they meet its latest time.
_CITY_SALTS = 16


def hourly_station_rollup(enriched: DataFrame) -> DataFrame:
    """Per city and UTC hour of event time: counts, temperature range and mean,
    strongest wind, precipitation total and worst level.  All aggregates are
    mergeable, so the same plan runs as a streaming aggregation."""
    rows = enriched.where(F.col("event_time").isNotNull())
    return (rows.groupBy("city", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature_c").alias("temp_min"),
                 F.avg("temperature_c").alias("temp_avg"), F.max("temperature_c").alias("temp_max"),
                 F.max("wind_speed_kmh").alias("wind_max"), F.sum("precipitation_mm").alias("precip_sum"),
                 F.max(level_rank(F.col("alert_level"))).alias("__worst"))
            .withColumn("worst_level", level_of_rank(F.col("__worst"))).drop("__worst"))


def reporting_gaps(enriched: DataFrame, stations: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Gaps of more than ``gap_minutes`` between consecutive distinct reading
    times of each registered station.  The previous time comes from a
    segmented scan, so a station with most of the rows is still split."""
    times = (enriched.where(F.col("event_time").isNotNull())
             .join(stations.select("city").distinct(), "city", "left_semi")
             .select("city", "event_time").distinct())
    seg = segment(times, ["city"], ["event_time"])
    scanned = prefix_scan(seg, ["city"], ["event_time"], lags={"__prev": F.col("event_time")})
    minutes = (F.unix_micros("event_time") - F.unix_micros("__prev")) / F.lit(60_000_000.0)
    return (scanned.where(F.col("__prev").isNotNull())
            .select("city", F.col("__prev").alias("gap_start"), F.col("event_time").alias("gap_end"),
                    minutes.alias("gap_minutes"))
            .where(F.col("gap_minutes") > gap_minutes))


def late_arrivals(decoded_timed: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Readings that reached the topic more than ``late_minutes`` after their fetch."""
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(60_000_000.0)
    return (decoded_timed.where(F.col("event_time").isNotNull())
            .select("partition", "offset", "city", "event_time", "arrival", delay.alias("delay_minutes"))
            .where(F.col("delay_minutes") > late_minutes))


def approx_reporting_stations(decoded: DataFrame, sketch_size: int = 14) -> DataFrame:
    """Distinct reporting cities per arrival hour from a theta sketch, in one pass.

    The sketch keeps up to 2 ** ``sketch_size`` hashes an hour, so smaller
    counts are exact; larger ones are about 1 % off.
    """
    return (decoded.where(F.col("city").isNotNull()).groupBy(utc_hour(F.col("arrival")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("city"), sketch_size)).cast("bigint").alias("approx_cities")))


def approx_temperature_percentiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of temperature per country (rank error 1/accuracy)."""
    q = F.percentile_approx("temperature_c", [0.5, 0.9, 0.99], accuracy)
    return (enriched.where(F.col("temperature_c").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("country", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def top_alert_cities(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k cities with the most non-normal readings.

    Per-city counts are an ordinary partially aggregated groupBy (one row per
    city and input partition crosses the shuffle), so they are exact and cheap;
    the top k is a bounded take-ordered.
    """
    counts = (enriched.where(F.col("alert_level") != rules.NORMAL)
              .groupBy("city").agg(F.count(F.lit(1)).alias("alert_count")))
    top = counts.orderBy(F.desc("alert_count"), F.asc("city")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("alert_count"), F.asc("city"))).cast("int")
                      .alias("rank"), "city", "alert_count")


def local_hour(local_text: str = "local_timestamp", instant: str = "event_time"):
    """Hour of the local wall clock from the rendered local time, UTC hour otherwise."""
    text = F.col(local_text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:"), F.substring(text, 12, 2).cast("int")) \
        .otherwise(F.hour(utc_wall_clock(F.col(instant))))


def temperature_profile(enriched: DataFrame) -> DataFrame:
    """Each station's usual temperature per local hour: count, mean and spread."""
    rows = enriched.where(F.col("temperature_c").isNotNull() & F.col("event_time").isNotNull())
    return (rows.withColumn("local_hour", local_hour())
            .groupBy("city", "local_hour")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("temperature_c").alias("expected_c"),
                 F.stddev_samp("temperature_c").alias("spread_c")))


def temperature_anomalies(enriched: DataFrame, profile: DataFrame, z_limit: float = 3.0,
                          min_samples: int = 4, min_spread: float = 0.5) -> DataFrame:
    """Score every reading against its station's profile for the local hour.

    z = (t - expected) / max(spread, min_spread); a reading departs from the
    usual when |z| > z_limit and the profile has at least ``min_samples``.
    """
    rows = (enriched.where(F.col("temperature_c").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("local_hour", local_hour()))
    scored = rows.join(profile, ["city", "local_hour"], "left")
    spread = F.greatest(F.coalesce(F.col("spread_c"), F.lit(min_spread)), F.lit(min_spread))
    z = (F.col("temperature_c") - F.col("expected_c")) / spread
    return scored.select("partition", "offset", "city", "event_time", "local_hour", "temperature_c",
                         "expected_c", "spread_c", "samples", z.alias("z_score"),
                         ((F.abs(z) > z_limit) & (F.col("samples") >= min_samples)).alias("is_anomaly"))


def temperature_nowcast(enriched: DataFrame, lookback_hours: float = 3.0, horizon_minutes: int = 15) -> DataFrame:
    """Predict each station's temperature at its next poll round.

    Per city, an ordinary least-squares line of temperature on time is fitted
    to the readings of the last ``lookback_hours`` before the city's latest
    reading, from sums that aggregate map-side (the readings of a city are
    spread over several tasks before that); the line is evaluated
    ``horizon_minutes`` after that reading.  With one distinct time the
    prediction is the mean (persistence).
    """
    rows = enriched.where(F.col("temperature_c").isNotNull() & F.col("event_time").isNotNull()) \
        .select("city", "temperature_c", F.unix_micros("event_time").alias("__us"))
    rows = stored(rows)  # read twice below, and working it out means decoding and enriching every reading
    last = (rows.groupBy("city").agg(F.max("__us").alias("__last"))
            .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(_CITY_SALTS - 1)))))
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64("__us"), F.lit(_CITY_SALTS)).cast("int"))
    recent = (salted.join(last, ["city", "__salt"])
              .where(F.col("__us") >= F.col("__last") - F.lit(int(lookback_hours * _HOUR_US))))
    x = (F.col("__us") - F.col("__last")) / F.lit(float(_HOUR_US))
    y = F.col("temperature_c")
    fit = recent.groupBy("city", "__last").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    den = F.col("n_points") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.abs(den) > 1e-12, (F.col("n_points") * F.col("sxy") - F.col("sx") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n_points")
    h = horizon_minutes / 60.0
    return fit.select(
        "city", F.timestamp_micros("__last").alias("last_event_time"),
        F.timestamp_micros(F.col("__last") + F.lit(horizon_minutes * 60_000_000)).alias("predicted_time"),
        "n_points", slope.alias("slope_c_per_hour"), (intercept + slope * F.lit(h)).alias("predicted_temperature_c"))


def late_arrival_summary(decoded_timed: DataFrame, late_minutes: int = 10, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: readings with a readable time, how many were late, and the
    median, 95th percentile and maximum delay of the late ones (minutes).
    Used to size trigger intervals and watermarks."""
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(60_000_000.0)
    rows = (decoded_timed.where(F.col("event_time").isNotNull())
            .select(utc_hour(F.col("arrival")).alias("hour"), delay.alias("__d")))
    late = F.col("__d") > late_minutes
    q = F.percentile_approx(F.when(late, F.col("__d")), [0.5, 0.95], accuracy)
    return (rows.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late"), q.alias("__q"),
                 F.max(F.when(late, F.col("__d"))).alias("max_delay_minutes"))
            .select("hour", "readings", "late", F.col("__q")[0].alias("p50_delay_minutes"),
                    F.col("__q")[1].alias("p95_delay_minutes"), "max_delay_minutes"))


def country_hourly_alerts(enriched: DataFrame) -> DataFrame:
    """Per country (NULL is one group) and UTC hour of event time: readings,
    non-normal readings, their share and the worst level seen."""
    rows = enriched.where(F.col("event_time").isNotNull())
    non_normal = F.col("alert_level") != rules.NORMAL
    return (rows.groupBy("country", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(non_normal).alias("alerts"),
                 F.max(level_rank(F.col("alert_level"))).alias("__worst"))
            .select("country", "hour", "readings", "alerts",
                    (F.col("alerts") / F.col("readings")).alias("alert_share"),
                    level_of_rank(F.col("__worst")).alias("worst_level")))
