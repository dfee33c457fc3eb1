"""History table: append, retention and the dashboard's time-window reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.operators.scan import with_position
from meteoflow.schemas import HISTORY_COLUMNS
from meteoflow.functions.timeparse import utc_instant

_HOUR_US = 3_600_000_000


def history_rows(enriched: DataFrame) -> DataFrame:
    """Rows appended to history: every enriched reading without its message."""
    return enriched.select(*HISTORY_COLUMNS)


def retention_cutoff(as_of: str, hours: int = rules.RETENTION_HOURS):
    return utc_instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")


def retain(rows: DataFrame, as_of: str, hours: int = rules.RETENTION_HOURS, time_col: str = "event_time") -> DataFrame:
    """Keep rows at most ``hours`` old at ``as_of`` (inclusive) or with an unreadable time."""
    return rows.where(F.col(time_col).isNull() | (F.col(time_col) >= retention_cutoff(as_of, hours)))


def history_window(history: DataFrame, as_of: str, hours: int = rules.HISTORY_HOURS,
                   with_positions: bool = True) -> DataFrame:
    """History of the last ``hours`` before ``as_of`` (no upper bound), oldest first."""
    since = utc_instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    rows = (history.where(F.col("event_time") >= since)
            .select("partition", "offset", "arrival", "city", "country", "timestamp",
                    F.col("event_time").alias("parsed_time"), "local_timestamp", "temperature_c", "humidity_pct",
                    "precipitation_mm", "wind_speed_kmh", "weather_code", "weather_description", "alert_level"))
    if not with_positions:
        return rows
    return with_position(rows, ["parsed_time", "arrival", "partition", "offset"])


def temperature_series(window_rows: DataFrame) -> DataFrame:
    """Per city, the time-ordered temperature points of the window (not resampled).

    ``point_no`` is the place within the city; it is a running count over
    segments, so a city with most of the rows is still numbered in parallel.
    """
    from meteoflow.operators.scan import prefix_scan, segment

    pts = window_rows.where(F.col("temperature_c").isNotNull()).select(
        "city", "partition", "offset", "arrival", "parsed_time", "temperature_c")
    order = ["parsed_time", "arrival", "partition", "offset"]
    seg = segment(pts, ["city"], order)
    numbered = prefix_scan(seg, ["city"], order, sums={"point_no": F.lit(1)})
    return numbered.select("city", F.col("point_no").cast("bigint"), "partition", "offset", "parsed_time",
                           "temperature_c")


def parse_city_list(text):
    """Typed comma list -> array of trimmed, non-empty names (empty means all)."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","),
                        lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(items, lambda s: s != "")


def history_city_filter(history: DataFrame, requests: DataFrame, as_of: str,
                        default_hours: int = rules.HISTORY_HOURS, salts: int = 16) -> DataFrame:
    """Answer each (city list, hours) request against history with equi-joins only.

    A row qualifies for look-back h exactly when its age bucket
    b = ceil(age / 1 h) (0 for rows not older than as_of) is <= h, so each
    request is expanded to its allowed buckets 0..h (at most 25) and joined on
    (city, bucket), or on the bucket alone for an all-cities request.  The
    join also carries a salt taken from the row identity, with the (small)
    request side copied once per salt, so one busy city or one bucket never
    lands in a single task even when the request side is not broadcast.
    """
    age_us = F.unix_micros(utc_instant(as_of)) - F.unix_micros(F.col("event_time"))
    bucket = F.greatest(F.ceil(age_us / F.lit(float(_HOUR_US))), F.lit(0)).cast("long")
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)).cast("int")
    rows = (history.where(F.col("event_time").isNotNull())
            .select("partition", "offset", "city", F.col("event_time").alias("parsed_time"), "temperature_c",
                    "alert_level", bucket.alias("__bucket"), salt.alias("__salt")))
    req = requests.select("request_id", parse_city_list(F.col("cities")).alias("__items"),
                          F.coalesce(F.col("hours"), F.lit(default_hours)).alias("__hours"))
    req = (req.withColumn("__bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__hours").cast("long"))))
           .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    # A request for all cities has NULL for a city; each row looks for its own city and for NULL, in one pass.
    asked = F.when(F.size("__items") > 0, F.array_distinct("__items")).otherwise(F.array(F.lit(None).cast("string")))
    req = req.select("request_id", F.col("__bucket").alias("__rbucket"), F.col("__salt").alias("__rsalt"), F.explode(asked).alias("__asked"))
    looked = rows.withColumn("__city", F.explode(F.array_distinct(F.array(F.col("city"), F.lit(None).cast("string")))))
    matches = ((F.col("__bucket") == F.col("__rbucket")) & (F.col("__salt") == F.col("__rsalt"))
               & F.col("__city").eqNullSafe(F.col("__asked")))
    return looked.join(req, matches).select("request_id", "partition", "offset", "city", "parsed_time", "temperature_c", "alert_level")
