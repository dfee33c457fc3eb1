"""Per-batch data-quality checks, their digests, and freshness of the snapshot.

Checks only report: no row is removed from any table because of them.
Issues carry their batch and a sort key (check, arrival order, field) so that
digests list them in a stable order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.formatting import fixed, shortest_decimal
from meteoflow.functions.timeparse import minutes_between, utc_instant

ORDER = ["arrival", "partition", "offset"]
ISSUE_COLUMNS = ["batch_id", "check_no", "partition", "offset", "field_no", "check", "severity", "message"]


def _city_text(col: str = "city"):
    return F.coalesce(F.col(col), F.lit("Unknown"))


def record_count_issues(decoded: DataFrame, expected: int) -> DataFrame:
    """Batches with fewer rows than the registry has stations (critical)."""
    counts = decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") < F.lit(expected))
            .select("batch_id", "n", F.lit("Record Count").alias("check"), F.lit("critical").alias("severity"),
                    F.format_string("Batch %d: Only %d/%d cities received", F.col("batch_id"), F.col("n"),
                                    F.lit(expected)).alias("message")))


def null_field_issues(decoded: DataFrame) -> DataFrame:
    """One warning per row and missing critical reading, in field order."""
    entries = F.array_compact(F.array(*[
        F.when(F.col(name).isNull(), F.struct(F.lit(i).alias("field_no"), F.lit(name).alias("field")))
        for i, name in enumerate(rules.NULL_CHECKED_FIELDS, start=1)]))
    exploded = decoded.select("batch_id", "partition", "offset", "arrival", "city",
                              F.explode(entries).alias("__f"))
    return exploded.select(
        "batch_id", "partition", "offset", "arrival", F.col("__f.field_no").alias("field_no"),
        F.col("__f.field").alias("field"), F.lit("Null Fields").alias("check"), F.lit("warning").alias("severity"),
        F.concat(F.lit("NULL "), F.col("__f.field"), F.lit(" for "), _city_text(), F.lit(" in batch "),
                 F.col("batch_id").cast("string")).alias("message"))


def duplicate_issues(decoded: DataFrame) -> DataFrame:
    """One warning for every repeat of a city within a batch (n rows give n-1).

    The first occurrence per (batch, city) comes from a partially aggregated
    min; the repeats are all other rows, found by an anti-join on the unique
    message identity, so a hot city never lands whole in one task.
    """
    firsts = (decoded.groupBy("batch_id", "city").agg(F.min(F.struct(*ORDER)).alias("__first"))
              .select(F.col("__first.partition").alias("partition"), F.col("__first.offset").alias("offset")))
    repeats = decoded.join(firsts, ["partition", "offset"], "left_anti")
    return repeats.select(
        "batch_id", "partition", "offset", "arrival", "city", F.lit("Duplicates").alias("check"),
        F.lit("warning").alias("severity"),
        F.concat(F.lit("Duplicate city "), _city_text(), F.lit(" in batch "),
                 F.col("batch_id").cast("string")).alias("message"))


def temperature_issues(decoded: DataFrame, low: float = rules.TEMPERATURE_RANGE[0],
                       high: float = rules.TEMPERATURE_RANGE[1]) -> DataFrame:
    """Warning for each temperature outside [low, high]; NULL passes."""
    t = F.col("temperature_c")
    return (decoded.where((t < low) | (t > high))
            .select("batch_id", "partition", "offset", "arrival", F.lit("Temperature Anomaly").alias("check"),
                    F.lit("warning").alias("severity"),
                    F.concat(_city_text(), F.lit(" has anomalous temperature: "), shortest_decimal(t),
                             F.lit(f"°C (expected {low}–{high}°C)")).alias("message")))


def issues_with_order(decoded: DataFrame, expected: int) -> DataFrame:
    """All issues with ``arrival`` kept as a sort key (NULL for batch-level issues).

    Two passes over the decoded rows: one aggregation per (batch, city) gives
    both the batch row counts and each city's first occurrence (partial
    aggregation, so a busy city is combined map-side); one row pass then
    emits the missing-field, repeat and temperature issues of every row.
    """
    per_city = decoded.groupBy("batch_id", "city").agg(
        F.min(F.struct(*ORDER)).alias("__first"), F.count(F.lit(1)).alias("__n"))
    counts = per_city.groupBy("batch_id").agg(F.sum("__n").alias("n"))
    one = (counts.where(F.col("n") < F.lit(expected))
           .select("batch_id", F.lit(1).alias("check_no"), F.lit(None).cast("int").alias("partition"),
                   F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("arrival"),
                   F.lit(None).cast("int").alias("field_no"), F.lit("Record Count").alias("check"),
                   F.lit("critical").alias("severity"),
                   F.format_string("Batch %d: Only %d/%d cities received", F.col("batch_id"), F.col("n"),
                                   F.lit(expected)).alias("message")))
    firsts = per_city.select(F.col("__first.partition").alias("partition"),
                             F.col("__first.offset").alias("offset"), F.lit(True).alias("__is_first"))
    rows = decoded.join(firsts, ["partition", "offset"], "left")
    city, batch = _city_text(), F.col("batch_id").cast("string")
    low, high = rules.TEMPERATURE_RANGE
    t = F.col("temperature_c")

    def issue(check_no, field_no, check, message):
        return F.struct(F.lit(check_no).alias("check_no"), F.lit(field_no).cast("int").alias("field_no"),
                        F.lit(check).alias("check"), message.alias("message"))

    entries = [F.when(F.col(name).isNull(), issue(2, i, "Null Fields", F.concat(
        F.lit(f"NULL {name} for "), city, F.lit(" in batch "), batch)))
        for i, name in enumerate(rules.NULL_CHECKED_FIELDS, start=1)]
    entries.append(F.when(F.col("__is_first").isNull(), issue(3, None, "Duplicates", F.concat(
        F.lit("Duplicate city "), city, F.lit(" in batch "), batch))))
    entries.append(F.when((t < low) | (t > high), issue(4, None, "Temperature Anomaly", F.concat(
        city, F.lit(" has anomalous temperature: "), shortest_decimal(t), F.lit(f"°C (expected {low}–{high}°C)")))))
    row_issues = rows.select("batch_id", "partition", "offset", "arrival",
                             F.explode(F.array_compact(F.array(*entries))).alias("__i"))
    rest = row_issues.select("batch_id", F.col("__i.check_no").alias("check_no"), "partition", "offset", "arrival",
                             F.col("__i.field_no").alias("field_no"), F.col("__i.check").alias("check"),
                             F.lit("warning").alias("severity"), F.col("__i.message").alias("message"))
    return one.unionByName(rest)


def batch_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))


def dq_issues(decoded: DataFrame, expected: int) -> DataFrame:
    """Bag union of the four checks with check_no and field_no."""
    return issues_with_order(decoded, expected).select(*ISSUE_COLUMNS)


def batch_quality_summary(decoded: DataFrame, issues: DataFrame) -> DataFrame:
    """Per batch: rows, critical and warning counts, passed when both are 0."""
    rows = batch_counts(decoded)
    counts = issues.groupBy("batch_id").agg(
        F.count_if(F.col("severity") == "critical").alias("critical_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"))
    joined = rows.join(counts, "batch_id", "left").fillna(0, ["critical_count", "warning_count"])
    return joined.select("batch_id", "row_count", F.col("critical_count").cast("bigint"),
                         F.col("warning_count").cast("bigint"),
                         ((F.col("critical_count") == 0) & (F.col("warning_count") == 0)).alias("passed"))


def issue_digest(issues_ordered: DataFrame) -> DataFrame:
    """One readable digest per (batch, severity), every issue listed in order.

    The digest is one text value by definition, so a batch's issues of one
    severity meet in one row; the per-issue detail stays in the issue table.
    """
    line = F.concat(F.lit("["), F.upper("severity"), F.lit("] "), F.col("check"), F.lit(": "), F.col("message"))
    key = F.struct(F.col("check_no"), F.col("arrival"), F.col("partition"), F.col("offset"), F.col("field_no"),
                   line.alias("line"))
    grouped = issues_ordered.groupBy("batch_id", "severity").agg(
        F.count(F.lit(1)).alias("issue_count"), F.array_sort(F.collect_list(key)).alias("__lines"))
    heading = F.when(F.col("severity") == "critical",
                     F.format_string("Batch %d critical issues:", F.col("batch_id"))) \
        .otherwise(F.format_string("Batch %d warnings:", F.col("batch_id")))
    body = F.array_join(F.transform("__lines", lambda x: x["line"]), "\n")
    return grouped.select("batch_id", "severity", "issue_count", F.concat(heading, F.lit("\n\n"), body).alias("digest"))


def freshness(latest: DataFrame, as_of: str, stale_minutes: int = rules.STALE_AFTER_MINUTES) -> DataFrame:
    """Cities whose current reading is more than ``stale_minutes`` old at ``as_of``."""
    lag = minutes_between(utc_instant(as_of), F.col("event_time"))
    return (latest.where(F.col("event_time").isNotNull())
            .select("city", "event_time", lag.alias("lag_minutes"))
            .where(F.col("lag_minutes") > stale_minutes))


def stale_digest(latest: DataFrame, as_of: str, stale_minutes: int = rules.STALE_AFTER_MINUTES) -> DataFrame:
    """One status row: 'critical' for an empty snapshot, else 'warning' with the
    stale cities (oldest first) or 'ok'.  A single global aggregation."""
    lag = minutes_between(utc_instant(as_of), F.col("event_time"))
    is_stale = F.col("event_time").isNotNull() & (lag > stale_minutes)
    line = F.concat(F.col("city"), F.lit(" ("), fixed(lag, 0), F.lit("m ago)"))
    agg = latest.agg(
        F.count(F.lit(1)).alias("__cities"),
        F.count_if(is_stale).alias("stale_count"),
        F.array_sort(F.collect_list(F.when(is_stale, F.struct(F.col("event_time"), F.col("city"), line.alias("l")))))
        .alias("__lines"))
    message = F.concat(F.lit("Stale data detected:\n"), F.array_join(F.transform("__lines", lambda x: x["l"]), "\n"))
    return agg.select(
        F.col("stale_count").cast("bigint"),
        F.when(F.col("__cities") == 0, "critical").when(F.col("stale_count") > 0, "warning")
        .otherwise("ok").alias("status"),
        F.when((F.col("__cities") > 0) & (F.col("stale_count") > 0), message).alias("message"))


def digest_events(digests: DataFrame) -> DataFrame:
    """One operator event per quality digest."""
    return digests.select(F.lit("quality").alias("source"), F.col("batch_id").cast("string").alias("batch"),
                          F.col("digest").alias("message"))


def error_events(digests: DataFrame, stale: DataFrame) -> DataFrame:
    """Operator events: one per quality digest, one for staleness when any city is stale."""
    fresh = stale.where(F.col("stale_count") > 0).select(
        F.lit("freshness").alias("source"), F.lit("Unknown batch").alias("batch"), "message")
    return digest_events(digests).unionByName(fresh)
