"""Order- and state-dependent operators: snapshot, alert logging, latch, episodes.

Each takes rows with an explicit arrival order (arrival, partition, offset)
and, where it depends on time, an explicit ``as_of`` or batch end, so results
never depend on wall clock, partitioning or how input was split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.alerts import level_of_rank, level_rank
from meteoflow.functions.formatting import with_unit
from meteoflow.operators.scan import greedy_cooldown, logging_batches, prefix_scan, segment, stored
from meteoflow.schemas import ALERT_TABLE_COLUMNS, CANDIDATE_COLUMNS, CURRENT_COLUMNS
from meteoflow.functions.timeparse import parse_instant, utc_instant

ORDER = ["arrival", "partition", "offset"]
_HOUR_US = 3_600_000_000


def latest_per_city(enriched: DataFrame) -> DataFrame:
    """Each city's last-arriving row: the net effect of upserting rows in arrival order.

    One aggregation with map-side partial results (max by arrival order), so a
    hot city adds one row per input partition to the shuffle, not all its rows.
    Columns that the readings come without are left out of the result.
    """
    rest = [c for c in CURRENT_COLUMNS if c != "city" and c in enriched.columns]
    latest = enriched.groupBy("city").agg(
        F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("__row"))
    return latest.select("city", *[F.col(f"__row.{c}").alias(c) for c in rest])


def upsert_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch of enriched rows to the current table keyed by city.

    Every city takes its last-arriving row, NULLs included, so batches may come
    in any order and re-applying one changes nothing.
    """
    return latest_per_city(current.select(*CURRENT_COLUMNS).unionByName(latest_per_city(batch).select(*CURRENT_COLUMNS)))


def alert_candidates(enriched: DataFrame) -> DataFrame:
    """Rows that may be logged: any level but normal, with a non-empty message."""
    return (enriched.where((F.col("alert_level") != rules.NORMAL) & F.col("alert_message").isNotNull()
                           & (F.col("alert_message") != ""))
            .select(*CANDIDATE_COLUMNS))


def alert_cooldown(candidates: DataFrame, cooldown_minutes: int = rules.ALERT_COOLDOWN_MINUTES) -> DataFrame:
    """Backfill logging: per city and level, keep a candidate only when it is more
    than the cooldown after the last kept one (by event time, ties by arrival)."""
    candidates = stored(candidates.select(*CANDIDATE_COLUMNS))
    kept = greedy_cooldown(candidates, ["city", "alert_level"], "event_time", ORDER,
                           ["partition", "offset"], cooldown_minutes * 60_000_000)
    return candidates.join(kept, ["partition", "offset"], "left_semi").select(*CANDIDATE_COLUMNS)


def log_event_times(log: DataFrame) -> DataFrame:
    """(city, alert_level) -> latest parsed event time of a stored alert log."""
    return (log.withColumn("__e", F.unix_micros(parse_instant(F.col("timestamp"))))
            .groupBy("city", "alert_level").agg(F.max("__e").alias("__m0")))


def cooldown_state(log: DataFrame | None = None, logged: DataFrame | None = None,
                   previous: DataFrame | None = None) -> DataFrame | None:
    """(city, alert_level, __m0): latest logged event time (micros) per key.

    This is all the live logger needs to know about the log, so a stream keeps
    it as a small committed table instead of re-reading the log.
    """
    parts = []
    if previous is not None:
        parts.append(previous.select("city", "alert_level", "__m0"))
    if log is not None:
        parts.append(log_event_times(log))
    if logged is not None:
        parts.append(logged.groupBy("city", "alert_level").agg(F.max(F.unix_micros("event_time")).alias("__m0")))
    if not parts:
        return None
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy("city", "alert_level").agg(F.max("__m0").alias("__m0"))


def alert_log_insert(candidates: DataFrame, prior_log: DataFrame | None = None,
                     trigger_seconds: int = rules.TRIGGER_SECONDS,
                     cooldown_minutes: int = rules.ALERT_COOLDOWN_MINUTES,
                     prior_state: DataFrame | None = None, in_pieces: bool = True) -> DataFrame:
    """Live logging: a candidate is logged unless the log already holds the same
    city and level with an event time at or after (its batch end - cooldown).

    Logged rows join the log at once, so within a (city, level, batch) the
    candidates are logged in arrival order up to and including the first one
    that itself falls inside the cooldown window; the rest are suppressed.
    Whether a batch logs anything depends only on the largest event time
    logged before it, a small per-(city, level, batch) summary that is chained
    per key in batch order.  Rows with a NULL event time never suppress.
    ``in_pieces`` spreads a key's batches over tasks (see ``logging_batches``).
    """
    gap = cooldown_minutes * 60_000_000
    keys = ["city", "alert_level", "batch_id"]
    group = Window.partitionBy(*keys)
    c = (candidates
         .withColumn("__e", F.unix_micros(F.col("event_time")))
         .withColumn("__T", (F.col("batch_id") + 1) * F.lit(trigger_seconds * 1_000_000) - F.lit(gap))
         .withColumn("__ord", F.struct(*ORDER)))
    # first candidate of the (city, level, batch) that itself falls in the window,
    # and the largest event time up to it: one window, groups bounded by a batch
    c = c.withColumn("__j", F.min(F.when(F.col("__e") >= F.col("__T"), F.col("__ord"))).over(group))
    in_prefix = F.col("__j").isNull() | (F.col("__ord") <= F.col("__j"))
    prefix = c.withColumn("__P", F.max(F.when(in_prefix, F.col("__e"))).over(group)).where(in_prefix)
    if in_pieces:  # read twice below, and working it out means decoding and enriching every reading
        prefix = stored(prefix.drop("__ord", "__j"))
    summary = prefix.groupBy(*keys).agg(F.first("__P").alias("__P"), F.first("__T").alias("__T"))
    state_in = prior_state if prior_state is not None else (
        log_event_times(prior_log) if prior_log is not None else None)
    if state_in is not None:
        summary = summary.join(state_in, ["city", "alert_level"], "left")
    else:
        summary = summary.withColumn("__m0", F.lit(None).cast("long"))

    batches = summary.select(*keys, F.col("__T").alias("threshold"), F.col("__P").alias("produced"), F.col("__m0").alias("logged"))
    logged = prefix.join(logging_batches(batches, ["city", "alert_level"], in_pieces), keys, "left_semi")
    return logged.select(*CANDIDATE_COLUMNS)


NOTIFICATION_COLUMNS = ["partition", "offset", "arrival", "city", "country", "alert_level",
                        "alert_message", "temperature_c", "wind_speed_kmh"]


def latched_notifications(enriched: DataFrame) -> DataFrame:
    """Rows with the episode number (count of normal rows so far) per city.

    A severe or warning row notifies when it is the first of its level since
    the city last read normal; advisory rows change nothing.
    """
    seg = segment(enriched.select(*NOTIFICATION_COLUMNS), ["city"], ORDER)
    return prefix_scan(seg, ["city"], ORDER, sums={"__episode": F.col("alert_level") == rules.NORMAL})


def notification_latch(enriched: DataFrame, initial_latch: DataFrame | None = None) -> DataFrame:
    """Notify once per city and level (severe, warning latched separately) until
    the city reads normal again.  ``initial_latch`` (city, alert_level) holds
    levels already latched before these rows, as kept by a stream."""
    scanned = latched_notifications(enriched)
    levels = list(rules.NOTIFY_ICONS)
    payload = [c for c in NOTIFICATION_COLUMNS if c not in ("city", "alert_level")]
    firsts = (scanned.where(F.col("alert_level").isin(levels))
              .groupBy("city", "__episode", "alert_level")
              .agg(F.min(F.struct(*ORDER, *[c for c in payload if c not in ORDER])).alias("__r")))
    if initial_latch is not None:
        latched = initial_latch.select("city", "alert_level").withColumn("__episode", F.lit(0).cast("long"))
        firsts = firsts.join(latched, ["city", "__episode", "alert_level"], "left_anti")
    return firsts.select(*[F.col(f"__r.{c}").alias(c) if c in payload else F.col(c)
                           for c in NOTIFICATION_COLUMNS])


def latch_after(enriched: DataFrame, initial_latch: DataFrame | None = None) -> DataFrame:
    """Latch table (city, alert_level) after the rows: levels notified since the
    city's last normal row, plus earlier latches of cities with no normal row."""
    levels = list(rules.NOTIFY_ICONS)
    per_city = enriched.groupBy("city").agg(
        F.max(F.when(F.col("alert_level") == rules.NORMAL, F.struct(*ORDER))).alias("__last_normal"))
    tail = (enriched.join(per_city, "city")
            .where(F.col("alert_level").isin(levels)
                   & (F.col("__last_normal").isNull() | (F.struct(*ORDER) > F.col("__last_normal"))))
            .select("city", "alert_level").distinct())
    if initial_latch is None:
        return tail
    carried = (initial_latch.select("city", "alert_level")
               .join(per_city.where(F.col("__last_normal").isNotNull()), "city", "left_anti"))
    return tail.unionByName(carried).distinct()


def notification_outbox(notifications: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Outbox records for notifications instead of sending mail inline, with the columns to keep."""
    icon = F.try_element_at(F.create_map(*[x for k, v in rules.NOTIFY_ICONS.items() for x in (F.lit(k), F.lit(v))]),
                            F.col("alert_level"))
    return notifications.select(
        "partition", "offset", "city", "alert_level",
        F.concat(icon, F.lit(" ["), F.upper("alert_level"), F.lit("] Weather Alert — "), F.col("city")).alias("subject"),
        F.concat(F.col("city"), F.lit(", "), F.coalesce(F.col("country"), F.lit(rules.DASH))).alias("place"),
        "alert_message",
        with_unit(F.col("temperature_c"), "°C").alias("temperature_text"),
        with_unit(F.col("wind_speed_kmh"), " km/h").alias("wind_text"), *keep,
    )


def alert_episodes(enriched: DataFrame) -> DataFrame:
    """Runs of non-normal readings per city between normal ones, in arrival order.

    The readings of a run share the number of normal readings before them, so
    one scan finds the runs and only the runs are numbered.
    """
    abnormal = F.col("alert_level") != rules.NORMAL
    seg = segment(enriched.select("city", *ORDER, "alert_level"), ["city"], ORDER)
    scanned = prefix_scan(seg, ["city"], ORDER, sums={"__normals": ~abnormal})
    runs = (scanned.where(abnormal).groupBy("city", "__normals")
            .agg(F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"),
                 F.count(F.lit(1)).alias("readings"), F.max(level_rank(F.col("alert_level"))).alias("__peak")))
    totals = seg.groupBy("city").agg(F.count_if(~abnormal).alias("__all_normals"))
    number = F.row_number().over(Window.partitionBy("city").orderBy("__normals"))
    return (runs.join(totals, "city")
            .select("city", number.cast("int").alias("episode_no"), "first_arrival", "last_arrival", "readings",
                    level_of_rank(F.col("__peak")).alias("peak_level"),
                    (F.col("__normals") == F.col("__all_normals")).alias("ongoing")))


def alert_table(prior_log: DataFrame, logged: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The alert log: stored rows (id kept) plus newly logged rows (id NULL).

    ``with_arrival`` keeps the arrival of newly logged rows (NULL for stored
    ones) as a last column, for readers that break ties by arrival."""
    old = prior_log.select(
        F.col("id").cast("bigint"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "city", "timestamp",
        parse_instant(F.col("timestamp")).alias("event_time"), "local_timestamp", "alert_level", "alert_message",
        F.lit(None).cast("timestamp").alias("arrival"))
    new = logged.select(F.lit(None).cast("bigint").alias("id"), "partition", "offset", "city", "timestamp",
                        "event_time", "local_timestamp", "alert_level", "alert_message", "arrival")
    return old.unionByName(new).select(*ALERT_TABLE_COLUMNS, *(["arrival"] if with_arrival else []))


def active_alerts(alerts: DataFrame, as_of: str, hours: int = rules.HISTORY_HOURS) -> DataFrame:
    """Per city, the newest logged alert of the last ``hours`` (not the most severe).

    Ties on event time prefer newly logged rows, then later arrival, then the
    larger id.  One aggregation per city with a composite max.
    """
    since = utc_instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = alerts.where((F.col("event_time") >= since) & (F.col("alert_level") != rules.NORMAL))
    if "arrival" not in recent.columns:
        recent = recent.withColumn("arrival", F.lit(None).cast("timestamp"))
    rank = F.struct(F.col("event_time"), F.col("id").isNull(), F.col("arrival"), F.col("partition"),
                    F.col("offset"), F.col("id"))
    best = recent.groupBy("city").agg(F.max_by(F.struct("timestamp", "alert_level", "alert_message"), rank)
                                      .alias("__r"))
    return best.select("city", "__r.timestamp", "__r.alert_level", "__r.alert_message")
