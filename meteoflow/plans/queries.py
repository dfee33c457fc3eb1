"""The query catalog: every named query as a function of (spark, data folder).

A data folder holds the landed tables as ``<name>.parquet``: ``stations``,
``responses``, ``messages``, ``alert_log``, ``compare_requests`` and
``history_requests``.  Time-dependent queries are evaluated at ``as_of``, by
default the reporting instant of the landed span, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import rules
from meteoflow.functions.alerts import alert_level as grade
from meteoflow.functions.alerts import alert_message as compose
from meteoflow.functions.alerts import weather_description
from meteoflow.functions.formatting import with_unit
from meteoflow.operators import analytics, backtest, history, ingest, neighbours, quality, state, views
from meteoflow.operators.enrich import add_event_time, add_local_timestamp
from meteoflow.operators.enrich import enrich as enrich_readings
from meteoflow.operators.enrich import timezone_lookup as zones_of_cities
from meteoflow.plans import reports
from meteoflow.session import run_folder
from meteoflow.sources.tables import read_table
from meteoflow.sources.topic import dedup_messages, decode_messages, quarantine_readings

# Reporting instant of the landed span (end of the observed period, UTC).
REPORT_AS_OF = "2025-04-25 11:40:00"


# ------------------------------------------------------------------ inputs ---

def _messages(spark, d):
    return read_table(spark, d, "messages")


def _stations(spark, d):
    return read_table(spark, d, "stations")


def _decoded(spark, d):
    return decode_messages(_messages(spark, d))


def _enriched(spark, d):
    return enrich_readings(_decoded(spark, d), _stations(spark, d))


def _latest(spark, d):
    """Only the newest reading of every city is enriched."""
    newest = state.latest_per_city(_decoded(spark, d).where(F.col("city").isNotNull()))
    return state.latest_per_city(enrich_readings(newest, _stations(spark, d)))


def _retained(spark, d, as_of=REPORT_AS_OF):
    return history.retain(history.history_rows(_enriched(spark, d)), as_of)


def _expected(spark, d) -> int:
    return _stations(spark, d).count()


# -------------------------------------------------------------- the topic ---

def message_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Each landed message once, by (topic, partition, offset)."""
    return dedup_messages(_messages(spark, d))


def message_decode(spark: SparkSession, d: str) -> DataFrame:
    """Decoded observation records with arrival, micro-batch and a malformed flag."""
    return _decoded(spark, d)


def event_time_parse(spark: SparkSession, d: str) -> DataFrame:
    """Reading time text parsed to a UTC instant (offsets honoured)."""
    return add_event_time(_decoded(spark, d)).select("partition", "offset", "timestamp", "event_time")


def reading_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Decoded messages without a city, set aside with a reason."""
    return quarantine_readings(_messages(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Readings that arrived more than ten minutes after their fetch time."""
    return analytics.late_arrivals(add_event_time(_decoded(spark, d)))


def timezone_lookup(spark: SparkSession, d: str) -> DataFrame:
    """City -> registry time zone for every city seen on the topic."""
    return zones_of_cities(_decoded(spark, d), _stations(spark, d))


def local_timestamp(spark: SparkSession, d: str) -> DataFrame:
    """Each reading's local wall-clock time with its zone abbreviation."""
    rows = add_event_time(_decoded(spark, d).where(F.col("city").isNotNull()))
    return add_local_timestamp(rows, _stations(spark, d)).select(
        "partition", "offset", "city", "timestamp", "local_timestamp")


def code_description(spark: SparkSession, d: str) -> DataFrame:
    """Condition text of each reading's weather code."""
    return _decoded(spark, d).select("partition", "offset", "weather_code",
                                     weather_description(F.col("weather_code")).alias("weather_description"))


def _level():
    return grade(F.col("temperature_c"), F.col("wind_speed_kmh"), F.col("precipitation_mm"), F.col("weather_code"))


def alert_level(spark: SparkSession, d: str) -> DataFrame:
    """Alert grade of every decoded reading."""
    return _decoded(spark, d).select("partition", "offset", _level().alias("alert_level"))


def _message(legacy: bool):
    return compose(F.col("city"), _level(), weather_description(F.col("weather_code")), F.col("temperature_c"),
                   F.col("wind_speed_kmh"), F.col("precipitation_mm"), legacy_text=legacy)


def alert_message(spark: SparkSession, d: str) -> DataFrame:
    """Alert text of every decoded reading, corrected wording."""
    return _decoded(spark, d).select("partition", "offset", _message(False).alias("alert_message"))


def alert_message_legacy(spark: SparkSession, d: str) -> DataFrame:
    """Alert text in the historical wording."""
    return _decoded(spark, d).select("partition", "offset", _message(True).alias("alert_message"))


def reading_format(spark: SparkSession, d: str) -> DataFrame:
    """Display text of the readings of every decoded message."""
    return _decoded(spark, d).select(
        "partition", "offset",
        with_unit(F.col("temperature_c"), "°C").alias("temperature_text"),
        with_unit(F.col("apparent_temperature_c"), "°C").alias("apparent_text"),
        with_unit(F.col("wind_speed_kmh"), " km/h").alias("wind_text"),
        with_unit(F.col("precipitation_mm"), " mm").alias("precipitation_text"),
        with_unit(F.col("humidity_pct"), "%", decimals=0).alias("humidity_text"))


def enrich(spark: SparkSession, d: str) -> DataFrame:
    """Every decoded reading with a city, enriched."""
    return _enriched(spark, d)


def alert_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Enriched readings that may be logged as alerts."""
    return state.alert_candidates(_enriched(spark, d))


def latest_per_city(spark: SparkSession, d: str) -> DataFrame:
    """Last-arriving enriched reading of every city."""
    return _latest(spark, d)


def history_append(spark: SparkSession, d: str) -> DataFrame:
    """History rows before retention: every enriched reading without its message."""
    return history.history_rows(_enriched(spark, d))


def retention(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """History kept at as_of: not older than 24 hours, or with an unreadable time."""
    return _retained(spark, d, as_of)


def alert_log_insert(spark: SparkSession, d: str) -> DataFrame:
    """Alerts a live consumer logs, seeded with the stored alert log."""
    return state.alert_log_insert(state.alert_candidates(_enriched(spark, d)), read_table(spark, d, "alert_log"))


def alert_cooldown(spark: SparkSession, d: str) -> DataFrame:
    """Backfill alert log: one alert per city and level per hour from the last kept."""
    return state.alert_cooldown(state.alert_candidates(_enriched(spark, d)))


def notification_latch(spark: SparkSession, d: str) -> DataFrame:
    """Notifications, latched per city and level until the city reads normal."""
    return state.notification_latch(_enriched(spark, d))


def notification_outbox(spark: SparkSession, d: str) -> DataFrame:
    """Outbox records of the notifications."""
    return state.notification_outbox(state.notification_latch(_enriched(spark, d)))


def level_attributes(spark: SparkSession, d: str) -> DataFrame:
    """Display attributes of the levels present."""
    return views.level_attributes(_enriched(spark, d))


def alert_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Runs of non-normal readings per city."""
    return state.alert_episodes(_enriched(spark, d))


def stream_alert_table_batch(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The alert log after logging all candidates and retention at as_of."""
    prior = read_table(spark, d, "alert_log")
    logged = state.alert_log_insert(state.alert_candidates(_enriched(spark, d)), prior)
    return history.retain(state.alert_table(prior, logged), as_of)


def active_alerts(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Newest logged alert per city of the last six hours, by city."""
    enriched = _enriched(spark, d)
    prior = read_table(spark, d, "alert_log")
    logged = state.alert_log_insert(state.alert_candidates(enriched), prior)
    table = history.retain(state.alert_table(prior, logged, with_arrival=True), as_of)
    best = state.active_alerts(table, as_of)
    from meteoflow.operators.scan import with_position
    return with_position(best, ["city"]).select(F.col("position").cast("int"), "city", "timestamp",
                                                 "alert_level", "alert_message")


# ----------------------------------------------------------------- quality ---

def dq_record_count(spark: SparkSession, d: str) -> DataFrame:
    """Micro-batches with fewer rows than the registry has stations."""
    return quality.record_count_issues(_decoded(spark, d), _expected(spark, d))


def dq_null_fields(spark: SparkSession, d: str) -> DataFrame:
    """Warnings for missing critical readings."""
    return quality.null_field_issues(_decoded(spark, d)).drop("arrival")


def dq_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Warnings for repeated cities within a micro-batch."""
    return quality.duplicate_issues(_decoded(spark, d)).drop("arrival")


def dq_temperature_range(spark: SparkSession, d: str) -> DataFrame:
    """Warnings for implausible temperatures."""
    return quality.temperature_issues(_decoded(spark, d)).drop("arrival")


def dq_issues(spark: SparkSession, d: str) -> DataFrame:
    """All per-batch quality issues."""
    return quality.dq_issues(_decoded(spark, d), _expected(spark, d))


def batch_quality_summary(spark: SparkSession, d: str) -> DataFrame:
    """Rows and issue counts per micro-batch."""
    decoded = _decoded(spark, d)
    return quality.batch_quality_summary(decoded, quality.dq_issues(decoded, _expected(spark, d)))


def issue_digest(spark: SparkSession, d: str) -> DataFrame:
    """Readable issue digests per micro-batch and severity."""
    return quality.issue_digest(quality.issues_with_order(_decoded(spark, d), _expected(spark, d)))


def dq_freshness(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Cities whose current reading is stale at as_of."""
    return quality.freshness(_latest(spark, d), as_of)


def stale_digest(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One freshness status row."""
    return quality.stale_digest(_latest(spark, d), as_of)


def error_events(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Operator events for quality digests and staleness."""
    decoded = _decoded(spark, d)
    digests = quality.issue_digest(quality.issues_with_order(decoded, _expected(spark, d)))
    latest = state.latest_per_city(enrich_readings(decoded, _stations(spark, d)))
    return quality.error_events(digests, quality.stale_digest(latest, as_of))


# ------------------------------------------------------------------- views ---

def summary_stats(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Dashboard headline figures."""
    enriched = _enriched(spark, d)
    shown = enriched.select("city", *state.ORDER, "temperature_c", "wind_speed_kmh", "alert_level")
    return views.summary_stats(state.latest_per_city(shown),
                               history.retain(history.history_rows(enriched), as_of))


def country_summary(spark: SparkSession, d: str) -> DataFrame:
    """Headline figures per country."""
    return views.country_summary(_latest(spark, d))


def current_conditions(spark: SparkSession, d: str) -> DataFrame:
    """The snapshot ordered by city."""
    return views.current_conditions(_latest(spark, d))


def history_window(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF, hours: int = rules.HISTORY_HOURS) -> DataFrame:
    """History of the last hours before as_of, oldest first."""
    out = history.history_window(_retained(spark, d, as_of), as_of, hours)
    return out.select("position", "partition", "offset", "city", "country", "timestamp", "parsed_time",
                      "local_timestamp", "temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh",
                      "weather_code", "weather_description", "alert_level")


def history_city_filter(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Each stored history request answered."""
    return history.history_city_filter(_retained(spark, d, as_of), read_table(spark, d, "history_requests"), as_of)


def temperature_series(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per-city temperature series of the six-hour window."""
    rows = history.history_window(_retained(spark, d, as_of), as_of, with_positions=False)
    return history.temperature_series(rows)


def wind_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Cities by current wind, calmest first."""
    return views.wind_ranking(_latest(spark, d))


def map_points(spark: SparkSession, d: str) -> DataFrame:
    """Map markers of located cities."""
    return views.map_points(_latest(spark, d))


def condition_cards(spark: SparkSession, d: str) -> DataFrame:
    """Condition card data per city."""
    return views.condition_cards(_latest(spark, d))


def daily_summary(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The daily report lines, as written to the outbox of this run."""
    outbox = run_folder(spark, "daily_summary")
    return reports.write_daily_summary(_latest(spark, d), outbox, as_of)


def default_pair(spark: SparkSession, d: str) -> DataFrame:
    """The default comparison pair."""
    return views.default_pair(_latest(spark, d))


def city_compare(spark: SparkSession, d: str) -> DataFrame:
    """Side-by-side conditions for each valid comparison request."""
    return views.city_compare(read_table(spark, d, "compare_requests"), _latest(spark, d))


def city_compare_history(spark: SparkSession, d: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Six-hour temperature history of both sides of each valid request."""
    compare = views.city_compare(read_table(spark, d, "compare_requests"), _latest(spark, d))
    window_rows = history.history_window(_retained(spark, d, as_of), as_of, with_positions=False)
    return views.city_compare_history(compare, window_rows)


# --------------------------------------------------------------- analytics ---

def hourly_station_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Hourly per-city summary of readings."""
    return analytics.hourly_station_rollup(_enriched(spark, d))


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Reporting outages of registered stations."""
    return analytics.reporting_gaps(_enriched(spark, d), _stations(spark, d))


def approx_reporting_stations(spark: SparkSession, d: str) -> DataFrame:
    """Distinct reporting cities per arrival hour (sketch)."""
    return analytics.approx_reporting_stations(_decoded(spark, d))


def approx_temperature_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Temperature percentiles per country (sketch)."""
    return analytics.approx_temperature_percentiles(_enriched(spark, d))


def approx_top_alert_cities(spark: SparkSession, d: str) -> DataFrame:
    """The 20 cities with the most non-normal readings."""
    return analytics.top_alert_cities(_enriched(spark, d), 20)


def late_arrival_summary(spark: SparkSession, d: str) -> DataFrame:
    """Late readings per arrival hour with delay percentiles."""
    return analytics.late_arrival_summary(add_event_time(_decoded(spark, d)))


def country_hourly_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Non-normal readings per country and hour."""
    return analytics.country_hourly_alerts(_enriched(spark, d))


def temperature_anomaly_model(spark: SparkSession, d: str) -> DataFrame:
    """Readings scored against each station's usual temperature for the local hour."""
    enriched = _enriched(spark, d)
    return analytics.temperature_anomalies(enriched, analytics.temperature_profile(enriched))


def temperature_nowcast(spark: SparkSession, d: str) -> DataFrame:
    """Each station's temperature predicted for its next poll round."""
    return analytics.temperature_nowcast(_enriched(spark, d))


# ------------------------------------------------------------------ ingest ---

def request_plan(spark: SparkSession, d: str) -> DataFrame:
    """One provider request per registry chunk."""
    return ingest.request_plan(_stations(spark, d))


def station_align(spark: SparkSession, d: str) -> DataFrame:
    """Response elements attached to the stations of their chunk."""
    return ingest.station_align(read_table(spark, d, "responses"), _stations(spark, d))


def observation_normalize(spark: SparkSession, d: str) -> DataFrame:
    """Aligned readings as 13-field observation records."""
    return ingest.observation_normalize(ingest.station_align(read_table(spark, d, "responses"), _stations(spark, d)))


def _gated(spark, d):
    aligned = ingest.station_align(read_table(spark, d, "responses"), _stations(spark, d))
    return ingest.required_fields_gate(ingest.observation_normalize(aligned))


def required_fields_gate(spark: SparkSession, d: str) -> DataFrame:
    """Accepted flag and first missing required field of each record."""
    return _gated(spark, d).select("response_id", "ordinal", "city", "accepted", "reason")


def publish_counts(spark: SparkSession, d: str) -> DataFrame:
    """Fetched and published record counts per response."""
    return ingest.publish_counts(_gated(spark, d), read_table(spark, d, "responses"))


def message_encode(spark: SparkSession, d: str) -> DataFrame:
    """Accepted records as keyed JSON messages."""
    return ingest.encode_messages(_gated(spark, d).where("accepted")).select("response_id", "ordinal", "key", "value")


def ingest_responses_to_topic(spark: SparkSession, d: str) -> DataFrame:
    """The whole producer job's messages."""
    return ingest.produce(read_table(spark, d, "responses"), _stations(spark, d)).select(
        "response_id", F.col("ordinal").cast("int"), "city", "key", "value").join(
        read_table(spark, d, "responses").dropDuplicates(["response_id"]).select("response_id", "chunk"),
        "response_id").select("response_id", "chunk", "ordinal", "city", "key", "value")


def response_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Responses that cannot be aligned, with the reason."""
    return ingest.response_quarantine(read_table(spark, d, "responses"), _stations(spark, d))


def station_registry_check(spark: SparkSession, d: str) -> DataFrame:
    """Registry rows with problems."""
    return ingest.station_registry_check(_stations(spark, d))


def neighbour_check(spark: SparkSession, d: str) -> DataFrame:
    """Hourly temperature of each station against its five nearest ones, to find faulty sensors."""
    return neighbours.neighbour_check(_stations(spark, d), hourly_station_rollup(spark, d))


def station_coverage(spark: SparkSession, d: str, start: str = "2025-04-22 00:00:00", hours: int = 84) -> DataFrame:
    """Readings per registered station and hour, with zero rows for outages."""
    return neighbours.station_coverage(_stations(spark, d), _enriched(spark, d), start, hours)


def nowcast_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Per city, how far a three-hour trend and the last reading miss the next temperature."""
    return backtest.nowcast_backtest(_enriched(spark, d))
