"""Work on each reading is kept small, as it is repeated for every message of the topic."""

import os
import re
import time

from meteoflow.operators.scan import logging_batches
from meteoflow.plans import queries as q


def test_enrichment_is_compiled(spark, data_root, capsys):
    """The JVM runs methods of more than 8,000 bytes step by step instead of compiling them."""
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        q.enrich(spark, os.path.join(data_root, "sf0.001")).explain("codegen")
    finally:
        spark.conf.set(adaptive, before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_headline_figures_compose_no_alert_messages(spark, data_root):
    plan = q.summary_stats(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "active_alerts" in plan and "Extreme heat" not in plan


def topic_reads(df) -> int:
    """How often the plan reads the landed messages."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [key#")


def test_cooldown_reads_the_topic_once(spark, data_root):
    """The candidates are stored, so that nothing is left to read for those that are kept."""
    assert topic_reads(q.alert_cooldown(spark, os.path.join(data_root, "sf0.001"))) == 0


def test_live_log_reads_the_topic_once(spark, data_root):
    assert topic_reads(q.alert_log_insert(spark, os.path.join(data_root, "sf0.001"))) == 0


def test_history_requests_read_the_topic_once(spark, data_root):
    assert topic_reads(q.history_city_filter(spark, os.path.join(data_root, "sf0.001"))) == 1


def test_nowcast_reads_the_topic_once(spark, data_root):
    assert topic_reads(q.temperature_nowcast(spark, os.path.join(data_root, "sf0.001"))) == 0


def test_comparison_reads_the_topic_once_for_its_history(spark, data_root):
    assert topic_reads(q.city_compare_history(spark, os.path.join(data_root, "sf0.001"))) == 1


def test_snapshot_composes_messages_of_newest_readings_only(spark, data_root):
    plan = q.latest_per_city(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.rindex("Extreme heat") < plan.rindex("Aggregate [city#")


def test_live_log_of_many_cities(spark):
    """Cities share their frames in Python: with one for each, this takes a minute."""
    batches = spark.range(0, 40_000, 1, 1).selectExpr(
        "CONCAT('City ', id) AS city", "'severe' AS alert_level", "id AS batch_id", "10L AS threshold", "20L AS produced", "id % 20 AS logged")
    begin = time.monotonic()
    assert logging_batches(batches, ["city", "alert_level"], in_pieces=False).count() == 20_000
    assert time.monotonic() - begin < 15
