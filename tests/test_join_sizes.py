"""Joins of decoded messages with each other must not copy one side to every machine: both grow with the topic."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from meteoflow.plans import queries as q
from meteoflow.schemas import MESSAGE_SCHEMA

MESSAGES = 20_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A topic in which every message is another city's; all readings are made up for the test."""
    root = str(tmp_path_factory.mktemp("sizes"))
    start = datetime(2025, 4, 24, tzinfo=timezone.utc)
    value = lambda i: json.dumps({"city": f"City {i}", "timestamp": "2025-04-24T00:00:00+00:00", "temperature_c": i % 40}).encode()
    rows = [(b"", value(i), "readings", i % 4, i, start + timedelta(seconds=i), 0) for i in range(MESSAGES)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/messages.parquet")
    spark.createDataFrame([(1, "City 1", "UTC")], "station_id long, city string, zone string").write.parquet(f"{root}/stations.parquet")
    return root


def broadcast_by_message(spark, df) -> list[str]:
    """Joins on the identity of messages that Spark plans to broadcast when a table may have 100 KB for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "100k")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "Join [partition#" in plan
    return [line for line in plan.splitlines() if "BroadcastHashJoin [partition#" in line]


def test_error_events(spark, folder):
    assert broadcast_by_message(spark, q.error_events(spark, folder)) == []


def test_issue_digest(spark, folder):
    assert broadcast_by_message(spark, q.issue_digest(spark, folder)) == []


def test_dq_issues(spark, folder):
    assert broadcast_by_message(spark, q.dq_issues(spark, folder)) == []


def test_batch_quality_summary(spark, folder):
    assert broadcast_by_message(spark, q.batch_quality_summary(spark, folder)) == []


def test_dq_duplicates(spark, folder):
    assert broadcast_by_message(spark, q.dq_duplicates(spark, folder)) == []
