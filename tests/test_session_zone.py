"""Results do not depend on the session time zone."""

import os

import pytest

from meteoflow.plans import queries as q

QUERIES = ["hourly_station_rollup", "summary_stats", "dq_freshness", "history_window", "approx_reporting_stations",
           "local_timestamp", "retention", "late_arrival_summary", "event_time_parse", "active_alerts"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    utc = sorted(map(tuple, getattr(q, name)(spark, folder).collect()), key=repr)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(tuple, getattr(q, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other
