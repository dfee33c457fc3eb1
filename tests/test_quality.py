"""Per-batch quality checks, digests and freshness against plain-Python runs."""

import os
from datetime import datetime, timezone

import pytest

from meteoflow.operators import quality
from meteoflow.plans import queries as q
from tests.helpers import rows

AS_OF = datetime(2025, 4, 25, 11, 40, tzinfo=timezone.utc)
NULL_FIELDS = ["temperature_c", "wind_speed_kmh", "weather_code", "humidity_pct", "apparent_temperature_c"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_freshness_and_stale_digest(spark, folder):
    latest = rows(q.latest_per_city(spark, folder))
    stale = []
    for r in latest:
        if r["event_time"] is None:
            continue
        lag = (AS_OF - r["event_time"]).total_seconds() * 1_000_000 / 60_000_000
        if lag > 10:
            stale.append((r["event_time"], r["city"], lag))
    got = {r["city"]: r["lag_minutes"] for r in rows(q.dq_freshness(spark, folder))}
    assert set(got) == {s[1] for s in stale}
    digest = rows(q.stale_digest(spark, folder))[0]
    stale.sort(key=lambda s: (s[0], s[1].encode("utf-8")))
    if stale:
        text = "Stale data detected:\n" + "\n".join(f"{c} ({lag:.0f}m ago)" for _, c, lag in stale)
        assert (digest["stale_count"], digest["status"], digest["message"]) == (len(stale), "warning", text)
    events = rows(q.error_events(spark, folder))
    assert sum(1 for e in events if e["source"] == "freshness") == (1 if stale else 0)


def test_freshness_bounds(spark):
    schema = "city string, event_time timestamp"
    as_of = "2024-01-01 12:00:00"
    df = spark.createDataFrame([("A", datetime(2024, 1, 1, 11, 50)), ("B", datetime(2024, 1, 1, 11, 49, 59)),
                                ("C", None)], schema)
    got = rows(quality.freshness(df, as_of))
    assert [(r["city"], round(r["lag_minutes"], 4)) for r in got] == [("B", 10.0167)]
    digest = rows(quality.stale_digest(df, as_of))[0]
    assert digest["message"] == "Stale data detected:\nB (10m ago)"
    empty = rows(quality.stale_digest(df.limit(0), as_of))[0]
    assert (empty["stale_count"], empty["status"], empty["message"]) == (0, "critical", None)


def test_temperature_range_bounds(spark):
    schema = "batch_id long, partition int, offset long, arrival timestamp, city string, temperature_c double"
    vals = [-10.1, -10.0, 55.0, 55.1, None, 56.0, -12.25]
    df = spark.createDataFrame([(1, 0, i, datetime(2024, 1, 1), None, v) for i, v in enumerate(vals)], schema)
    got = {r["offset"]: r["message"] for r in rows(quality.temperature_issues(df))}
    assert got == {0: "Unknown has anomalous temperature: -10.1°C (expected -10–55°C)",
                   3: "Unknown has anomalous temperature: 55.1°C (expected -10–55°C)",
                   5: "Unknown has anomalous temperature: 56.0°C (expected -10–55°C)",
                   6: "Unknown has anomalous temperature: -12.25°C (expected -10–55°C)"}
