"""Dashboard and report views against plain-Python computations."""

import os
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meteoflow.operators import history, views
from meteoflow.plans import queries as q
from tests.helpers import raw, rows

AS_OF = datetime(2025, 4, 25, 11, 40, tzinfo=timezone.utc)
COLORS = {"normal": "#10b981", "advisory": "#00d4ff", "warning": "#f59e0b", "severe": "#ef4444"}
MARKERS = {"normal": "green", "advisory": "blue", "warning": "orange", "severe": "red"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def latest(spark, folder):
    return rows(q.latest_per_city(spark, folder))


def rounded_mean(values):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def rounded_max(values):
    vals = [v for v in values if v is not None]
    return None if not vals else float(Decimal(repr(max(vals))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_summary_and_country(spark, folder, latest):
    s = rows(q.summary_stats(spark, folder))[0]
    kept = rows(q.retention(spark, folder))
    assert s == {"city_count": len(latest), "avg_temp_c": rounded_mean([r["temperature_c"] for r in latest]),
                 "max_wind_kmh": rounded_max([r["wind_speed_kmh"] for r in latest]),
                 "active_alerts": sum(1 for r in latest if r["alert_level"] != "normal"), "data_points": len(kept)}
    groups = {}
    for r in latest:
        groups.setdefault(r["country"], []).append(r)
    got = {r["country"]: (r["city_count"], r["avg_temp_c"], r["max_wind_kmh"], r["active_alerts"])
           for r in rows(q.country_summary(spark, folder))}
    assert got == {c: (len(g), rounded_mean([r["temperature_c"] for r in g]),
                       rounded_max([r["wind_speed_kmh"] for r in g]),
                       sum(1 for r in g if r["alert_level"] != "normal")) for c, g in groups.items()}


def test_empty_summary(spark):
    schema = "city string, temperature_c double, wind_speed_kmh double, alert_level string"
    empty = spark.createDataFrame([], schema)
    s = rows(views.summary_stats(empty, spark.createDataFrame([], "x int")))[0]
    assert tuple(s.values()) == (0, None, None, 0, 0)


def test_compare_and_history_requests(spark, folder, latest):
    cur = {r["city"]: r for r in latest}
    reqs = {(r["request_id"], r["city_a"], r["city_b"]) for r in raw(folder, "compare_requests")}
    want = {(i, a, b) for i, a, b in reqs if a is not None and b is not None and a != b and a in cur and b in cur}
    got = rows(q.city_compare(spark, folder))
    assert {(r["request_id"], r["city_a"], r["city_b"]) for r in got} == want
    for r in got:
        assert r["wind_a"] == (cur[r["city_a"]]["wind_speed_kmh"] or 0.0)

    kept = rows(q.retention(spark, folder))
    expected = set()
    for req in raw(folder, "history_requests"):
        items = [s.strip() for s in (req["cities"] or "").split(",")]
        items = [s for s in items if s]
        hours = req["hours"] if req["hours"] is not None else 6
        for r in kept:
            if r["event_time"] is None or r["event_time"] < AS_OF - timedelta(hours=hours):
                continue
            if items and r["city"] not in items:
                continue
            expected.add((req["request_id"], r["partition"], r["offset"]))
    got = rows(q.history_city_filter(spark, folder))
    assert len(got) == len(expected)
    assert {(r["request_id"], r["partition"], r["offset"]) for r in got} == expected


def test_city_list_parsing(spark):
    df = spark.createDataFrame([(1, " Lagos, ,Kano "), (2, " , "), (3, "lagos"), (4, None)], "id int, cities string")
    got = {r["id"]: r["items"] for r in df.select("id", history.parse_city_list(df.cities).alias("items")).collect()}
    assert got == {1: ["Lagos", "Kano"], 2: [], 3: ["lagos"], 4: []}


def test_hourly_rollup(spark, folder):
    enriched = rows(q.enrich(spark, folder))
    groups = {}
    for r in enriched:
        if r["event_time"] is not None:
            groups.setdefault((r["city"], r["event_time"].replace(minute=0, second=0, microsecond=0)), []).append(r)
    got = {(r["city"], r["hour"]): r for r in rows(q.hourly_station_rollup(spark, folder))}
    assert set(got) == set(groups)
    rank = ["normal", "advisory", "warning", "severe"]
    for k, items in groups.items():
        temps = [r["temperature_c"] for r in items if r["temperature_c"] is not None]
        g = got[k]
        assert g["readings"] == len(items)
        assert g["temp_min"] == (min(temps) if temps else None)
        assert g["worst_level"] == max((r["alert_level"] for r in items), key=rank.index)


def test_headline_figures_round_once_and_take_any_size(spark):
    from meteoflow.operators.views import country_summary
    latest = spark.createDataFrame([("A", 20.15, 12.3499999, "normal"), ("B", 1e30, 1e30, "severe"), ("C", -20.15, None, "normal")],
                                   "country string, temperature_c double, wind_speed_kmh double, alert_level string")
    got = {r["country"]: (r["avg_temp_c"], r["max_wind_kmh"]) for r in country_summary(latest).collect()}
    assert got == {"A": (20.2, 12.3), "B": (1e30, 1e30), "C": (-20.2, None)}


def test_means_are_exact_whatever_the_size(spark):
    from meteoflow.operators.views import country_summary
    values = {"A": [1e16, -1e16, 12.35], "B": [0.05 + 1e-16, 1e-20], "C": [0.1] * 3 + [0.3], "D": [-0.049999999999999996], "E": [1e300, 1e300]}
    latest = spark.createDataFrame([(c, v, None, "normal") for c, vs in values.items() for v in vs],
                                   "country string, temperature_c double, wind_speed_kmh double, alert_level string")
    assert {r["country"]: r["avg_temp_c"] for r in country_summary(latest).collect()} == {"A": 4.1, "B": 0.0, "C": 0.2, "D": 0.0, "E": 1e300}
