"""Nearest stations, coverage and the backtest against plain loops."""

import math
import os
import random
import statistics
from datetime import datetime, timedelta, timezone

import pytest

from meteoflow.operators import neighbours
from meteoflow.operators.backtest import nowcast_backtest
from meteoflow.plans import queries as q
from tests.helpers import rows


def far(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2


def nearest(stations):
    at = {i: p for i, *p in stations if None not in p and -90 <= p[0] <= 90 and -180 <= p[1] <= 180}
    return {i: [j for _, j in sorted((round(far(p, at[j]), 15), j) for j in at if j != i)[:5]] for i, p in at.items()}


def found(spark, stations):
    got = {}
    df = spark.createDataFrame(stations, "station_id long, latitude double, longitude double")
    for r in neighbours.nearest_stations(df).orderBy("station_id", "place").collect():
        got.setdefault(r["station_id"], []).append(r["neighbour_id"])
    return got


def test_nearest_stations_equal_all_pairs(spark):
    random_ = random.Random(3)
    stations = [(i, random_.uniform(-90, 90), random_.uniform(-180, 180)) for i in range(60)]
    stations += [(100 + i, 48 + random_.random() / 50, 2 + random_.random() / 50) for i in range(60)]
    stations += [(200, 10.0, 179.99), (201, 10.0, -179.99), (202, 10.01, 180.0), (203, 90.0, 0.0), (204, 90.0, 120.0), (205, -95.0, 0.0), (206, None, 1.0)]
    stations += [(300 + i, 5.0, 5.0) for i in range(7)]
    assert found(spark, stations) == nearest(stations)


def test_few_stations_have_few_neighbours(spark):
    assert found(spark, [(1, 0.0, 0.0), (2, 0.0, 90.0), (3, 0.0, 180.0)]) == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert found(spark, [(1, 0.0, 0.0)]) == {}


def test_neighbour_medians(spark, data_root):
    folder = os.path.join(data_root, "odd")
    stations = rows(q._stations(spark, folder))
    near = nearest([(s["station_id"], s["latitude"], s["longitude"]) for s in stations])
    city = {s["station_id"]: s["city"] for s in stations}
    temps = {(r["city"], r["hour"]): r["temp_avg"] for r in rows(q.hourly_station_rollup(spark, folder)) if r["temp_avg"] is not None}
    got = {(r["station_id"], r["hour"]): r for r in rows(q.neighbour_check(spark, folder))}
    assert set(got) == {(i, hour) for i in near for c, hour in temps if c == city[i]}
    for (i, hour), r in got.items():
        beside = [temps[city[j], hour] for j in near[i] if (city[j], hour) in temps]
        assert r["neighbours_reporting"] == len(beside)
        assert r["difference"] == (pytest.approx(r["temp_avg"] - statistics.median(beside), abs=1e-8) if beside else None)


def test_coverage_has_a_row_for_every_hour(spark, data_root):
    folder = os.path.join(data_root, "odd")
    seen = {}
    for r in rows(q.enrich(spark, folder)):
        if r["event_time"] is not None:
            seen.setdefault((r["city"], r["event_time"].replace(minute=0, second=0, microsecond=0)), set()).add(r["event_time"])
    got = rows(q.station_coverage(spark, folder))
    assert len(got) == 84 * q._stations(spark, folder).count()
    assert all(r["readings"] == len(seen.get((r["city"], r["hour"]), ())) and r["reported"] == (r["readings"] > 0) for r in got)


def test_backtest_equals_a_plain_loop(spark):
    random_ = random.Random(4)
    start = datetime(2025, 4, 24, tzinfo=timezone.utc)
    readings, t = [("lone", start, 3.0), ("no time", None, 1.0), ("no value", start, None)], start
    for _ in range(300):
        t += timedelta(seconds=random_.choice([60, 900, 900, 1800, 1801, 9000]))
        readings += [("a", t, round(random_.uniform(0, 30), 1)) for _ in range(random_.choice([1, 1, 2]))]
    readings += readings[5:40]
    points = {}
    for _, at, value in readings:
        if at is not None and value is not None and _ == "a":
            points.setdefault(at, set()).add(value)
    points = sorted((at, statistics.mean(v)) for at, v in points.items())
    trend, repeat = [], []
    for (before, value), (at, actual) in zip(points, points[1:]):
        if at - before <= timedelta(minutes=30):
            used = [((p - at).total_seconds(), v) for p, v in points if before - timedelta(hours=3) <= p <= before]
            x, y = zip(*used)
            line = statistics.linear_regression(x, y).intercept if len(used) > 1 else value
            trend.append(abs(line - actual))
            repeat.append(abs(value - actual))
    got = nowcast_backtest(spark.createDataFrame(readings, "city string, event_time timestamp, temperature_c double")).collect()
    assert [(r["city"], r["forecasts"]) for r in got] == [("a", len(trend))]
    assert got[0]["trend_error"] == pytest.approx(statistics.mean(trend), abs=1e-9)
    assert got[0]["last_error"] == pytest.approx(statistics.mean(repeat), abs=1e-9)
