"""Order- and state-dependent operators against sequential plain-Python runs."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from meteoflow.operators import scan, state
from meteoflow.operators.scan import greedy_cooldown
from tests.helpers import rows

HOUR = timedelta(hours=1)
AS_OF = datetime(2025, 4, 25, 11, 40, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def ids(items):
    return sorted((r["partition"], r["offset"]) for r in items)


# ---------------------------------------------------------- hand-built rows --

def _cand(spark, rows_):
    schema = ("partition int, offset long, arrival timestamp, batch_id long, city string, timestamp string, "
              "event_time timestamp, local_timestamp string, alert_level string, alert_message string")
    return spark.createDataFrame(rows_, schema)


def test_cooldown_example(spark):
    base = datetime(2024, 1, 1, 9, 0)
    minutes = [0, 40, 60, 61, 100, 122]
    data = [(0, i, base + timedelta(minutes=m), 0, "Lagos", "t", base + timedelta(minutes=m), None, "warning", "x")
            for i, m in enumerate(minutes)]
    kept = rows(state.alert_cooldown(_cand(spark, data)))
    assert sorted(r["offset"] for r in kept) == [0, 3, 5]


def test_live_logging_example(spark):
    as_of_batch = int(datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc).timestamp()) // 30 - 1
    times = [datetime(2024, 1, 1, h, m) for h, m in [(9, 0), (9, 10), (11, 30), (11, 45)]]
    data = [(0, i, t, as_of_batch, "Lagos", "t", t, None, "warning", "x") for i, t in enumerate(times)]
    kept = rows(state.alert_log_insert(_cand(spark, data)))
    assert sorted(r["offset"] for r in kept) == [0, 1, 2]


def test_latch_example(spark):
    levels = ["warning", "warning", "advisory", "warning", "severe", "warning", "normal", "severe", "warning"]
    base = datetime(2024, 1, 1)
    schema = ("partition int, offset long, arrival timestamp, city string, country string, alert_level string, "
              "alert_message string, temperature_c double, wind_speed_kmh double")
    df = spark.createDataFrame([(0, i + 1, base + timedelta(minutes=i), "Lagos", None, lv, "m", None, None)
                                for i, lv in enumerate(levels)], schema)
    assert sorted(r["offset"] for r in rows(state.notification_latch(df))) == [1, 5, 8, 9]


def test_cooldown_across_many_segments(spark):
    """One dense key cut into many segments must give the sequential answer."""
    import random
    rng = random.Random(7)
    base = datetime(2024, 1, 1)
    data, t = [], 0
    for i in range(3000):
        t += rng.choice([0, 1, 5, 20, 59, 60, 61, 90])
        when = base + timedelta(seconds=t * 7)
        data.append((i % 3, i, when, 0, "Dense" if i % 5 else "Other", "t", when, None,
                     "warning" if i % 7 else "severe", "x"))
    want, last = set(), {}
    for r in sorted(data, key=lambda r: (r[4], r[8], r[6], r[2], r[0], r[1])):
        key = (r[4], r[8])
        if key not in last or r[6] > last[key] + HOUR:
            want.add((r[0], r[1]))
            last[key] = r[6]
    spark.conf.set("meteoflow.scan.segments", "37")
    try:
        got = {(r["partition"], r["offset"]) for r in rows(state.alert_cooldown(_cand(spark, data)))}
    finally:
        spark.conf.unset("meteoflow.scan.segments")
    assert got == want


def test_scans_across_many_segments(spark):
    """Latch and episodes of one long city cut into many segments."""
    import random
    rng = random.Random(11)
    levels = [rng.choice(["normal", "advisory", "warning", "severe", "warning"]) for _ in range(2000)]
    base = datetime(2024, 1, 1)
    schema = ("partition int, offset long, arrival timestamp, city string, country string, alert_level string, "
              "alert_message string, temperature_c double, wind_speed_kmh double")
    df = spark.createDataFrame([(0, i, base + timedelta(seconds=i), "Lagos", None, lv, "m", None, None)
                                for i, lv in enumerate(levels)], schema)
    latched, want = set(), []
    for i, lv in enumerate(levels):
        if lv == "normal":
            latched.clear()
        elif lv in ("severe", "warning") and lv not in latched:
            latched.add(lv)
            want.append(i)
    spark.conf.set("meteoflow.scan.segments", "23")
    try:
        got = sorted(r["offset"] for r in rows(state.notification_latch(df)))
        episodes = rows(state.alert_episodes(df))
    finally:
        spark.conf.unset("meteoflow.scan.segments")
    assert got == want
    runs, n, cur = [], 0, None
    for i, lv in enumerate(levels):
        if lv == "normal":
            cur = None
        elif cur is None:
            n += 1
            cur = [n, i, i, 1]
            runs.append(cur)
        else:
            cur[2], cur[3] = i, cur[3] + 1
    assert sorted((e["episode_no"], e["readings"]) for e in episodes) == [(r[0], r[3]) for r in runs]


@pytest.mark.parametrize("segments", ["1", "3", "9"])
def test_cooldown_with_copies_exactly_one_hour_apart(spark, segments):
    """Polls every 15 minutes, each re-published four times, equal a sequential run however the rows are cut."""
    start = datetime(2025, 4, 24, tzinfo=timezone.utc)
    times = [start + timedelta(minutes=15 * i) for i in range(48) for _ in range(4)]
    rows_ = [("A", "severe", t, t, 0, i) for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows_, "city string, alert_level string, event_time timestamp, arrival timestamp, partition int, offset long")
    spark.conf.set("meteoflow.scan.segments", segments)
    try:
        got = greedy_cooldown(frame, ["city", "alert_level"], "event_time", ["arrival", "partition", "offset"], ["partition", "offset"], 3_600_000_000)
        got = sorted(r["offset"] for r in got.collect())
    finally:
        spark.conf.unset("meteoflow.scan.segments")
    want, last = [], None
    for i, t in enumerate(times):
        if last is None or t - last > timedelta(hours=1):
            want.append(i)
            last = t
    assert got == want


def test_segments_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_SEGMENT", 100)
    forced = spark.conf.get(scan.SEGMENTS_CONF, None)
    spark.conf.unset(scan.SEGMENTS_CONF)
    try:
        sizes = [r["count"] for r in scan.segment(spark.range(5000), [], ["id"]).groupBy(scan.SEG).count().collect()]
    finally:
        if forced:
            spark.conf.set(scan.SEGMENTS_CONF, forced)
    assert sum(sizes) == 5000 and len(sizes) > 40 and max(sizes) < 300


def test_live_log_in_pieces(spark):
    """One key's batches cut over many tasks log what a plain loop over them logs."""
    import random
    from meteoflow.operators.scan import logging_batches
    rng = random.Random(11)
    data, want, last = [], set(), {}
    for city, count, logged in [("Dense", 1500, None), ("Held", 700, 90_000), ("Short", 3, 50)]:
        last = float("-inf") if logged is None else logged
        for batch in range(count):
            threshold = batch * 30 - 3600
            produced = rng.choice([None, batch * 30, batch * 30 - rng.randrange(9000), batch * 30 + rng.randrange(6000)])
            data.append((city, "warning", batch, threshold, produced, logged))
            if last < threshold:
                want.add((city, batch))
                last = last if produced is None else max(last, produced)
    batches = spark.createDataFrame(data, "city string, alert_level string, batch_id long, threshold long, produced long, logged long")
    spark.conf.set("meteoflow.scan.segments", "23")
    try:
        for in_pieces in (True, False):
            found = [(r["city"], r["batch_id"]) for r in logging_batches(batches, ["city", "alert_level"], in_pieces).collect()]
            assert len(found) == len(set(found)) and set(found) == want
    finally:
        spark.conf.unset("meteoflow.scan.segments")
