"""Producer side: request plan, response parsing, alignment, gate and encoding."""

import json
import math
import os

import pytest

from meteoflow.plans import queries as q
from tests.helpers import raw, rows

PROVIDER = ["temperature_2m", "relative_humidity_2m", "apparent_temperature", "is_day", "precipitation",
            "weather_code", "wind_speed_10m", "wind_gusts_10m", "surface_pressure"]
INTS = ("is_day", "weather_code")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def parse_body(body):
    try:
        obj = json.loads(body)
    except Exception:
        return None
    if isinstance(obj, dict):
        return [obj]
    if isinstance(obj, list):
        return obj
    return None


def reading(cur, name):
    v = cur.get(name) if isinstance(cur, dict) else None
    if name in INTS:
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(float(v))
    return float(v) if ok else None


def expected(folder):
    responses = {}
    for r in raw(folder, "responses"):
        responses.setdefault(r["response_id"], r)
    stations = raw(folder, "stations")
    sizes = {}
    for s in stations:
        sizes[s["chunk"]] = sizes.get(s["chunk"], 0) + 1
    by_pos = {(s["chunk"], s["ordinal"]): s for s in stations}
    parsed, status = [], {}
    for rid, r in responses.items():
        els = parse_body(r["body"])
        if els is None:
            status[rid] = ("malformed", None, sizes.get(r["chunk"]))
            continue
        for i, e in enumerate(els):
            if isinstance(e, dict):
                cur = e.get("current")
                parsed.append({"response_id": rid, "chunk": r["chunk"], "position": i, "fetched_at": r["fetched_at"],
                               "has_current": isinstance(cur, dict),
                               **{n: reading(cur, n) for n in PROVIDER}})
        if r["chunk"] not in sizes:
            status[rid] = ("unknown chunk", len(els), None)
        elif len(els) < sizes[r["chunk"]]:
            status[rid] = ("short", len(els), sizes[r["chunk"]])
    aligned = []
    for p in parsed:
        if p["response_id"] in status:
            continue
        s = by_pos.get((p["chunk"], p["position"]))
        if s is not None:
            aligned.append({**p, "ordinal": s["ordinal"], "city": s["city"], "country": s["country"]})
    return parsed, status, aligned


def test_quarantine_and_alignment(spark, folder):
    _, status, aligned = expected(folder)
    got = {r["response_id"]: (r["reason"], r["element_count"], r["expected_count"])
           for r in rows(q.response_quarantine(spark, folder))}
    assert got == status
    got_aligned = rows(q.station_align(spark, folder))
    assert {(r["response_id"], r["ordinal"], r["city"]) for r in got_aligned} == \
        {(r["response_id"], r["ordinal"], r["city"]) for r in aligned}


def test_request_plan(spark, folder):
    stations = raw(folder, "stations")
    chunks = {}
    for s in stations:
        chunks.setdefault(s["chunk"], []).append(s)
    got = {r["chunk"]: r for r in rows(q.request_plan(spark, folder))}
    assert set(got) == set(chunks)
    for c, items in chunks.items():
        items.sort(key=lambda s: s["ordinal"])
        complete = all(s["latitude"] is not None and s["longitude"] is not None for s in items)
        g = got[c]
        assert g["station_count"] == len(items)
        assert g["latitude"] == (",".join(repr(s["latitude"]) for s in items) if complete else None)
        assert g["longitude"] == (",".join(repr(s["longitude"]) for s in items) if complete else None)


def test_registry_check(spark, folder):
    from zoneinfo import available_timezones
    zones = available_timezones()
    want = {}
    for s in raw(folder, "stations"):
        p = []
        lat, lon = s["latitude"], s["longitude"]
        if lat is None or lon is None:
            p.append("missing coordinates")
        if (lat is not None and not -90 <= lat <= 90) or (lon is not None and not -180 <= lon <= 180):
            p.append("coordinates out of range")
        if s["zone"] is None:
            p.append("missing zone")
        elif s["zone"] not in zones:
            p.append("invalid zone")
        if s["country"] is None:
            p.append("missing country")
        if p:
            want[s["station_id"]] = p
    assert {r["station_id"]: r["problems"] for r in rows(q.station_registry_check(spark, folder))} == want


def test_shortest_decimal(spark):
    from meteoflow.functions.formatting import shortest_decimal
    vals = [6.455, 3.0, 0.0005, -12.25, 1e7, 123456789.5, 1e-7, -0.0, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(shortest_decimal(df.x)).collect()]
    assert got == ["6.455", "3.0", "0.0005", "-12.25", "10000000.0", "123456789.5", "0.0000001", "-0.0",
                   "0.30000000000000004"]


def test_written_topic_can_be_consumed(spark, tmp_path):
    from meteoflow.plans.producer import write_topic
    from meteoflow.sources.topic import decode_messages
    messages = spark.range(40).selectExpr("encode(concat('c', id % 7), 'UTF-8') key", "encode(concat('{\"city\": \"c', id, '\"}'), 'UTF-8') value")
    for _ in range(2):
        write_topic(messages, str(tmp_path / "topic"))
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert topic.where("offset IS NULL OR timestamp IS NULL").count() == 0
    assert decode_messages(topic).where("city IS NOT NULL").count() == 80


def test_offsets_follow_the_order_of_publishing(spark, tmp_path):
    from meteoflow.plans.producer import write_topic
    topic = str(tmp_path / "topic")
    rows = lambda first: spark.range(first, first + 50).selectExpr("id", "encode(concat('c', id % 5), 'UTF-8') key", "encode(string(id), 'UTF-8') value")
    for first in (0, 50, 100):
        write_topic(rows(first).repartition(7), topic, ["id"])
    found = {}
    for r in spark.read.parquet(topic).orderBy("partition", "timestamp", "offset").collect():
        found.setdefault(r["partition"], []).append((r["offset"], int(r["value"])))
    assert sum(map(len, found.values())) == 150
    for messages in found.values():
        assert [o for o, _ in messages] == list(range(len(messages)))
        assert [v for _, v in messages] == sorted(v for _, v in messages)


def publish_part(responses, stations, topic):
    from meteoflow.operators import ingest
    from meteoflow.plans.producer import publish
    publish(ingest.produce(responses, stations), topic)
