"""Decoding and enrichment compared row by row with the plain-Python rules."""

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.alerts import alert_message
from meteoflow.plans import queries as q
from meteoflow.sources.topic import decode_messages
from tests.helpers import raw, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_decode_has_no_repeated_identity(spark, folder):
    df = q.message_decode(spark, folder)
    assert df.count() == df.select("partition", "offset").distinct().count()


# city, level, condition, temperature, wind, precipitation, and the text in today's and in the historical wording
MESSAGES = [
    ("Oslo", "normal", "Clear sky", 35.0, 50.0, 5.0, "Oslo: NORMAL - Clear sky", "Oslo: NORMAL - Clear sky"),
    ("Oslo", "normal", "Clear sky", None, None, None, "Oslo: NORMAL - Clear sky", "Oslo: NORMAL - Clear sky"),
    (None, "advisory", "Unknown", 36.25, None, None, "Unknown: ADVISORY - Unknown | Extreme heat 36.2°C",
     "Unknown: ADVISORY - Unknown | Extreme heat 36.2°C"),
    ("Oslo", "advisory", "Overcast", -15.0, 10.0, 0.0, "Oslo: ADVISORY - Overcast | Extreme cold -15.0°C",
     "Oslo: ADVISORY - Overcast | Extreme cold -15.0°C"),
    ("Simagobe", "warning", "Heavy rain", 20.0, 10.0, 12.0, "Simagobe: WARNING - Heavy rain | Heavy precipitation 12.0 mm",
     "Simagobe: WARNING - Heavy rain | Heavy preciptation 12.0 mm"),
    ("Rio", "severe", "Thunderstorm", 46.0, 101.5, 6.0,
     "Rio: SEVERE - Thunderstorm | Extreme heat 46.0°C | High winds 101.5 km/h | Heavy precipitation 6.0 mm",
     "Rio: SEVERE - Thunderstorm | Extreme heat 46.0°C | High winds 101.5 km/h | Heavy precipitation 6.0°C | Heavy preciptation 6.0 mm"),
]


@pytest.mark.parametrize("legacy", [False, True])
def test_alert_texts(spark, legacy):
    given = spark.createDataFrame([m[:6] for m in MESSAGES], "city string, level string, sky string, t double, w double, p double")
    text = alert_message(*[F.col(c) for c in given.columns], legacy_text=legacy)
    assert [r[0] for r in given.coalesce(1).select(text).collect()] == [m[7 if legacy else 6] for m in MESSAGES]


def test_only_whole_objects_and_true_strings_decode(spark):
    values = ['{"city": 42}', '{"city": {"a": 1}}', '{"city": true}', '{"city": "X"} junk', '{"city": "X"},{"city": "Y"}', '{"city": "42"}']
    messages = spark.createDataFrame([("t", 0, i, v.encode(), None) for i, v in enumerate(values)],
                                     "topic string, partition int, offset long, value binary, timestamp timestamp")
    got = {r["offset"]: (r["malformed"], r["city"]) for r in decode_messages(messages).collect()}
    assert got == {0: (False, None), 1: (False, None), 2: (False, None), 3: (True, None), 4: (True, None), 5: (False, "42")}


def test_plan_has_no_python_udf_and_prunes_columns(spark, folder):
    plan = q.alert_level(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    decode_plan = q.message_decode(spark, folder)._jdf.queryExecution().executedPlan().toString()
    read_schema = decode_plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "key" not in read_schema and "timestampType" not in read_schema


def test_local_time_of_far_years_and_repeated_hours(spark):
    """Clock changes go on by rule after the interval table ends, and the session's own changes play no part."""
    from meteoflow.functions.localtime import join_local_time, zone_intervals
    from meteoflow.functions.timeparse import parse_instant
    cases = {("2100-07-01T12:00:00Z", "Africa/Cairo"): "2100-07-01 15:00:00 EEST",
             ("2350-01-15T12:00:00Z", "Europe/Paris"): "2350-01-15 13:00:00 CET",
             ("2350-07-15T12:00:00Z", "Europe/Paris"): "2350-07-15 14:00:00 CEST",
             ("1950-01-01T00:00:00Z", "Europe/London"): "1950-01-01 00:00:00 GMT",
             ("1969-07-20T20:17:40Z", "Europe/London"): "1969-07-20 21:17:40 BST",
             ("1941-07-01T12:00:00Z", "Europe/London"): "1941-07-01 14:00:00 BDST",
             ("2024-10-27T00:30:00Z", "UTC"): "2024-10-27 00:30:00 UTC",
             ("2024-10-27T01:30:00Z", "UTC"): "2024-10-27 01:30:00 UTC"}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.createDataFrame(list(cases), "raw string, zone string").withColumn("at", parse_instant(F.col("raw")))
        got = join_local_time(rows, zone_intervals(rows.select("zone")), "zone", "at", "raw").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {(r["raw"], r["zone"]): r["local_timestamp"] for r in got} == cases
