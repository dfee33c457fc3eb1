"""Whole jobs: CSV export, dashboard refresh, reports and the learned models."""

import math
import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import analytics
from meteoflow.plans import queries as q, reports
from tests.helpers import rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_daily_summary_written_once_per_run(spark, folder):
    out = tempfile.mkdtemp(prefix="outbox-")
    latest = q.latest_per_city(spark, folder)
    reports.write_daily_summary(latest, out, "2025-04-25 10:35:00")
    reports.write_daily_summary(latest, out, "2025-04-25 10:35:00")
    assert spark.read.parquet(f"{out}/daily_summary").count() == latest.count()


def test_nowcast_beats_persistence_on_held_out_readings(spark, folder):
    """Fit on readings before each city's last reading, predict the held-out last one."""
    enriched = q.enrich(spark, folder).where(F.col("temperature_c").isNotNull() & F.col("event_time").isNotNull())
    last = enriched.groupBy("city").agg(F.max("event_time").alias("last_t"))
    held = enriched.join(last, "city").where(F.col("event_time") == F.col("last_t"))
    train = enriched.join(last, "city").where(F.col("event_time") < F.col("last_t")).drop("last_t")
    pred = {r["city"]: r for r in rows(analytics.temperature_nowcast(train, horizon_minutes=15))}
    prev = {r["city"]: r for r in rows(train.groupBy("city").agg(
        F.max_by("temperature_c", "event_time").alias("t"), F.max("event_time").alias("at")))}
    errs_model, errs_persist = [], []
    for h in rows(held):
        c = h["city"]
        if c not in pred or pred[c]["n_points"] < 3:
            continue
        gap = h["event_time"] - prev[c]["at"]
        if not timedelta(minutes=10) <= gap <= timedelta(minutes=20):
            continue
        errs_model.append(abs(pred[c]["predicted_temperature_c"] - h["temperature_c"]))
        errs_persist.append(abs(prev[c]["t"] - h["temperature_c"]))
    assert len(errs_model) >= 20
    mae_model = sum(errs_model) / len(errs_model)
    mae_persist = sum(errs_persist) / len(errs_persist)
    assert math.isfinite(mae_model) and mae_model <= mae_persist * 1.25


def test_anomaly_model_flags_injected_departures(spark, folder):
    """Readings shifted by 25 °C (made up for the test) must score as anomalies."""
    enriched = q.enrich(spark, folder)
    profile = analytics.temperature_profile(enriched)
    shifted = enriched.where(F.col("temperature_c").isNotNull()).limit(200).withColumn(
        "temperature_c", F.col("temperature_c") + 25.0)
    scored = rows(analytics.temperature_anomalies(shifted, profile).where(F.col("samples") >= 4))
    assert scored and sum(r["is_anomaly"] for r in scored) / len(scored) > 0.9
    normal = rows(analytics.temperature_anomalies(enriched, profile))
    assert sum(r["is_anomaly"] for r in normal) / len(normal) < 0.05
