"""Scheduled reports written to an outbox table instead of being mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoflow.operators import views
from meteoflow.functions.timeparse import utc_instant


def write_daily_summary(current: DataFrame, outbox: str, run_at: str) -> DataFrame:
    """Write the daily summary lines once per run: a rerun for the same run
    time finds the run's partition and writes nothing.  Returns the run's lines."""
    report = views.daily_summary(current)
    path = f"{outbox}/daily_summary/run={run_at.replace(' ', 'T').replace(':', '')}"
    report.withColumn("run_at", utc_instant(run_at)).write.mode("ignore").parquet(path)
    return current.sparkSession.read.parquet(path).select(*report.columns)
