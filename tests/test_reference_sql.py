"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from meteoflow.plans import queries as q
from meteoflow.plans.reference_sql import ORACLES

TABLES = ["stations", "responses", "messages", "alert_log", "compare_requests", "history_requests"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def normal(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        return v.replace(tzinfo=None) if v.tzinfo else v
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sf):
    folder = os.path.join(data_root, sf)
    df = getattr(q, name)(spark, folder)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(normal(v) for v in r) for r in duck(folder).execute(ORACLES[name]).fetchall()), key=repr)
    assert got == want
