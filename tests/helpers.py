from __future__ import annotations

import os
from datetime import timezone

import pyarrow.parquet as pq


def raw(folder: str, name: str) -> list[dict]:
    """A landed table read without Spark (timestamps are aware UTC datetimes)."""
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def rows(df, key=None) -> list[dict]:
    """Collected rows as dicts with timestamps made aware UTC."""
    out = []
    for r in df.collect():
        d = r.asDict()
        for k, v in d.items():
            if hasattr(v, "tzinfo") and hasattr(v, "hour") and v.tzinfo is None:
                d[k] = v.replace(tzinfo=timezone.utc)
        out.append(d)
    if key:
        out.sort(key=key)
    return out


def keyed(items: list[dict], cols: list[str], key_cols=("partition", "offset")) -> dict:
    return {tuple(r[k] for k in key_cols): tuple(r[c] for c in cols) for r in items}
