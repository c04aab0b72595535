"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

REL = 1e-9
ABS = 1e-12


def duckdb_over(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if False else v.astimezone(tz=None).replace(tzinfo=None)
    return v


def values_equal(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= ABS + REL * max(abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(values_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(values_equal(a[k], b[k]) for k in a)
    return a == b


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def _utc_naive(v):
    import datetime as dt

    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def assert_same(got: list[dict], expected: list[dict], key: list[str]) -> None:
    """Same set of rows, matched by ``key``; values equal up to float rounding."""
    assert len(got) == len(expected), f"row counts differ: got {len(got)}, expected {len(expected)}"

    def k(row):
        return tuple(_norm(_utc_naive(row[c])) for c in key)

    g = {k(r): r for r in got}
    e = {k(r): r for r in expected}
    assert len(g) == len(got), "result repeats a key"
    missing = set(e) - set(g)
    assert not missing, f"{len(missing)} expected keys missing, e.g. {sorted(missing, key=str)[:3]}"
    bad = []
    for key_value, erow in e.items():
        grow = g[key_value]
        for col, ev in erow.items():
            gv = grow[col]
            if not values_equal(_utc_naive(gv), _utc_naive(ev)):
                bad.append((key_value, col, gv, ev))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:3]}"
