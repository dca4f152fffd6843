"""Helpers that compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "plays", "games", "injuries", "roads_train", "roads_test", "colleges", "roster", "offices", "trades",
    "series_base", "series_updates", "grid_cells",
]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    """Same column names and, matched on ``keys``, the same values within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = {tuple(_norm(v) for v in r[: len(keys)]): r for r in rows_of(got, list(keys) + [c for c in cols if c not in keys])}
    e = {tuple(_norm(v) for v in r[: len(keys)]): r for r in rows_of(expected, list(keys) + [c for c in cols if c not in keys])}
    assert len(got) == len(g), "duplicate keys in result"
    assert len(expected) == len(e), "duplicate keys in expected"
    assert set(g) == set(e), (sorted(set(g) - set(e), key=str)[:5], sorted(set(e) - set(g), key=str)[:5])
    for k in g:
        a, b = g[k], e[k]
        for name, x, y in zip(list(keys) + [c for c in cols if c not in keys], a, b):
            assert _close(x, y, rel, abs_), (k, name, x, y)


def assert_same_multiset(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Same rows as a multiset (for results without a key)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=lambda r: tuple(str(x) for x in r))
    b = sorted(rows_of(expected, cols), key=lambda r: tuple(str(x) for x in r))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_), (x, y)
