"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _blank(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)):
            return _blank(a) and _blank(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if _blank(a) or _blank(b):
        return _blank(a) and _blank(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _norm(v):
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9, abs_cols=None):
    """Same columns, same keys, and values equal within tolerance."""
    abs_cols = abs_cols or {}
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(got.columns)
    sort_key = lambda r: tuple((x is None, x) if not isinstance(x, list) else (False, str(x)) for x in r[: len(key)])
    g = sorted(rows_of(got, key + [c for c in cols if c not in key]), key=sort_key)
    w = sorted(rows_of(want, key + [c for c in cols if c not in key]), key=sort_key)
    names = key + [c for c in cols if c not in key]
    bad = []
    for rg, rw in zip(g, w):
        for name, a, b in zip(names, rg, rw):
            tol = abs_cols.get(name, abs_)
            if not _same(a, b, rel, tol):
                bad.append((name, rg[: len(key)], a, b))
                break
        if len(bad) > 5:
            break
    assert not bad, bad
