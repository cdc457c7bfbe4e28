"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("messages", "probes", "coefficients", "factory_constants", "registry", "locations", "placements",
          "station_hourly", "exclusions", "traffic_snapshots", "log_lines", "dust_pulses", "adc_samples")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (floats with tolerance)."""
    a, b = _norm(spark_df), _norm(duck_df)
    problems = []
    if list(a.columns) != list(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    ra = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rb = sorted((tuple(r) for r in b.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for x, y in zip(ra, rb):
        for col, u, v in zip(a.columns, x, y):
            if not _equal(u, v, rel):
                problems.append(f"{col}: {u!r} vs {v!r} in {x}")
                break
        if len(problems) > 5:
            break
    return problems


def _equal(u, v, rel) -> bool:
    nu = u is None or (isinstance(u, float) and math.isnan(u)) or u is pd.NaT
    nv = v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
    try:
        if pd.isna(u):
            nu = True
        if pd.isna(v):
            nv = True
    except (TypeError, ValueError):
        pass
    if nu or nv:
        return nu and nv
    if isinstance(u, (float, int)) and isinstance(v, (float, int)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9)
    if isinstance(u, (bytes, bytearray)) or isinstance(v, (bytes, bytearray)):
        return bytes(u) == bytes(v)
    return u == v
