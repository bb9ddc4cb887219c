"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

LOG_TABLES = ("ticker_log", "candle_log", "raw_frames", "subscriptions", "events")


def duckdb_frame(data_dir: str, sql: str, tables=LOG_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_by_key(df: pd.DataFrame, key: list[str], cols: list[str]) -> dict:
    cols = list(dict.fromkeys(list(key) + list(cols)))
    out = {}
    for rec in df[cols].itertuples(index=False):
        d = {c: _norm(v) for c, v in zip(cols, rec)}
        k = tuple(d[c] for c in key)
        out.setdefault(k, []).append(d)
    return out


def same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def differences(got: pd.DataFrame, want: pd.DataFrame, key: list[str], cols: list[str], limit: int = 5) -> list[str]:
    """Human-readable differences between two results matched on ``key``."""
    g, w = rows_by_key(got, key, cols), rows_by_key(want, key, cols)
    problems = []
    for k in sorted(set(g) | set(w), key=repr):
        gr, wr = g.get(k, []), w.get(k, [])
        if len(gr) != len(wr):
            problems.append(f"key {k}: {len(gr)} rows, expected {len(wr)}")
        else:
            for a, b in zip(gr, wr):
                bad = [c for c in cols if not same(a[c], b[c])]
                if bad:
                    problems.append(f"key {k}: " + ", ".join(f"{c}={a[c]!r} expected {b[c]!r}" for c in bad))
        if len(problems) >= limit:
            break
    return problems
