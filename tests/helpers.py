"""Comparison helpers for tests: rows as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        return _norm(v.item())
    return v


def _missing(x) -> bool:
    if isinstance(x, (list, tuple, str, dict)):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def as_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if _missing(x) else _norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_for(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("client_rows", "uploads", "watchlists", "audit_attempts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
