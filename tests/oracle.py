"""Comparing a job's result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ship_rows", "hour_sheet", "stock_rows", "access_lines", "product_pages", "ip_names", "insight_notes",
          "holiday_days"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """A comparable plain value: dates and timestamps as text, numbers as floats, arrays as tuples."""
    import datetime
    import decimal

    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and not hasattr(v, "isoformat"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(r):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in r)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None,
            rel: float = 1e-9) -> list[str]:
    """Differences between two results compared as multisets of rows (empty when equal)."""
    columns = columns or list(spark_pdf.columns)
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing in the statement's result: {missing}"]
    a = sorted(rows_of(spark_pdf, columns), key=_key)
    b = sorted(rows_of(duck_pdf, columns), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: job {len(a)} vs statement {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            problems.append(f"job {x} != statement {y}")
            if len(problems) > 5:
                break
    return problems
