"""Result comparison helpers: Spark rows against DuckDB rows, order-free."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ledger_lines", "statement_sheet_rows", "revenue_sheet_rows", "corr_rules",
          "threshold_settings")


def data_dir(scale: str) -> str:
    """Folder of the input tables at ``scale`` (e.g. 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple("" if isinstance(v, float) or v is None else str(v) for v in row) + tuple(
        (f"{v:.6g}" if isinstance(v, float) else "") for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def diff_rows(left, right, limit=5):
    """Rows of ``left`` and ``right`` that do not pair up, after sorting both."""
    a, b = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(same_value(p, q) for p, q in zip(x, y))]
    return None if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
