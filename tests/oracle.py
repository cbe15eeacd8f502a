"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "budget_users", "expense_entries", "staff_members", "attendance_log", "product_catalog", "stock_counts",
    "unit_sales", "shoppers", "web_orders", "hospitals", "patients", "appointments", "documents",
    "receipts", "lineitem", "part",
]


def data_dir(name: str) -> str:
    """Folder of one data set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sortable(x):
    if isinstance(x, float):
        return f"{x:.4f}"
    if isinstance(x, tuple):
        return str(tuple(_sortable(v) for v in x))
    return str(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert equal columns and equal rows (as a multiset unless ``ordered``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _same(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"
