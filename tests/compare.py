"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("flats", "advertisement", "city", "settlement_type")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; it must be given."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples, floats rounded to 9 significant digits."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; spark only {only_a}; duckdb only {only_b}"
