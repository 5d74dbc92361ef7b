"""Comparison of Spark results with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalize(value):
    """A hashable, tolerance-aware form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return normalize(float(value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((normalize(k), normalize(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(root: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    return collections.Counter(tuple(normalize(v) for v in row) for row in out)


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"
