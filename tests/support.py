"""Helpers for comparing Spark results with DuckDB statements and with hand-built rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["bid_lines", "motel_lines", "exchange_rates", "impressions", "cities", "flights",
          "airports", "carriers", "weather", "messages", "log_lines"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_bag(actual, expected, limit: int = 10):
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:limit]
        extra = list((a - e).items())[:limit]
        raise AssertionError(f"{sum((e - a).values())} rows missing, e.g. {missing}; "
                             f"{sum((a - e).values())} unexpected, e.g. {extra}")
