"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("pos_feed_lines", "retry_feed_lines", "lake_lines", "bank_lines", "copybooks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def compare(df, con, sql: str, ordered: bool = False):
    """Return (ok, message). Columns must match by name; rows as multisets."""
    spark_cols = df.columns
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    if spark_cols != duck_cols:
        return False, f"columns differ: spark={spark_cols} duck={duck_cols}"
    got_rows = df.collect()
    want_rows = rel.fetchall()
    if ordered:
        got = [tuple(norm(v) for v in r) for r in got_rows]
        want = [tuple(norm(v) for v in r) for r in want_rows]
        if got != want:
            return False, f"ordered rows differ; first got={got[:3]} want={want[:3]}"
        return True, f"{len(got)} rows"
    got, want = rows_of(got_rows), rows_of(want_rows)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        return False, f"rows differ: spark {sum(got.values())} duck {sum(want.values())}; extra={extra} missing={missing}"
    return True, f"{sum(got.values())} rows"
