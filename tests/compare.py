"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("vuln_feed", "releases", "saved_searches", "facet_views")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of(records, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in rec) for rec in records)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> str | None:
    """None when both results hold the same rows and columns, else a short description."""
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall(), places)
    got_cols = spark_df.columns
    if got_cols != want_cols:
        return f"columns differ: {got_cols} vs {want_cols}"
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; only spark {extra}; only sql {missing}"
