"""Comparing Spark results with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["customer_feed", "policy_feed", "premium_txn", "extract_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, float_cols: tuple[int, ...] = ()) -> int:
    """Assert the two results are equal as multisets; return the row count."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if float_cols:
        def fix(rows):
            return [tuple(round(x, 4) if i in float_cols and isinstance(x, float) else x
                          for i, x in enumerate(r)) for r in rows]
        got, want = fix(got), fix(want)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(f"rows differ: spark {len(got)} vs sql {len(want)}; "
                             f"missing from spark {missing}; extra in spark {extra}")
    return len(got)
