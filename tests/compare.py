"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("profiles", "job_rows", "profile_lines")


def normalize(value, digits: int = 9):
    """Comparable form of a value: nested rows, dicts and lists become
    tuples; floats are rounded to ``digits`` significant digits."""
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(normalize(tuple(r), digits) for r in rows)


def assert_same(spark_df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    got_rows = spark_df.collect()
    res = con.sql(sql)
    want_rows = res.fetchall()
    assert list(spark_df.columns) == [c for c in res.columns], (spark_df.columns, res.columns)
    if ordered:
        got = [normalize(tuple(r), digits) for r in got_rows]
        want = [normalize(tuple(r), digits) for r in want_rows]
        assert got == want
        return
    got, want = multiset(got_rows, digits), multiset(want_rows, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {len(got_rows)} vs {len(want_rows)}; "
                             f"extra={extra} missing={missing}")
