"""Small hand-built inputs.  All names, titles and places are made up."""

from __future__ import annotations

import datetime as dt

from careerlens.schema import JOBS_SCHEMA, PROFILE_SCHEMA


def d(text: str | None):
    return dt.date.fromisoformat(text) if text else None


def job(title, location="Here", salary=None, start=None, end=None):
    return (title, location, salary, d(start), d(end))


def profiles_df(spark, records):
    """records: (id, first, last, history) or (id, None) for a null profile."""
    rows = []
    for rec in records:
        if len(rec) == 2:
            rows.append((rec[0], rec[1]))
        else:
            pid, first, last, history = rec
            rows.append((pid, (first, last, history)))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def jobs_df(spark, rows):
    """rows: (id, first, last, title, location, salary, start, end)."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], d(r[6]), d(r[7])) for r in rows], JOBS_SCHEMA)
