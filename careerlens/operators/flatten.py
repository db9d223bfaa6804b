"""Nested profiles <-> flat job rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.schema import JOB_FIELDS, JOB_STRUCT


def _person_columns(profiles: DataFrame) -> list:
    return [
        F.col("id"),
        *[F.col(c) for c in _record_number(profiles)],
        F.col("profile.firstName").alias("firstName"),
        F.col("profile.lastName").alias("lastName"),
    ]


def _record_number(profiles: DataFrame) -> list[str]:
    return [c for c in ("record",) if c in profiles.columns]


def flatten_jobs(profiles: DataFrame, fields: Sequence[str] | None = None,
                 person: bool = True) -> DataFrame:
    """One row per element of ``profile.jobHistory``.

    Each row carries the record's ``id``, its ``record`` number if it has one,
    ``firstName`` and ``lastName`` followed by the job fields.  A null profile or a null or empty history
    gives no row; a null element gives a row whose job fields are all null;
    repeated records count again.  Values are copied unchanged.

    ``fields`` names the job fields the caller needs (default: all five, in
    stored order).  Only those leaves of the nested column are read: the
    history is exploded as ``arrays_zip`` of the needed field arrays, which
    Parquet nested-column pruning understands, whereas exploding the whole
    struct reads every field.
    """
    fields = list(JOB_FIELDS if fields is None else fields)
    unknown = set(fields) - set(JOB_FIELDS)
    if unknown:
        raise ValueError(f"unknown job fields: {sorted(unknown)}")
    lead = _person_columns(profiles) if person else []
    if not fields:
        # Only the row count matters: explode the shortest leaf array.
        exploded = profiles.select(*lead, F.explode("profile.jobHistory.salary").alias("__j"))
        return exploded.drop("__j")
    zipped = F.arrays_zip(*[F.col(f"profile.jobHistory.{f}").alias(f) for f in fields])
    return profiles.select(*lead, F.explode(zipped).alias("__job")).select(
        *[c for c in ["id", *_record_number(profiles), "firstName", "lastName"] if person],
        *[F.col(f"__job.{f}").alias(f) for f in fields],
    )


def keep_greatest(profiles: DataFrame, field: str) -> DataFrame:
    """Profiles with only those jobs that have the record's greatest ``field``, or
    all jobs if none has one.  Choosing a person's job by that field first gives the
    same job as before, from far fewer rows."""
    most = F.array_max(F.col(f"profile.jobHistory.{field}"))
    kept = F.filter("profile.jobHistory", lambda j: j[field].eqNullSafe(most))
    return profiles.withColumn("profile", F.struct("profile.firstName", "profile.lastName", kept.alias("jobHistory")))


def explode_job_structs(profiles: DataFrame) -> DataFrame:
    """Like :func:`flatten_jobs` but keeps each element whole in ``job``.

    Needed where a null element must be told apart from an element whose
    fields are all null (for example, counting open jobs).
    """
    return profiles.select(*_person_columns(profiles), F.explode("profile.jobHistory").alias("job"))


def with_start_year(jobs: DataFrame, date_col: str = "fromDate") -> DataFrame:
    """All columns unchanged plus ``year``, the calendar year of the start."""
    return jobs.withColumn("year", F.year(F.col(date_col)).cast("int"))


def nest_job_rows(jobs: DataFrame) -> DataFrame:
    """Build nested profile records from flat job rows.

    One record per distinct ``(id, firstName, lastName)`` (nulls equal),
    holding every job row of the group, repeats included, newest start
    first and null starts last.  The history is assembled with
    ``collect_list`` and sorted inside the record, so one group's jobs never
    leave the task that aggregates them.
    """
    job = F.struct(*[F.col(f) for f in JOB_FIELDS]).cast(JOB_STRUCT)
    # Sort key first so array_sort orders by it; nulls last via a flag.
    keyed = F.struct(
        F.col("fromDate").isNull().alias("k0"),
        (-F.datediff(F.col("fromDate"), F.lit("1970-01-01").cast("date"))).alias("k1"),
        job.alias("job"),
    )
    grouped = jobs.groupBy("id", "firstName", "lastName").agg(F.collect_list(keyed).alias("__h"))
    history = F.transform(F.array_sort("__h"), lambda e: e["job"])
    return grouped.select(
        "id",
        F.struct(
            F.col("firstName").alias("firstName"),
            F.col("lastName").alias("lastName"),
            history.alias("jobHistory"),
        ).alias("profile"),
    )


__all__ = [
    "explode_job_structs",
    "flatten_jobs",
    "keep_greatest",
    "nest_job_rows",
    "with_start_year",
]
