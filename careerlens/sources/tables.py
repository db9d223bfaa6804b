"""The stored tables, one Parquet dataset per name inside a folder.

``tables_dir`` is any folder (local, HDFS, object store) holding
``profiles.parquet``, ``job_rows.parquet`` and ``profile_lines.parquet``.
Reads are lazy; Catalyst prunes columns (including nested job fields) and
pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerlens.schema import JOBS_SCHEMA, LINES_SCHEMA, PROFILE_SCHEMA


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _with_schema(df: DataFrame, schema) -> DataFrame:
    # Select (and where needed cast) to the declared schema so downstream
    # code sees the same types whatever the writer of the file chose.
    # Matching columns are passed through untouched, which keeps nested
    # column pruning intact.
    cols = []
    for f in schema.fields:
        c = df[f.name]
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested profile store: ``id``, ``profile``."""
    return _with_schema(load_table(spark, tables_dir, "profiles"), PROFILE_SCHEMA)


def load_job_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat job export, already one row per job."""
    return _with_schema(load_table(spark, tables_dir, "job_rows"), JOBS_SCHEMA)


def load_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw JSON Lines intake with its arrival metadata."""
    return _with_schema(load_table(spark, tables_dir, "profile_lines"), LINES_SCHEMA)
