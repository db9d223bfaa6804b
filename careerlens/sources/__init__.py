"""Readers and writers: the stored Parquet tables, JSON Lines profile files
and the year-partitioned Parquet outputs."""

from careerlens.sources.json_lines import (
    non_blank,
    parse_profile_lines,
    read_profiles_json,
    write_profiles_json,
)
from careerlens.sources.tables import load_job_rows, load_profile_lines, load_profiles, load_table
from careerlens.sources.year_parquet import read_by_year, write_by_year

__all__ = [
    "load_job_rows",
    "load_profile_lines",
    "load_profiles",
    "load_table",
    "non_blank",
    "parse_profile_lines",
    "read_by_year",
    "read_profiles_json",
    "write_by_year",
]
