"""Questions about the profile records themselves: counts, schema, records
without jobs, repeated ids and records, field quality, title variants and
shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from careerlens.operators import flatten as fl
from careerlens.operators import quality as qa
from careerlens.plans.sql_common import JOBS_CTE
from careerlens.sources.tables import load_profile_lines, load_profiles


def _schema_rows(dataset: str, schema: T.StructType) -> list[tuple]:
    """(dataset, path, position, type) for every field at every level; the
    fields of an array's elements are addressed through the array's path."""
    rows = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for pos, field in enumerate(struct.fields, start=1):
            path = f"{prefix}{field.name}"
            rows.append((dataset, path, pos, field.dataType.simpleString()))
            inner = field.dataType
            while isinstance(inner, T.ArrayType):
                inner = inner.elementType
            if isinstance(inner, T.StructType):
                walk(inner, path + ".")

    walk(schema, "")
    return rows


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested input schema and the flat jobs schema as rows.

    Only schemas are consulted (the plans are analysed, no data is read).
    """
    profiles = load_profiles(spark, tables_dir)
    rows = _schema_rows("profiles", profiles.schema) + _schema_rows("jobs", fl.flatten_jobs(profiles).schema)
    return spark.createDataFrame(rows, "dataset string, path string, position int, type string")


_JOB_T = "struct<title:string,location:string,salary:bigint,fromDate:date,toDate:date>"
DESCRIBE_SCHEMA_SQL = f"""SELECT * FROM (VALUES
    ('profiles', 'id', 1, 'string'),
    ('profiles', 'profile', 2, 'struct<firstName:string,lastName:string,jobHistory:array<{_JOB_T}>>'),
    ('profiles', 'profile.firstName', 1, 'string'),
    ('profiles', 'profile.lastName', 2, 'string'),
    ('profiles', 'profile.jobHistory', 3, 'array<{_JOB_T}>'),
    ('profiles', 'profile.jobHistory.title', 1, 'string'),
    ('profiles', 'profile.jobHistory.location', 2, 'string'),
    ('profiles', 'profile.jobHistory.salary', 3, 'bigint'),
    ('profiles', 'profile.jobHistory.fromDate', 4, 'date'),
    ('profiles', 'profile.jobHistory.toDate', 5, 'date'),
    ('jobs', 'id', 1, 'string'),
    ('jobs', 'firstName', 2, 'string'),
    ('jobs', 'lastName', 3, 'string'),
    ('jobs', 'title', 4, 'string'),
    ('jobs', 'location', 5, 'string'),
    ('jobs', 'salary', 6, 'bigint'),
    ('jobs', 'fromDate', 7, 'date'),
    ('jobs', 'toDate', 8, 'date')
) AS t(dataset, path, position, type)"""


def profile_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of profile records before flattening."""
    return qa.profile_count(load_profiles(spark, tables_dir))


PROFILE_COUNT_SQL = "SELECT count(*) AS n_profiles FROM profiles"


def person_job_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, jobs and open jobs per person id."""
    return qa.person_job_counts(load_profiles(spark, tables_dir))


PERSON_JOB_COUNTS_SQL = """SELECT id, count(*) AS n_records,
       CAST(sum(coalesce(len(profile.jobHistory), 0)) AS BIGINT) AS n_jobs,
       CAST(sum(coalesce(len(list_filter(profile.jobHistory, lambda j: j IS NOT NULL AND j.toDate IS NULL)), 0))
            AS BIGINT) AS n_open
FROM profiles GROUP BY id"""


def profiles_without_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records that contribute no jobs, with the reason."""
    return qa.profiles_without_jobs(load_profiles(spark, tables_dir))


PROFILES_WITHOUT_JOBS_SQL = """SELECT id, CASE WHEN profile IS NULL THEN 'null_profile'
                   WHEN profile.jobHistory IS NULL THEN 'null_history'
                   ELSE 'empty_history' END AS reason
FROM profiles
WHERE profile IS NULL OR profile.jobHistory IS NULL OR len(profile.jobHistory) = 0"""


def duplicate_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in more than one record, and whether the records agree."""
    return qa.duplicate_profile_ids(load_profiles(spark, tables_dir))


DUPLICATE_PROFILE_IDS_SQL = """SELECT id, count(*) AS n_records,
       count(DISTINCT {'p': profile}) AS n_distinct,
       count(DISTINCT {'f': profile.firstName, 'l': profile.lastName}) AS n_spellings
FROM profiles WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records occurring more than once with identical content."""
    return qa.exact_duplicate_records(load_profiles(spark, tables_dir))


EXACT_DUPLICATE_RECORDS_SQL = """SELECT id, profile, count(*) AS n_copies
FROM profiles GROUP BY id, profile HAVING count(*) >= 2"""


def job_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row census of missing and suspicious job values."""
    return qa.job_field_quality(fl.explode_job_structs(load_profiles(spark, tables_dir)))


JOB_FIELD_QUALITY_SQL = """SELECT count(*) AS n_jobs,
       count(*) FILTER (WHERE j IS NULL) AS null_elements,
       count(*) FILTER (WHERE j IS NOT NULL AND j.title IS NULL) AS null_title,
       count(*) FILTER (WHERE j IS NOT NULL AND regexp_matches(j.title, '^\\s*$')) AS blank_title,
       count(*) FILTER (WHERE j IS NOT NULL AND j.location IS NULL) AS null_location,
       count(*) FILTER (WHERE j IS NOT NULL AND j.salary IS NULL) AS null_salary,
       count(*) FILTER (WHERE j IS NOT NULL AND j.salary = 0) AS zero_salary,
       count(*) FILTER (WHERE j IS NOT NULL AND j.salary < 0) AS negative_salary,
       count(*) FILTER (WHERE j IS NOT NULL AND j.fromDate IS NULL) AS null_from,
       count(*) FILTER (WHERE j IS NOT NULL AND j.toDate IS NULL) AS open_jobs,
       count(*) FILTER (WHERE j IS NOT NULL AND j.toDate < j.fromDate) AS to_before_from
FROM (SELECT u.j AS j FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j))"""


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that differ only in case or spacing, grouped."""
    return qa.title_variants(fl.flatten_jobs(load_profiles(spark, tables_dir), ["title"], person=False))


TITLE_VARIANTS_SQL = JOBS_CTE + """, t AS (
    SELECT title, count(*) AS n,
           lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS normalized
    FROM jobs WHERE title IS NOT NULL AND NOT regexp_matches(title, '^\\s*$') GROUP BY title
)
SELECT normalized, list_sort(list(title)) AS variants, CAST(sum(n) AS BIGINT) AS n_jobs
FROM t GROUP BY normalized HAVING count(*) >= 2"""


def same_name_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by more than one person id."""
    return qa.same_name_people(load_profiles(spark, tables_dir))


SAME_NAME_PEOPLE_SQL = """SELECT profile.firstName AS firstName, profile.lastName AS lastName,
       count(DISTINCT id) AS n_ids
FROM profiles WHERE id IS NOT NULL AND profile IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2"""


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank lines, late lines and the longest delay."""
    return qa.late_lines_report(load_profile_lines(spark, tables_dir))


LATE_LINES_REPORT_SQL = """SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS n_blank,
       count(*) FILTER (WHERE arrived_at > sent_at + INTERVAL 1 HOUR) AS n_late,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(sent_at)) / 1000000)) AS BIGINT) AS max_delay_s
FROM profile_lines GROUP BY file_name"""
