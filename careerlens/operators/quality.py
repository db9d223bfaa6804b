"""Data-quality views of the profile store: record counts, records without
jobs, repeated ids and records, suspicious job fields, title variants and
shared names.  They take the nested records (or their exploded elements)
because several questions depend on the record structure itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.functions.text import is_blank, normalize_title


def _size0(c):
    """Array length with null counted as 0 (independent of legacy settings)."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def profile_count(profiles: DataFrame) -> DataFrame:
    """One row: ``n_profiles``, every record counted, nulls and repeats too."""
    return profiles.agg(F.count(F.lit(1)).alias("n_profiles"))


def person_job_counts(profiles: DataFrame) -> DataFrame:
    """Per id (null ids one row): records, history elements, open jobs.

    Works on the arrays directly, with no explode: element counts come from
    ``size`` and open jobs from a ``filter`` over the array.
    """
    hist = F.col("profile.jobHistory")
    open_jobs = F.filter(hist, lambda j: j.isNotNull() & j["toDate"].isNull())
    return profiles.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(_size0(hist)).cast("long").alias("n_jobs"),
        F.sum(_size0(open_jobs)).cast("long").alias("n_open"),
    )


def profiles_without_jobs(profiles: DataFrame) -> DataFrame:
    """Records contributing no job rows, with the first reason that applies:
    ``null_profile``, ``null_history`` or ``empty_history``."""
    hist = F.col("profile.jobHistory")
    reason = (
        F.when(F.col("profile").isNull(), "null_profile")
        .when(hist.isNull(), "null_history")
        .when(F.size(hist) == 0, "empty_history")
    )
    return profiles.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_profile_ids(profiles: DataFrame) -> DataFrame:
    """Non-null ids in two or more records, with how many distinct whole
    profiles and (firstName, lastName) spellings they carry.

    Whole profiles are compared through the SHA-256 digest of their JSON text
    with null fields written out, so the distinct-count shuffle carries a
    digest per record instead of the full history, and a null, an empty
    history and a value in another field all stay different.  The name
    pair is wrapped in a struct, so nulls count as one distinct value
    (null equal to null).  Spark pre-aggregates the distinct counts on
    (id, value), so a hot id is deduplicated across many tasks before its
    final count.
    """
    digest = F.sha2(F.to_json(F.struct("profile"), {"ignoreNullFields": "false"}), 256)
    return (
        profiles.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct(digest).alias("n_distinct"),
            F.countDistinct(
                F.struct(F.col("profile.firstName").alias("f"), F.col("profile.lastName").alias("l"))
            ).alias("n_spellings"),
        )
        .filter(F.col("n_records") >= 2)
    )


def exact_duplicate_records(profiles: DataFrame) -> DataFrame:
    """Record contents (id and whole profile, nulls equal) that occur two or
    more times, with the number of copies."""
    return (
        profiles.groupBy("id", "profile")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
    )


def job_field_quality(job_structs: DataFrame) -> DataFrame:
    """One row counting missing and suspicious job values.

    Takes :func:`careerlens.operators.flatten.explode_job_structs` output.
    Rows from null elements count only in ``n_jobs`` and ``null_elements``.
    """
    present = F.col("job").isNotNull()

    def j(field):
        return F.col(f"job.{field}")

    def n(cond):
        return F.count_if(present & cond)

    return job_structs.agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(~present).alias("null_elements"),
        n(j("title").isNull()).alias("null_title"),
        n(is_blank(j("title"))).alias("blank_title"),
        n(j("location").isNull()).alias("null_location"),
        n(j("salary").isNull()).alias("null_salary"),
        n(j("salary") == 0).alias("zero_salary"),
        n(j("salary") < 0).alias("negative_salary"),
        n(j("fromDate").isNull()).alias("null_from"),
        n(j("toDate").isNull()).alias("open_jobs"),
        n(j("toDate") < j("fromDate")).alias("to_before_from"),
    )


def title_variants(jobs: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more distinct exact titles.

    Job rows are first counted per exact title (a hot title collapses to
    one row per map task), then exact titles are grouped by their
    normalised form; ``variants`` is the sorted list of exact titles.
    """
    per_title = (
        jobs.filter(F.col("title").isNotNull() & ~is_blank("title"))
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_title.groupBy(normalize_title("title").alias("normalized")).agg(
        F.array_sort(F.collect_list("title")).alias("variants"),
        F.sum("n").cast("long").alias("n_jobs"),
    )
    return grouped.filter(F.size("variants") >= 2)


def same_name_people(profiles: DataFrame) -> DataFrame:
    """Exact (firstName, lastName) pairs, nulls equal, used by two or more
    distinct ids (records with a null id or null profile are skipped)."""
    return (
        profiles.filter(F.col("id").isNotNull() & F.col("profile").isNotNull())
        .groupBy(F.col("profile.firstName").alias("firstName"), F.col("profile.lastName").alias("lastName"))
        .agg(F.countDistinct("id").alias("n_ids"))
        .filter(F.col("n_ids") >= 2)
    )


def late_lines_report(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per landing file: lines, blank lines, lines arriving more than
    ``late_after_seconds`` after they were sent, and the longest delay in
    whole seconds (rounded down)."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").rlike(r"^\s*$")).alias("n_blank"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_s"),
    )
