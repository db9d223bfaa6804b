"""Approximate answers with bounded error, from mergeable sketches.

All of these run as ordinary grouped aggregates with a map-side partial
step: HyperLogLog++ registers for distinct counts and the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles.  Their
memory per group is fixed by the accuracy setting, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviations.  Spark sizes the sketch as
# 2^p registers with p = ceil(2 * log2(1.106 / rsd)); the error bound a
# report promises should be several standard deviations wide.
# rsd 0.01 -> p = 14, true rsd 0.8%: a 5% bound is about 6 deviations.
RSD_TITLES = 0.01
# rsd 0.0046 -> p = 16, true rsd 0.41%: a 2% bound is about 5 deviations.
RSD_PEOPLE = 0.0046
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_titles_by_location(jobs: DataFrame, rsd: float = RSD_TITLES) -> DataFrame:
    """Estimated distinct non-null titles per non-null location."""
    return (
        jobs.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.approx_count_distinct("title", rsd).alias("n_titles_est"))
    )


def approx_distinct_people_by_start_year(jobs: DataFrame, rsd: float = RSD_PEOPLE) -> DataFrame:
    """Estimated distinct non-null ids starting a job, per start year."""
    return (
        jobs.filter(F.col("fromDate").isNotNull())
        .groupBy(F.year("fromDate").cast("int").alias("year"))
        .agg(F.approx_count_distinct("id", rsd).alias("est_people"))
    )


def approx_salary_quantiles_by_title(jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 25th, 50th and 90th percentile salary per non-null title."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.9], accuracy)
    return (
        jobs.filter(F.col("title").isNotNull() & F.col("salary").isNotNull())
        .groupBy("title")
        .agg(q.alias("q"))
        .select("title", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def approx_top_titles(jobs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of all titled job rows, with
    their job counts.

    Counts per title are exact (a partial hash aggregate shrinks every
    title to one row per map task before the shuffle, so even the hottest
    title costs nothing extra); the total is a scalar subquery, not a join.
    The reported counts are therefore within any error bound.
    """
    titled = jobs.filter(F.col("title").isNotNull())
    total = titled.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = titled.groupBy("title").agg(F.count(F.lit(1)).alias("est_jobs"))
    return counts.filter(F.col("est_jobs") >= F.lit(min_share) * total)
