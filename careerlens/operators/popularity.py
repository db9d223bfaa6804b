"""Title popularity: how many jobs of each title started when and where.

Popularity counts job rows, not people, and a null title scores 0 because
the count is of the title column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.dates import month_start, started_in_years


def jobs_started_in(jobs: DataFrame, years: int | Iterable[int] | None = 2019) -> DataFrame:
    """Job rows whose start falls in one of ``years`` (see
    :func:`careerlens.functions.started_in_years`); rows are unchanged."""
    return jobs.filter(started_in_years(years))


def title_popularity(jobs: DataFrame) -> DataFrame:
    """(title, popularity): job rows per exact title, null title scoring 0."""
    return jobs.groupBy("title").agg(F.count("title").alias("popularity"))


def popular_titles(jobs: DataFrame, started_in: int | Iterable[int] | None = 2019,
                   top_k: int = 1) -> DataFrame:
    """The ``top_k`` most popular titles among jobs started in the given
    years, pooled into one ranking; ties by title (null first)."""
    return (
        title_popularity(jobs_started_in(jobs, started_in))
        .orderBy(F.col("popularity").desc(), F.col("title").asc_nulls_first())
        .limit(top_k)
    )


def popular_title_each_year(jobs: DataFrame) -> DataFrame:
    """For every start year, every title tied for the most jobs that year."""
    counts = (
        jobs.filter(F.col("fromDate").isNotNull() & F.col("title").isNotNull())
        .groupBy(F.year("fromDate").cast("int").alias("year"), "title")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )
    w = Window.partitionBy("year").orderBy(F.col("popularity").desc())
    return counts.withColumn("__r", F.rank().over(w)).filter(F.col("__r") == 1).drop("__r")


def top_titles_per_location(jobs: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` most common titles per location, keeping ties
    (rank = 1 + titles of the location with strictly more rows)."""
    counts = (
        jobs.filter(F.col("location").isNotNull() & F.col("title").isNotNull())
        .groupBy("location", "title")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )
    w = Window.partitionBy("location").orderBy(F.col("n_jobs").desc())
    return (
        counts.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("location", "title", "n_jobs", "rank")
    )


def jobs_started_by_month(jobs: DataFrame) -> DataFrame:
    """Jobs started and distinct non-null ids starting, per calendar month."""
    return (
        jobs.filter(F.col("fromDate").isNotNull())
        .groupBy(month_start("fromDate").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_jobs"), F.countDistinct("id").alias("n_people"))
    )


def title_share_by_location_year(jobs: DataFrame) -> DataFrame:
    """Each title's share of the jobs started per location and start year.

    Over jobs with a location, a title and a start date: ``n_jobs`` per
    (location, year, title) and ``share`` = n_jobs / all such jobs of the
    (location, year).  Totals come from a window over the pre-aggregated
    counts, so each window partition holds one row per title.
    """
    counts = (
        jobs.filter(F.col("location").isNotNull() & F.col("title").isNotNull() & F.col("fromDate").isNotNull())
        .groupBy("location", F.year("fromDate").cast("int").alias("year"), "title")
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )
    total = F.sum("n_jobs").over(Window.partitionBy("location", "year"))
    return counts.withColumn("share", F.col("n_jobs") / total)
