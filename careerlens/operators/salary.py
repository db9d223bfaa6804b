"""Salary aggregates over flat job rows.

Every grouping here is a hash aggregate with a map-side partial step, so a
hot key (a title or location holding a large share of all jobs) is reduced
to one partial row per map task before the shuffle.  Means skip null
salaries and count zeros and negatives; a group with only null salaries
keeps a null mean.  Text keys are compared exactly and ordered by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.dates import started_in_years


def overall_avg_salary(jobs: DataFrame) -> DataFrame:
    """One row: the mean salary over all job rows (not of per-person means)."""
    return jobs.agg(F.avg("salary").cast("double").alias("avg_salary"))


def avg_salary_by_person_all(jobs: DataFrame) -> DataFrame:
    """Job count and mean salary per (id, firstName, lastName), no limit."""
    return jobs.groupBy("id", "firstName", "lastName").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.avg("salary").alias("avg_salary"))


def avg_salary_by_person(jobs: DataFrame, top_k: int = 10) -> DataFrame:
    """Mean salary per person and name spelling; the first ``top_k`` groups
    by last name descending (null last), then first name and id."""
    means = jobs.groupBy("id", "firstName", "lastName").agg(F.avg("salary").alias("avg_salary"))
    return means.orderBy(
        F.col("lastName").desc_nulls_last(),
        F.col("firstName").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ).limit(top_k)


def title_means(jobs: DataFrame) -> DataFrame:
    """Mean salary per exact title (null title is a group of its own)."""
    return jobs.groupBy("title").agg(F.avg("salary").alias("avg_salary"))


def top_paying_titles(jobs: DataFrame, top_k: int = 5, descending: bool = True) -> DataFrame:
    """The ``top_k`` titles by mean salary.

    Descending: highest mean first, null means last.  Ascending: null means
    first (a title with no known salary leads), then lowest.  Ties go to the
    title in ascending order, null first, so the order is total.  Planned
    as a partial aggregate, one shuffle by title and a top-k
    (TakeOrderedAndProject) that never sorts the full result.
    """
    mean = F.col("avg_salary")
    first = mean.desc_nulls_last() if descending else mean.asc_nulls_first()
    return title_means(jobs).orderBy(first, F.col("title").asc_nulls_first()).limit(top_k)


def bottom_paying_titles(jobs: DataFrame, top_k: int = 5) -> DataFrame:
    """The ``top_k`` titles with the lowest mean salary (null means first)."""
    return top_paying_titles(jobs, top_k=top_k, descending=False)


def title_salary_summary(jobs: DataFrame) -> DataFrame:
    """Per exact title: job rows, known salaries, min, max, mean, people.

    ``n_people`` counts distinct non-null ids; Spark plans the distinct
    count as a (title, id) pre-aggregation first, so a hot title is spread
    over many tasks before its final count.
    """
    return jobs.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count("salary").alias("n_salaries"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
        F.countDistinct("id").alias("n_people"),
    )


def avg_salary_by(jobs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Job count and mean salary per exact key combination."""
    return jobs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_jobs"), F.avg("salary").alias("avg_salary"))


def avg_salary_by_start_year(jobs: DataFrame) -> DataFrame:
    """Job count and mean salary per calendar year of start (null year kept)."""
    return avg_salary_by(jobs.withColumn("year", F.year("fromDate").cast("int")), ["year"])


def salary_rollup_location_title(jobs: DataFrame) -> DataFrame:
    """Counts and means per (location, title), per location, and overall.

    One ROLLUP aggregation produces all three levels in a single shuffle;
    ``grouping_id`` tells a subtotal's null apart from a real null key.
    """
    agg = jobs.rollup("location", "title").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("n_jobs"),
        F.avg("salary").alias("avg_salary"),
    )
    level = (
        F.when(F.col("__g") == 0, "location_title")
        .when(F.col("__g") == 1, "location")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "location", "title", "n_jobs", "avg_salary")


def salary_pivot_title_year(jobs: DataFrame, first_year: int = 2015, last_year: int = 2021) -> DataFrame:
    """Mean salary per title, one column ``yYYYY`` per start year.

    The year list is given to ``pivot`` so Spark needs no extra job to find
    the distinct years, and the date range filter reaches the scan.
    """
    years = list(range(first_year, last_year + 1))
    kept = jobs.filter(started_in_years(years)).withColumn("__y", F.year("fromDate"))
    wide = kept.groupBy("title").pivot("__y", years).agg(F.avg("salary"))
    return wide.select("title", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def salary_histogram(jobs: DataFrame, band: int = 10_000) -> DataFrame:
    """Job rows per salary band; ``band_start`` is the greatest multiple of
    ``band`` not above the salary (integer arithmetic, so -1 falls in
    ``-band``)."""
    start = F.col("salary") - F.pmod(F.col("salary"), F.lit(band).cast("long"))
    return (
        jobs.filter(F.col("salary").isNotNull())
        .groupBy(start.cast("long").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("n_jobs"))
    )


def _salary_counts(jobs: DataFrame, key: str) -> DataFrame:
    """(key, salary, cnt): rows pre-aggregated per distinct salary.

    Exact order statistics then work on distinct salaries per key, whose
    number is bounded by the salary domain rather than by the row count,
    so a hot key never has all its rows gathered in one task.
    """
    return (
        jobs.filter(F.col("salary").isNotNull())
        .groupBy(key, "salary")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def median_salary_by(jobs: DataFrame, key: str = "title") -> DataFrame:
    """Exact median of non-null salaries per key (mean of the two middle
    values for an even count), with the count of salaries.

    Computed from per-salary counts and a running total, so it is exact
    without collecting any group's values into memory.
    """
    counts = _salary_counts(jobs, key)
    w_run = Window.partitionBy(key).orderBy("salary").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(key)
    ranked = counts.select(
        key,
        "salary",
        F.sum("cnt").over(w_run).alias("cum"),
        F.sum("cnt").over(w_all).alias("n"),
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    return ranked.groupBy(key).agg(
        F.first("n").alias("n_salaries"),
        F.min(F.when(F.col("cum") >= lo, F.col("salary"))).alias("__lo"),
        F.min(F.when(F.col("cum") >= hi, F.col("salary"))).alias("__hi"),
    ).select(
        key,
        F.col("n_salaries").cast("long").alias("n_salaries"),
        ((F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2).alias("median"),
    )


def salary_outliers(jobs: DataFrame, factor: float = 10.0) -> DataFrame:
    """Job rows paid more than ``factor`` times their title's exact median.

    The per-title medians are a small table (one row per title); adaptive
    execution measures it at runtime and broadcasts it when it is small,
    otherwise the join stays a shuffle join with skew splitting.
    """
    med = median_salary_by(jobs.filter(F.col("title").isNotNull()), "title").select(
        "title", F.col("median").alias("title_median"))
    return (
        jobs.filter(F.col("title").isNotNull() & F.col("salary").isNotNull())
        .join(med, "title")
        .filter(F.col("salary") > F.lit(factor) * F.col("title_median"))
        .select("id", "title", "salary", "fromDate", "title_median")
    )


def salary_rank_in_title(jobs: DataFrame) -> DataFrame:
    """Every titled, salaried job row with its rank within the title.

    ``rank`` = 1 + rows of the title with a strictly greater salary,
    ``dense_rank`` = 1 + distinct greater salaries, ``n_in_title`` = rows of
    the title.  Ranks are computed on per-salary counts (bounded by the
    salary domain) and joined back on (title, salary), so no task ever
    sorts all rows of a hot title.
    """
    kept = jobs.filter(F.col("title").isNotNull() & F.col("salary").isNotNull())
    counts = _salary_counts(kept, "title")
    w_desc = Window.partitionBy("title").orderBy(F.col("salary").desc())
    w_all = Window.partitionBy("title")
    ranks = counts.select(
        "title",
        "salary",
        (F.sum("cnt").over(w_desc.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cnt") + 1)
        .cast("int").alias("rank"),
        F.row_number().over(w_desc).cast("int").alias("dense_rank"),
        F.sum("cnt").over(w_all).cast("long").alias("n_in_title"),
    )
    return kept.join(ranks, ["title", "salary"]).select(
        "id", "title", "salary", "fromDate", "rank", "dense_rank", "n_in_title")


def top_salaries_per_location(jobs: DataFrame, top_n: int = 3) -> DataFrame:
    """Rows whose salary ranks within the top ``top_n`` of their location,
    keeping ties (rank = 1 + rows with a strictly greater salary).

    ``rank() <= n`` is planned with a WindowGroupLimit before the shuffle,
    so a hot location sends at most a few rows per map task.
    """
    kept = jobs.filter(F.col("salary").isNotNull() & F.col("location").isNotNull())
    w = Window.partitionBy("location").orderBy(F.col("salary").desc())
    return (
        kept.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("location", "rank", "id", "title", "salary", "fromDate")
    )


def title_salary_trend(jobs: DataFrame) -> DataFrame:
    """Mean salary per title and start year, and its change from the year before.

    Means skip null salaries.  ``change`` is null in a title's first year and
    after a year without jobs.  Jobs without a start date are left out.
    """
    yearly = jobs.filter(F.col("fromDate").isNotNull()).groupBy("title", F.year("fromDate").alias("year")).agg(
        F.avg("salary").alias("avg_salary"))
    # A range frame of exactly one year back finds no row after a gap.
    year_before = Window.partitionBy("title").orderBy("year").rangeBetween(-1, -1)
    return yearly.withColumn("change", F.col("avg_salary") - F.first("avg_salary").over(year_before))
