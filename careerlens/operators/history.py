"""Per-person views of job histories: latest and best-paid jobs, who works
now, careers, moves between jobs and headcounts.

A person is an ``id``: records sharing an id merge and all null ids form one
person.  For moves between jobs, a ``record`` column keeps apart the records that
have no id of their own.  Choosing one job per person is ``row_number() == 1`` over a window
partitioned by id, which Spark plans with a WindowGroupLimit on both sides
of the shuffle; a hot id (such as the shared placeholder id) therefore sends
one row per map task, not all its jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.ordering import first_per_key, job_order
from careerlens.operators.careers import PERSON
from careerlens.schema import PLACEHOLDER_ID


def latest_job(jobs: DataFrame) -> DataFrame:
    """Exactly one row per person: a job with the greatest start date.

    Null starts lose to any date; if all are null every job ties.  Among
    tied latest jobs the open one is preferred, then the tie-breakers of
    :func:`careerlens.functions.job_order`.
    """
    order = job_order(jobs, [F.col("fromDate").desc_nulls_last()], used=("fromDate",))
    return first_per_key(jobs, ["id"], order)


def currently_working(jobs: DataFrame) -> DataFrame:
    """People whose latest-started job has no end date, with that job.

    Rank first, then filter: an older open job does not count when a newer
    job has ended, and a future end date counts as ended.  The filter stays
    above the window (Catalyst does not push it below).
    """
    return latest_job(jobs).filter(F.col("toDate").isNull())


def people_working(jobs: DataFrame) -> DataFrame:
    """(id, working): whether each person is currently working.

    A person works when one of their latest-started jobs is open, as in
    :func:`currently_working`, but no rows are ranked: the latest start and
    the latest start of an open job are fixed-width aggregates, so the plan
    is a hash aggregate with a map-side partial step -- no sort, and a hot id
    is reduced to one row per map task.
    """
    per_person = jobs.groupBy("id").agg(
        F.max("fromDate").alias("latest"),
        F.max(F.when(F.col("toDate").isNull(), F.col("fromDate"))).alias("latest_open"),
        F.count_if(F.col("toDate").isNull() & F.col("fromDate").isNull()).alias("open_undated"),
    )
    working = (F.col("latest").isNotNull() & F.coalesce(F.col("latest_open") == F.col("latest"), F.lit(False))) | (
        F.col("latest").isNull() & (F.col("open_undated") > 0))
    return per_person.select("id", working.alias("working"))


def currently_working_count(jobs: DataFrame) -> DataFrame:
    """One row: ``n_working``, the number of people currently working."""
    return people_working(jobs).agg(F.count_if("working").alias("n_working"))


def latest_job_listing(jobs: DataFrame, top_k: int = 10, is_latest: bool = False) -> DataFrame:
    """Latest job per person, the first ``top_k`` by last name descending
    (null last), first name ascending (null first), then id.  ``is_latest`` tells
    that ``jobs`` holds the latest jobs already."""
    return (jobs if is_latest else latest_job(jobs)).orderBy(
        F.col("lastName").desc_nulls_last(),
        F.col("firstName").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ).limit(top_k)


def best_paid_job(jobs: DataFrame) -> DataFrame:
    """Exactly one row per person: a job with the greatest salary, plus
    ``year``, the calendar year of its start.

    A person whose salaries are all null keeps one job (null salary).  Ties
    prefer the later start, then the open job.  No limit.
    """
    order = job_order(jobs, [F.col("salary").desc_nulls_last()], used=("salary",))
    return first_per_key(jobs, ["id"], order).withColumn("year", F.year("fromDate").cast("int"))


def best_paid_year_counts(jobs: DataFrame) -> DataFrame:
    """People per year of their best-paid job (null year included)."""
    return best_paid_job(jobs).groupBy("year").agg(F.count(F.lit(1)).alias("n_people"))


def _salary_rank(df: DataFrame) -> list:
    lead = [
        F.col("salary").desc_nulls_last(),
        F.col("lastName").desc_nulls_last(),
        F.col("fromDate").desc_nulls_last(),
    ]
    return job_order(df, lead, used=("salary", "lastName", "fromDate"))


def top_salaries(jobs: DataFrame, top_k: int = 10) -> DataFrame:
    """The first ``top_k`` job rows by salary, last name and start date, all
    descending with nulls last.  Ranks rows, so a person may repeat."""
    return jobs.orderBy(*_salary_rank(jobs)).limit(top_k)


def top_current_earner(jobs: DataFrame, top_k: int = 1, is_latest: bool = False) -> DataFrame:
    """Who earns most in their current job: one row even when several tie.
    ``is_latest`` tells that ``jobs`` holds each person's latest job already."""
    working = jobs.filter(F.col("toDate").isNull()) if is_latest else currently_working(jobs)
    return working.orderBy(*_salary_rank(working)).limit(top_k)


def working_by_current_title(jobs: DataFrame) -> DataFrame:
    """Currently working people per title of their current job."""
    return currently_working(jobs).groupBy("title").agg(F.count(F.lit(1)).alias("n_working"))


def career_summary(jobs: DataFrame) -> DataFrame:
    """One row per person: first and latest start, job rows, distinct
    titles and best salary."""
    return jobs.groupBy("id").agg(
        F.min("fromDate").alias("first_start"),
        F.max("fromDate").alias("latest_start"),
        F.count(F.lit(1)).alias("n_jobs"),
        F.countDistinct("title").alias("n_titles"),
        F.max("salary").alias("max_salary"),
    )


def location_moves(jobs: DataFrame) -> DataFrame:
    """People with at least one known location: distinct locations and
    whether they worked in more than one."""
    counted = (
        jobs.filter(F.col("location").isNotNull())
        .groupBy("id")
        .agg(F.countDistinct("location").alias("n_locations"))
    )
    return counted.withColumn("moved", F.col("n_locations") > 1)


def multiple_open_jobs(job_structs: DataFrame) -> DataFrame:
    """People with two or more open jobs (non-null element, no end date).

    Takes the output of :func:`careerlens.operators.flatten.explode_job_structs`
    so a null element is not mistaken for an open job.
    """
    open_jobs = job_structs.filter(F.col("job").isNotNull() & F.col("job.toDate").isNull())
    return (
        open_jobs.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_open"), F.max("job.fromDate").alias("latest_open_start"))
        .filter(F.col("n_open") >= 2)
    )


def headcount_by_year(jobs: DataFrame, first_year: int = 1980, last_year: int = 2026) -> DataFrame:
    """People and jobs covering January 1 of each year in the range.

    A job covers day D when ``fromDate <= D`` and it has not ended before D
    (null ``toDate`` means open), so it covers a run of years.  A person's
    runs are joined as bits of one number, a partial aggregate with one row
    per person; jobs are counted per run, of which there are few.  The range
    may span up to 63 years.  Years with no coverage appear with 0.
    """
    if last_year - first_year >= 63:
        raise ValueError("the range may span up to 63 years")
    d = F.col("fromDate")
    starts = F.year(d) + F.when((F.month(d) == 1) & (F.dayofmonth(d) == 1), 0).otherwise(1)
    lo = F.greatest(starts - first_year, F.lit(0))
    hi = F.least(F.coalesce(F.year("toDate"), F.lit(last_year)), F.lit(last_year)) - first_year
    runs = jobs.filter(d.isNotNull()).select("id", lo.alias("lo"), hi.alias("hi")).filter("lo <= hi")
    bits = F.expr("shiftleft(shiftleft(1L, hi - lo + 1) - 1L, lo)")
    years = F.sequence(F.lit(0), F.lit(last_year - first_year))
    people = (
        runs.groupBy("id").agg(F.bit_or(bits).alias("bits"))
        .select(F.explode(F.filter(years, lambda y: F.getbit("bits", y) == 1)).alias("y"))
        .groupBy("y").agg(F.count(F.lit(1)).alias("n_people"))
    )
    counts = (
        runs.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n"))
        .select("n", F.explode(F.sequence("lo", "hi")).alias("y"))
        .groupBy("y").agg(F.sum("n").alias("n_jobs"))
    )
    every = jobs.sparkSession.range(last_year - first_year + 1).select(F.col("id").cast("int").alias("y"))
    return every.join(people, "y", "left").join(counts, "y", "left").select(
        (F.col("y") + first_year).alias("year"),
        F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people"),
        F.coalesce("n_jobs", F.lit(0)).cast("long").alias("n_jobs"),
    )


def _job_steps(jobs: DataFrame, held: Column) -> DataFrame:
    """Per person and start date, ``held`` of that date's jobs and, as ``next_held``,
    of the jobs on the person's next later start date, which is ``next_date``.

    ``jobs`` must be partitioned by person; nothing is shuffled here.
    """
    person = _person(jobs)
    days = jobs.groupBy(*person, "fromDate").agg(F.collect_list(held).alias("held"))
    w = Window.partitionBy(*person).orderBy("fromDate")
    return days.select(
        *person, "fromDate", "held", F.lead("fromDate").over(w).alias("next_date"), F.lead("held").over(w).alias("next_held")
    ).filter(F.col("next_date").isNotNull())


def _person(jobs: DataFrame) -> list[str]:
    """The columns that name a person: ``id``, and ``record`` where the jobs have one
    (see :func:`careerlens.operators.careers.number_people`)."""
    return [c for c in PERSON if c in jobs.columns]


def next_job_pairs(jobs: DataFrame) -> DataFrame:
    """Each job paired with each of the person's next jobs.

    A job's next jobs are those starting on the person's next later distinct
    start date; jobs without a start date are left out.  Ties on a start
    date give one pair per combination.  Jobs are shuffled once, by person.
    """
    person = _person(jobs)
    salary = F.col("salary") if "salary" in jobs.columns else F.lit(None).cast("long").alias("salary")
    dated = jobs.filter(F.col("fromDate").isNotNull()).select(*person, "fromDate", "title", salary).repartition(*person)
    steps = _job_steps(dated, F.struct("title", "salary"))
    return steps.select("id", "fromDate", "next_date", "next_held", F.explode("held").alias("a")).select(
        "id", "fromDate", "next_date", "a", F.explode("next_held").alias("b")
    ).select(
        "id", F.col("a.title").alias("from_title"), F.col("b.title").alias("to_title"),
        F.col("fromDate").alias("from_date"), F.col("next_date").alias("to_date"),
        F.col("a.salary").alias("from_salary"), F.col("b.salary").alias("to_salary"))


def salary_change_between_jobs(jobs: DataFrame) -> DataFrame:
    """Salary change from each job to each of the person's next jobs."""
    pairs = next_job_pairs(jobs)
    return pairs.withColumn("change", F.col("to_salary") - F.col("from_salary"))


def weighted_moves(jobs: DataFrame, key: str = "title") -> DataFrame:
    """(id, from_<key>, to_<key>, n): moves per person, weighted; one row per
    person and move, with ``record`` too if the jobs have it.

    ``key`` is the job field that moves (``title`` by default, or
    ``location``).

    A move pairs a job with a job on the person's next later distinct
    start date, both titles non-null.  ``n`` is the number of such job
    pairs, computed as the product of per-(person, date, title) counts, so
    jobs tied on a start date are never expanded into individual pairs.
    Jobs are shuffled once, by person.
    """
    person = _person(jobs)
    src_col, dst_col = f"from_{key}", f"to_{key}"
    dated = jobs.filter(F.col("fromDate").isNotNull()).select(*person, "fromDate", key).repartition(*person)
    # A date whose jobs all lack the key still comes between two others.
    counted = dated.groupBy(*person, "fromDate", key).agg(F.count(F.lit(1)).alias("n"))
    steps = _job_steps(counted, F.struct(F.col(key).alias("value"), "n"))
    moves = steps.select(*person, "next_held", F.explode("held").alias("a")).filter("a.value is not null").select(
        *person, "a", F.explode("next_held").alias("b")).filter("b.value is not null")
    return moves.groupBy(*person, F.col("a.value").alias(src_col), F.col("b.value").alias(dst_col)).agg(
        F.sum(F.col("a.n") * F.col("b.n")).cast("long").alias("n"))


def title_transitions(jobs: DataFrame) -> DataFrame:
    """Moves between titles: (from_title, to_title) with the number of
    moves and of distinct people."""
    return weighted_moves(jobs).groupBy("from_title", "to_title").agg(
        F.sum("n").cast("long").alias("n_moves"), F.count(F.lit(1)).alias("n_people"))


__all__ = [
    "best_paid_job",
    "best_paid_year_counts",
    "career_summary",
    "currently_working",
    "currently_working_count",
    "headcount_by_year",
    "latest_job",
    "latest_job_listing",
    "location_moves",
    "multiple_open_jobs",
    "next_job_pairs",
    "people_working",
    "salary_change_between_jobs",
    "title_transitions",
    "weighted_moves",
    "top_current_earner",
    "top_salaries",
    "working_by_current_title",
]


def tenure_by_title(jobs: DataFrame) -> DataFrame:
    """Per non-null title, over ended jobs with both dates and an end not
    before the start: the number of such jobs and the mean, shortest and
    longest duration in days.  Open jobs are left out (their length is not
    known yet)."""
    ended = jobs.filter(
        F.col("title").isNotNull() & F.col("fromDate").isNotNull() & F.col("toDate").isNotNull()
        & (F.col("toDate") >= F.col("fromDate"))
    ).withColumn("days", F.datediff("toDate", "fromDate"))
    return ended.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_ended"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("long").alias("min_days"),
        F.max("days").cast("long").alias("max_days"),
    )


def of_known_people(jobs: DataFrame) -> DataFrame:
    """The jobs whose id names one person: neither null nor the placeholder
    that many people without an id share."""
    return jobs.filter(F.col("id") != PLACEHOLDER_ID)


def salary_growth_by_person(jobs: DataFrame) -> DataFrame:
    """Pay progression per person over their dated, salaried jobs: the
    salary of the earliest start (the lowest if several jobs start that
    day) and of the latest start (the highest if several), and the growth
    ``latest / first - 1`` (null unless the first salary is positive)."""
    known = of_known_people(jobs).filter(F.col("salary").isNotNull() & F.col("fromDate").isNotNull())
    per_person = known.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min(F.struct("fromDate", "salary")).alias("first"),
        F.max(F.struct("fromDate", "salary")).alias("latest"),
    )
    first, latest = F.col("first.salary"), F.col("latest.salary")
    return per_person.select(
        "id",
        "n_jobs",
        F.col("first.fromDate").alias("first_start"),
        first.alias("first_salary"),
        F.col("latest.fromDate").alias("latest_start"),
        latest.alias("latest_salary"),
        F.when(first > 0, latest.cast("double") / first.cast("double") - 1.0).alias("growth"),
    )


def job_gaps(jobs: DataFrame) -> DataFrame:
    """Time between jobs per person.

    For every ended job with a start date, the gap is the number of days
    from its end to the person's next later distinct start date (negative
    when the next job started before this one ended).  One row per person
    with at least one such gap: the number of gaps, their mean and
    longest, and how many are overlaps.  Each job is matched to the next
    start date through a join on (id, date) -- no pairs of jobs are formed.
    """
    dated = of_known_people(jobs).filter(F.col("fromDate").isNotNull())
    dates = dated.select("id", "fromDate").distinct()
    w = Window.partitionBy("id").orderBy("fromDate")
    steps = dates.select("id", "fromDate", F.lead("fromDate").over(w).alias("next_date")).filter(
        F.col("next_date").isNotNull())
    ended = dated.filter(F.col("toDate").isNotNull()).select("id", "fromDate", "toDate")
    gaps = ended.join(
        steps, ended["id"].eqNullSafe(steps["id"]) & (ended["fromDate"] == steps["fromDate"])
    ).select(ended["id"], F.datediff("next_date", "toDate").alias("gap"))
    return gaps.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("long").alias("max_gap_days"),
        F.count_if(F.col("gap") < 0).alias("n_overlaps"),
    )


def location_flows(jobs: DataFrame) -> DataFrame:
    """Moves between locations from one job to the person's next:
    (from_location, to_location) with the number of moves and of distinct
    people; staying put counts too.  Jobs without a person's own id are left out."""
    return weighted_moves(of_known_people(jobs), "location").groupBy("from_location", "to_location").agg(
        F.sum("n").cast("long").alias("n_moves"), F.count(F.lit(1)).alias("n_people"))
