"""Questions about jobs and pay, answered over the stored profile store.

Every function reads ``profiles`` from ``tables_dir``, flattens only the job
fields it needs (nested column pruning keeps the scan narrow) and applies
one operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careerlens.operators import flatten as fl
from careerlens.operators import history as hi
from careerlens.operators import popularity as pop
from careerlens.operators import salary as sal
from careerlens.operators.careers import number_people
from careerlens.plans.sql_common import JOBS_CTE, NEXT_PAIRS_CTE
from careerlens.sources.tables import load_profiles


def jobs(spark: SparkSession, tables_dir: str, fields: Sequence[str] | None = None,
         person: bool = True) -> DataFrame:
    """Flat job rows of the profile store, reading only ``fields``."""
    return fl.flatten_jobs(load_profiles(spark, tables_dir), fields, person=person)


# --- reshaping -------------------------------------------------------------

def flatten_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per job in every profile's history."""
    return jobs(spark, tables_dir)


FLATTEN_JOBS_SQL = JOBS_CTE + "SELECT * FROM jobs"


def with_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat jobs plus ``year``, the calendar year of the start date."""
    return fl.with_start_year(jobs(spark, tables_dir))


WITH_START_YEAR_SQL = JOBS_CTE + "SELECT *, CAST(year(fromDate) AS INTEGER) AS year FROM jobs"


def jobs_started_in(spark: SparkSession, tables_dir: str, years=(2019,)) -> DataFrame:
    """Flat jobs that started in the given calendar years (default 2019)."""
    return pop.jobs_started_in(jobs(spark, tables_dir), list(years) if years is not None else None)


JOBS_STARTED_IN_SQL = JOBS_CTE + """SELECT * FROM jobs
WHERE fromDate >= DATE '2019-01-01' AND fromDate < DATE '2020-01-01'"""


# --- pay ------------------------------------------------------------------------

def overall_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary over all job rows."""
    return sal.overall_avg_salary(jobs(spark, tables_dir, ["salary"], person=False))


OVERALL_AVG_SALARY_SQL = JOBS_CTE + "SELECT avg(salary)::DOUBLE AS avg_salary FROM jobs"


def avg_salary_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per person and name, first ten by last name descending."""
    return sal.avg_salary_by_person(jobs(spark, tables_dir, ["salary"]), top_k=10)


def avg_salary_by_person_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job count and mean salary for every person and name spelling."""
    return sal.avg_salary_by_person_all(jobs(spark, tables_dir, ["salary"]))


AVG_SALARY_BY_PERSON_ALL_SQL = JOBS_CTE + """SELECT id, firstName, lastName,
       count(*) AS n_jobs, avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY id, firstName, lastName"""


def top_paying_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five titles with the highest mean salary."""
    return sal.top_paying_titles(jobs(spark, tables_dir, ["title", "salary"], person=False), 5)


TOP_PAYING_TITLES_SQL = JOBS_CTE + """SELECT title, avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY title
ORDER BY avg_salary DESC NULLS LAST, title ASC NULLS FIRST LIMIT 5"""


def bottom_paying_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five titles with the lowest mean salary (unknown pay first)."""
    return sal.bottom_paying_titles(jobs(spark, tables_dir, ["title", "salary"], person=False), 5)


BOTTOM_PAYING_TITLES_SQL = JOBS_CTE + """SELECT title, avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY title
ORDER BY avg_salary ASC NULLS FIRST, title ASC NULLS FIRST LIMIT 5"""


def title_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics for every title."""
    return sal.title_salary_summary(jobs(spark, tables_dir, ["title", "salary"]))


TITLE_SALARY_SUMMARY_SQL = JOBS_CTE + """SELECT title, count(*) AS n_jobs, count(salary) AS n_salaries,
       min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary)::DOUBLE AS avg_salary, count(DISTINCT id) AS n_people
FROM jobs GROUP BY title"""


def avg_salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job count and mean salary per location."""
    return sal.avg_salary_by(jobs(spark, tables_dir, ["location", "salary"], person=False), ["location"])


AVG_SALARY_BY_LOCATION_SQL = JOBS_CTE + """SELECT location, count(*) AS n_jobs, avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY location"""


def avg_salary_by_title_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job count and mean salary per (title, location)."""
    return sal.avg_salary_by(
        jobs(spark, tables_dir, ["title", "location", "salary"], person=False), ["title", "location"])


AVG_SALARY_BY_TITLE_LOCATION_SQL = JOBS_CTE + """SELECT title, location, count(*) AS n_jobs,
       avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY title, location"""


def avg_salary_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job count and mean salary per start year."""
    return sal.avg_salary_by_start_year(jobs(spark, tables_dir, ["salary", "fromDate"], person=False))


AVG_SALARY_BY_START_YEAR_SQL = JOBS_CTE + """SELECT CAST(year(fromDate) AS INTEGER) AS year, count(*) AS n_jobs,
       avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY 1"""


def salary_rollup_location_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and means per (location, title), per location and overall."""
    return sal.salary_rollup_location_title(
        jobs(spark, tables_dir, ["location", "title", "salary"], person=False))


SALARY_ROLLUP_LOCATION_TITLE_SQL = JOBS_CTE + """SELECT CASE grouping(location, title)
           WHEN 0 THEN 'location_title' WHEN 1 THEN 'location' ELSE 'all' END AS level,
       location, title, count(*) AS n_jobs, avg(salary)::DOUBLE AS avg_salary
FROM jobs GROUP BY ROLLUP (location, title)"""


def salary_pivot_title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per title, one column per start year 2015-2021."""
    return sal.salary_pivot_title_year(
        jobs(spark, tables_dir, ["title", "salary", "fromDate"], person=False), 2015, 2021)


SALARY_PIVOT_TITLE_YEAR_SQL = JOBS_CTE + """SELECT title,
       avg(salary) FILTER (WHERE year(fromDate) = 2015)::DOUBLE AS y2015,
       avg(salary) FILTER (WHERE year(fromDate) = 2016)::DOUBLE AS y2016,
       avg(salary) FILTER (WHERE year(fromDate) = 2017)::DOUBLE AS y2017,
       avg(salary) FILTER (WHERE year(fromDate) = 2018)::DOUBLE AS y2018,
       avg(salary) FILTER (WHERE year(fromDate) = 2019)::DOUBLE AS y2019,
       avg(salary) FILTER (WHERE year(fromDate) = 2020)::DOUBLE AS y2020,
       avg(salary) FILTER (WHERE year(fromDate) = 2021)::DOUBLE AS y2021
FROM jobs
WHERE fromDate >= DATE '2015-01-01' AND fromDate <= DATE '2021-12-31'
GROUP BY title"""


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job rows per salary band of 10,000."""
    return sal.salary_histogram(jobs(spark, tables_dir, ["salary"], person=False), 10_000)


SALARY_HISTOGRAM_SQL = JOBS_CTE + """SELECT CAST(floor(salary / 10000) AS BIGINT) * 10000 AS band_start,
       count(*) AS n_jobs
FROM jobs WHERE salary IS NOT NULL GROUP BY 1"""


def median_salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median salary of every title."""
    return sal.median_salary_by(jobs(spark, tables_dir, ["title", "salary"], person=False), "title")


MEDIAN_SALARY_BY_TITLE_SQL = JOBS_CTE + """SELECT title, count(salary) AS n_salaries,
       quantile_cont(salary, 0.5)::DOUBLE AS median
FROM jobs WHERE salary IS NOT NULL GROUP BY title"""


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs paid more than ten times their title's median."""
    return sal.salary_outliers(jobs(spark, tables_dir, ["title", "salary", "fromDate"]), 10.0)


SALARY_OUTLIERS_SQL = JOBS_CTE + """, med AS (
    SELECT title, quantile_cont(salary, 0.5)::DOUBLE AS title_median
    FROM jobs WHERE title IS NOT NULL AND salary IS NOT NULL GROUP BY title
)
SELECT j.id, j.title, j.salary, j.fromDate, m.title_median
FROM jobs j JOIN med m ON j.title = m.title
WHERE j.salary > 10 * m.title_median"""


def salary_rank_in_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled, salaried job with its salary rank in the title."""
    return sal.salary_rank_in_title(jobs(spark, tables_dir, ["title", "salary", "fromDate"]))


SALARY_RANK_IN_TITLE_SQL = JOBS_CTE + """SELECT id, title, salary, fromDate,
       CAST(rank() OVER (PARTITION BY title ORDER BY salary DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY title ORDER BY salary DESC) AS INTEGER) AS dense_rank,
       count(*) OVER (PARTITION BY title) AS n_in_title
FROM jobs WHERE title IS NOT NULL AND salary IS NOT NULL"""


def top_salaries_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest salaries per location, keeping ties."""
    return sal.top_salaries_per_location(
        jobs(spark, tables_dir, ["title", "location", "salary", "fromDate"]), 3)


TOP_SALARIES_PER_LOCATION_SQL = JOBS_CTE + """SELECT location, rank, id, title, salary, fromDate FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY salary DESC) AS INTEGER) AS rank
    FROM jobs WHERE salary IS NOT NULL AND location IS NOT NULL
) WHERE rank <= 3"""


# --- popularity -------------------------------------------------------------------

def popular_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most popular title among jobs started in 2019."""
    return pop.popular_titles(jobs(spark, tables_dir, ["title", "fromDate"], person=False), 2019, 1)


def popular_titles_in_years(spark: SparkSession, tables_dir: str, years=(2018, 2019, 2020)) -> DataFrame:
    """The five most popular titles among jobs started in 2018-2020, pooled."""
    return pop.popular_titles(jobs(spark, tables_dir, ["title", "fromDate"], person=False), list(years), 5)


def popular_title_each_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every start year, all titles tied for the most jobs."""
    return pop.popular_title_each_year(jobs(spark, tables_dir, ["title", "fromDate"], person=False))


POPULAR_TITLE_EACH_YEAR_SQL = JOBS_CTE + """, c AS (
    SELECT CAST(year(fromDate) AS INTEGER) AS year, title, count(*) AS popularity
    FROM jobs WHERE fromDate IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
)
SELECT year, title, popularity FROM c
WHERE popularity = (SELECT max(popularity) FROM c c2 WHERE c2.year = c.year)"""


def top_titles_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most common titles per location, keeping ties."""
    return pop.top_titles_per_location(jobs(spark, tables_dir, ["title", "location"], person=False), 3)


TOP_TITLES_PER_LOCATION_SQL = JOBS_CTE + """SELECT location, title, n_jobs, rank FROM (
    SELECT location, title, count(*) AS n_jobs,
           CAST(rank() OVER (PARTITION BY location ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM jobs WHERE location IS NOT NULL AND title IS NOT NULL GROUP BY location, title
) WHERE rank <= 3"""


def jobs_started_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and distinct people starting per calendar month."""
    return pop.jobs_started_by_month(jobs(spark, tables_dir, ["fromDate"]))


JOBS_STARTED_BY_MONTH_SQL = JOBS_CTE + """SELECT CAST(date_trunc('month', fromDate) AS DATE) AS month,
       count(*) AS n_jobs, count(DISTINCT id) AS n_people
FROM jobs WHERE fromDate IS NOT NULL GROUP BY 1"""


# --- per person ------------------------------------------------------------------

def latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's most recently started job."""
    return hi.latest_job(jobs(spark, tables_dir))


def currently_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose latest-started job is open, with that job."""
    return hi.currently_working(jobs(spark, tables_dir))


def currently_working_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people are currently working."""
    return hi.currently_working_count(jobs(spark, tables_dir))


def latest_job_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest jobs of the first ten people by last name descending."""
    return hi.latest_job_listing(jobs(spark, tables_dir), 10)


def best_paid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's highest-paid job with its start year."""
    return hi.best_paid_job(jobs(spark, tables_dir))


def best_paid_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per year of their best-paid job."""
    return hi.best_paid_year_counts(jobs(spark, tables_dir))


def top_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-paid job rows."""
    return hi.top_salaries(jobs(spark, tables_dir), 10)


def top_current_earner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who earns the most in their current job."""
    return hi.top_current_earner(jobs(spark, tables_dir), 1)


def working_by_current_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currently working people per title of their current job."""
    return hi.working_by_current_title(jobs(spark, tables_dir))


def career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per person."""
    return hi.career_summary(jobs(spark, tables_dir, ["title", "salary", "fromDate"]))


CAREER_SUMMARY_SQL = JOBS_CTE + """SELECT id, min(fromDate) AS first_start, max(fromDate) AS latest_start,
       count(*) AS n_jobs, count(DISTINCT title) AS n_titles, max(salary) AS max_salary
FROM jobs GROUP BY id"""


def location_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with known locations: how many, and whether they moved."""
    return hi.location_moves(jobs(spark, tables_dir, ["location"]))


LOCATION_MOVES_SQL = JOBS_CTE + """SELECT id, count(DISTINCT location) AS n_locations,
       count(DISTINCT location) > 1 AS moved
FROM jobs WHERE location IS NOT NULL GROUP BY id"""


def headcount_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and jobs covering January 1 of each year 1980-2026."""
    return hi.headcount_by_year(jobs(spark, tables_dir, ["fromDate", "toDate"]), 1980, 2026)


HEADCOUNT_BY_YEAR_SQL = JOBS_CTE + """, years AS (
    SELECT CAST(y AS INTEGER) AS year, make_date(CAST(y AS INTEGER), 1, 1) AS d FROM range(1980, 2027) t(y)
), cov AS (
    SELECT y.year, j.id FROM years y JOIN jobs j
      ON j.fromDate <= y.d AND (j.toDate IS NULL OR j.toDate >= y.d)
)
SELECT y.year,
       CAST(coalesce((SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END)
                      FROM cov c WHERE c.year = y.year), 0) AS BIGINT) AS n_people,
       (SELECT count(*) FROM cov c WHERE c.year = y.year) AS n_jobs
FROM years y"""


def salary_change_between_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary change from each job to the person's next job(s)."""
    people = number_people(load_profiles(spark, tables_dir))
    return hi.salary_change_between_jobs(fl.flatten_jobs(people, ["title", "salary", "fromDate"]))


SALARY_CHANGE_BETWEEN_JOBS_SQL = NEXT_PAIRS_CTE + """SELECT id, from_title, to_title, from_date, to_date,
       from_salary, to_salary, to_salary - from_salary AS change
FROM pairs"""


def title_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often people move from one title to another."""
    people = number_people(load_profiles(spark, tables_dir))
    return hi.title_transitions(fl.flatten_jobs(people, ["title", "fromDate"]))


TITLE_TRANSITIONS_SQL = NEXT_PAIRS_CTE + """SELECT from_title, to_title, count(*) AS n_moves,
       count(DISTINCT row(id, record)) AS n_people
FROM pairs WHERE from_title IS NOT NULL AND to_title IS NOT NULL
GROUP BY from_title, to_title"""


def multiple_open_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with more than one job without an end date."""
    return hi.multiple_open_jobs(fl.explode_job_structs(load_profiles(spark, tables_dir)))


MULTIPLE_OPEN_JOBS_SQL = """SELECT p.id, count(*) AS n_open, max(u.j.fromDate) AS latest_open_start
FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
WHERE u.j IS NOT NULL AND u.j.toDate IS NULL
GROUP BY p.id HAVING count(*) >= 2"""



def tenure_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ended jobs of each title lasted, in days."""
    return hi.tenure_by_title(jobs(spark, tables_dir, ["title", "fromDate", "toDate"], person=False))


TENURE_BY_TITLE_SQL = JOBS_CTE + """SELECT title, count(*) AS n_ended,
       avg(toDate - fromDate)::DOUBLE AS avg_days,
       CAST(min(toDate - fromDate) AS BIGINT) AS min_days,
       CAST(max(toDate - fromDate) AS BIGINT) AS max_days
FROM jobs
WHERE title IS NOT NULL AND fromDate IS NOT NULL AND toDate IS NOT NULL AND toDate >= fromDate
GROUP BY title"""


def salary_growth_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest known salary per person and the growth between."""
    return hi.salary_growth_by_person(jobs(spark, tables_dir, ["salary", "fromDate"]))


SALARY_GROWTH_BY_PERSON_SQL = JOBS_CTE + """, k AS (
    SELECT id, salary, fromDate FROM jobs WHERE salary IS NOT NULL AND fromDate IS NOT NULL
      AND id <> '00000000-0000-0000-0000-000000000000'
), e AS (
    SELECT id, count(*) AS n_jobs, min(fromDate) AS d0, max(fromDate) AS d1 FROM k GROUP BY id
), s AS (
    SELECT e.id, e.n_jobs, e.d0, e.d1,
           (SELECT min(salary) FROM k WHERE k.id IS NOT DISTINCT FROM e.id AND k.fromDate = e.d0) AS s0,
           (SELECT max(salary) FROM k WHERE k.id IS NOT DISTINCT FROM e.id AND k.fromDate = e.d1) AS s1
    FROM e
)
SELECT id, n_jobs, d0 AS first_start, s0 AS first_salary, d1 AS latest_start, s1 AS latest_salary,
       CASE WHEN s0 > 0 THEN s1::DOUBLE / s0::DOUBLE - 1.0 END AS growth
FROM s"""


def title_salary_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each title's mean salary changed from year to year."""
    return sal.title_salary_trend(jobs(spark, tables_dir, ["title", "salary", "fromDate"], person=False))


TITLE_SALARY_TREND_SQL = JOBS_CTE + """, yearly AS (
    SELECT title, CAST(year(fromDate) AS INTEGER) AS year, avg(salary)::DOUBLE AS avg_salary
    FROM jobs WHERE fromDate IS NOT NULL GROUP BY ALL
)
SELECT y.title, y.year, y.avg_salary, y.avg_salary - b.avg_salary AS change
FROM yearly y LEFT JOIN yearly b ON b.title IS NOT DISTINCT FROM y.title AND b.year = y.year - 1"""


def title_share_by_location_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each title among jobs started per location and year."""
    return pop.title_share_by_location_year(
        jobs(spark, tables_dir, ["title", "location", "fromDate"], person=False))


TITLE_SHARE_BY_LOCATION_YEAR_SQL = JOBS_CTE + """SELECT location, CAST(year(fromDate) AS INTEGER) AS year, title,
       count(*) AS n_jobs,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY location, year(fromDate)) AS share
FROM jobs
WHERE location IS NOT NULL AND title IS NOT NULL AND fromDate IS NOT NULL
GROUP BY location, year(fromDate), title"""


def job_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the end of each job and the person's next start."""
    return hi.job_gaps(jobs(spark, tables_dir, ["fromDate", "toDate"]))


JOB_GAPS_SQL = JOBS_CTE + """, dated AS (
    SELECT id, fromDate, toDate FROM jobs WHERE fromDate IS NOT NULL
      AND id <> '00000000-0000-0000-0000-000000000000'
), steps AS (
    SELECT id, fromDate, lead(fromDate) OVER (PARTITION BY id ORDER BY fromDate) AS next_date
    FROM (SELECT DISTINCT id, fromDate FROM dated)
), gaps AS (
    SELECT d.id, s.next_date - d.toDate AS gap
    FROM dated d JOIN steps s ON d.id IS NOT DISTINCT FROM s.id AND d.fromDate = s.fromDate
    WHERE d.toDate IS NOT NULL AND s.next_date IS NOT NULL
)
SELECT id, count(*) AS n_gaps, avg(gap)::DOUBLE AS avg_gap_days, CAST(max(gap) AS BIGINT) AS max_gap_days,
       count(*) FILTER (WHERE gap < 0) AS n_overlaps
FROM gaps GROUP BY id"""


def location_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often people move from one location to another between jobs."""
    return hi.location_flows(jobs(spark, tables_dir, ["location", "fromDate"]))


LOCATION_FLOWS_SQL = JOBS_CTE + """, dated AS (
    SELECT * FROM jobs WHERE fromDate IS NOT NULL
      AND id <> '00000000-0000-0000-0000-000000000000'
), steps AS (
    SELECT id, fromDate, lead(fromDate) OVER (PARTITION BY id ORDER BY fromDate) AS next_date
    FROM (SELECT DISTINCT id, fromDate FROM dated)
), pairs AS (
    SELECT a.id, a.location AS from_location, b.location AS to_location
    FROM dated a
    JOIN steps s ON a.id IS NOT DISTINCT FROM s.id AND a.fromDate = s.fromDate
    JOIN dated b ON b.id IS NOT DISTINCT FROM a.id AND b.fromDate = s.next_date
)
SELECT from_location, to_location, count(*) AS n_moves,
       count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS n_people
FROM pairs WHERE from_location IS NOT NULL AND to_location IS NOT NULL
GROUP BY from_location, to_location"""
