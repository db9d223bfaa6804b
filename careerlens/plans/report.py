"""The whole batch job and its one-row headline answers.

``run_profile_report`` reads a folder of JSON Lines profiles with the fixed
schema, reports the nested and flat schemas, prints previews of the
standard answers and writes every person's best-paid job as Snappy Parquet
partitioned by start year.  The flattened jobs are parsed once and
persisted, so the JSON is read through one cached frame of jobs however many questions are
asked.  They are deliberately not repartitioned by id: a single hot id
(such as the shared placeholder) would then land in one task.  The per-id
windows instead reduce each id to one row per map task before shuffling.
"""

from __future__ import annotations

import argparse

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.functions.dates import started_in_years
from careerlens.operators import history as hi
from careerlens.operators import popularity as pop
from careerlens.operators import quality as qa
from careerlens.operators import salary as sal
from careerlens.operators.flatten import flatten_jobs
from careerlens.schema import PROFILE_SCHEMA
from careerlens.session import build_session, path_exists
from careerlens.sources.json_lines import read_profiles_json
from careerlens.sources.tables import load_job_rows, load_profiles
from careerlens.sources.year_parquet import read_by_year, write_by_year

HEADLINE_COLUMNS = ("n_profiles", "avg_salary", "n_working", "top_title", "bottom_title", "popular_title_2019")


def title_answers(jobs: DataFrame) -> DataFrame:
    """One row from one aggregate per title: the mean salary and the best-paid,
    worst-paid and in 2019 most popular title, with the ties and nulls of the
    operators that answer each question alone."""
    titles = jobs.groupBy("title").agg(
        F.sum(F.col("salary").cast("double")).alias("total"), F.count("salary").alias("paid"),
        F.avg("salary").alias("mean"),
        F.count_if(started_in_years(2019)).alias("started"),
        F.count_if(started_in_years(2019) & F.col("title").isNotNull()).alias("popularity"),
    )
    popular = F.when(F.col("started") > 0, F.struct(-F.col("popularity"), "title"))
    return titles.agg(
        (F.sum("total") / F.nullif(F.sum("paid"), F.lit(0))).alias("avg_salary"),
        F.min_by("title", F.struct(F.col("mean").isNull(), -F.col("mean"), "title")).alias("top_title"),
        F.min_by("title", F.struct("mean", "title")).alias("bottom_title"),
        F.min_by("title", popular).alias("popular_title_2019"),
    )


def headline(jobs: DataFrame, n_profiles: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
    """One row of headline answers over flat jobs: one aggregate by title, one
    by person and, if given, the number of records.  With each person's
    ``latest`` job at hand, who works is read from it."""
    working = hi.people_working(jobs) if latest is None else latest.select("id", F.col("toDate").isNull().alias("working"))
    people = working.agg(F.count("id").alias("n_people"), F.count_if("working").alias("n_working"))
    rows = [title_answers(jobs), people, *([n_profiles] if n_profiles is not None else [])]
    one_row = jobs.sparkSession.range(1).select(
        *[row.select(F.struct("*")).scalar().alias(f"part{i}") for i, row in enumerate(rows)])
    return one_row.select(*[f"part{i}.*" for i in range(len(rows))])


def profile_headline(profiles: DataFrame) -> DataFrame:
    """Headline answers for a set of profile records."""
    jobs = flatten_jobs(profiles)
    return headline(jobs, qa.profile_count(profiles)).select(*HEADLINE_COLUMNS)


def job_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline answers computed directly on the flat job export."""
    jobs = load_job_rows(spark, tables_dir)
    return headline(jobs).select(
        "n_people", "avg_salary", "top_title", "bottom_title", "n_working", "popular_title_2019")


def store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline answers over the stored profile table."""
    return profile_headline(load_profiles(spark, tables_dir))


@dataclass
class ReportResult:
    """What a report run produced: the headline row and the named answers."""

    headline: DataFrame
    answers: dict[str, DataFrame] = field(default_factory=dict)
    output_path: str = ""


def run_profile_report(spark: SparkSession, input_path: str, output_path: str,
                       show: bool = True,
                       storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                       input_format: str = "json") -> ReportResult:
    """Run the whole batch job.

    Reads ``input_path`` (a JSON Lines file or folder, or with
    ``input_format="parquet"`` a stored profile table) with the fixed
    schema, answers the standard questions, writes the best-paid jobs to
    ``output_path`` (one folder per start year; fails if it exists) and
    returns the headline row and the answers.  With ``show`` the schemas
    and ten-row previews are printed as the job runs.
    """
    if path_exists(spark, output_path):
        # Fail before any work, not after computing every answer.
        raise FileExistsError(f"output path already exists: {output_path}")
    if input_format == "json":
        profiles = read_profiles_json(spark, input_path)
    elif input_format == "parquet":
        profiles = spark.read.schema(PROFILE_SCHEMA).parquet(input_path)
    else:
        raise ValueError(f"unknown input format: {input_format}")
    jobs = flatten_jobs(profiles).persist(storage_level)
    # Each person's latest and best-paid job are worked out once: the former is
    # kept for its four questions, the latter is previewed from what was written.
    latest = hi.latest_job(jobs).persist(storage_level)
    try:
        if show:
            print("profile schema:")
            profiles.printSchema()
            print("jobs schema:")
            jobs.printSchema()
        write_by_year(hi.best_paid_job(jobs), output_path)
        answers = {
            "avg_salary_by_person": sal.avg_salary_by_person(jobs, 10),
            "top_paying_titles": sal.top_paying_titles(jobs, 5),
            "bottom_paying_titles": sal.bottom_paying_titles(jobs, 5),
            "top_current_earner": hi.top_current_earner(latest, 1, is_latest=True),
            "popular_titles": pop.popular_titles(jobs, 2019, 1),
            "latest_job_listing": hi.latest_job_listing(latest, 10, is_latest=True),
            "best_paid_job": read_by_year(spark, output_path),
        }
        head = headline(jobs, qa.profile_count(profiles), latest).select(*HEADLINE_COLUMNS)
        row = head.first()  # while the jobs are still cached
        if show:
            for name, answer in answers.items():
                print(f"{name}:")
                answer.show(10, truncate=False)
            print("headline:", row.asDict())
    finally:
        latest.unpersist()
        jobs.unpersist()
    return ReportResult(headline=spark.createDataFrame([row], head.schema), answers=answers, output_path=output_path)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m careerlens.plans.report INPUT OUTPUT``."""
    parser = argparse.ArgumentParser(description="Profile analytics batch job")
    parser.add_argument("input_path", help="JSON Lines file or folder of profiles")
    parser.add_argument("output_path", help="new folder for the best-paid jobs by year")
    parser.add_argument("--format", default="json", choices=["json", "parquet"],
                        help="input format (default: JSON Lines)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_profile_report(spark, args.input_path, args.output_path, input_format=args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
