"""Estimates, graph analytics and learned models over the profile store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from careerlens.operators import clustering, graph, models, resolution, similarity, sketches
from careerlens.operators import history as hi
from careerlens.operators.careers import number_people
from careerlens.operators.flatten import flatten_jobs, keep_greatest
from careerlens.session import fresh_path
from careerlens.sources.tables import load_profiles

log = logging.getLogger(__name__)


def _jobs(spark: SparkSession, tables_dir: str, fields=None, person: bool = True) -> DataFrame:
    return flatten_jobs(load_profiles(spark, tables_dir), fields, person=person)


# --- estimates ------------------------------------------------------------------------

def approx_distinct_titles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per location (HyperLogLog++)."""
    return sketches.approx_distinct_titles_by_location(_jobs(spark, tables_dir, ["title", "location"], False))


def approx_salary_quantiles_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quartiles, median and 90th percentile of salary per title."""
    return sketches.approx_salary_quantiles_by_title(_jobs(spark, tables_dir, ["title", "salary"], False))


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles holding at least 1% of all titled jobs, with their counts."""
    return sketches.approx_top_titles(_jobs(spark, tables_dir, ["title"], False), 0.01)


def approx_distinct_people_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct people starting a job in each year (HyperLogLog++)."""
    return sketches.approx_distinct_people_by_start_year(_jobs(spark, tables_dir, ["fromDate"]))


# --- graphs -------------------------------------------------------------------------------

def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = number_people(load_profiles(spark, tables_dir))
    return hi.title_transitions(flatten_jobs(people, ["title", "fromDate"]))


def title_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of titles over the title transition graph."""
    return graph.title_transition_rank(_moves(spark, tables_dir))


def title_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected families of titles that people move between."""
    return graph.title_components(_moves(spark, tables_dir))


def similar_career_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people whose title sets have Jaccard similarity >= 0.8."""
    return similarity.similar_career_pairs(_jobs(spark, tables_dir, ["title"]), 0.8, 3)


def title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles clustered into job families by pay and movement."""
    jobs = _jobs(spark, tables_dir, ["title", "salary", "fromDate"])
    return clustering.title_clusters(jobs, hi.title_transitions(hi.of_known_people(jobs)))


def person_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records resolved to people across ids."""
    return resolution.resolve_people(load_profiles(spark, tables_dir))


# --- models ---------------------------------------------------------------------------------

def salary_model(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """Fit the salary model, save it, and return (result, features)."""
    features = models.salary_features(load_profiles(spark, tables_dir))
    result = models.fit_salary_model(features)
    path = model_path or fresh_path(spark, "salary-model")
    result.model.save(path)
    log.info("salary model saved to %s", path)
    return result, features


def salary_prediction(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted salaries for the jobs whose salary is missing.

    Fits and saves the model; the hold-out comparison with the per-title
    median is printed and available from :func:`salary_model_report`.
    """
    result, features = salary_model(spark, tables_dir, model_path)
    row = result.metrics.first()
    print(f"salary model hold-out: model error {row['model_error']}, "
          f"title-median error {row['baseline_error']} over {row['n_holdout']} rows")
    return models.predict_missing_salaries(result.model, features)


def salary_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: hold-out size, the model's and the title-median baseline's
    median absolute relative error."""
    result, _ = salary_model(spark, tables_dir)
    return result.metrics


def next_title_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, the predicted title of their next job, given the
    title of their latest one."""
    table, metrics = models.fit_next_title(_jobs(spark, tables_dir, ["title", "fromDate"]))
    row = metrics.first()
    log.info("next-title hold-out accuracy %.4f (baseline %.4f)", row["model_accuracy"], row["baseline_accuracy"])
    latest = hi.latest_job(flatten_jobs(keep_greatest(load_profiles(spark, tables_dir), "fromDate")))
    return models.predict_next_titles(table, latest)


def next_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: hold-out accuracy of the next-title model and its baseline."""
    _, metrics = models.fit_next_title(_jobs(spark, tables_dir, ["title", "fromDate"]))
    return metrics
