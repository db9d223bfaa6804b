"""Answers do not depend on row order or partitioning: every order used to
pick one row among ties is total."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careerlens.operators import history as hi
from careerlens.operators import popularity as pop
from careerlens.operators import salary as sal
from careerlens.operators.flatten import flatten_jobs
from careerlens.sources.tables import load_profiles
from tests.compare import multiset

OPERATORS = {
    "latest_job": hi.latest_job,
    "best_paid_job": hi.best_paid_job,
    "currently_working": hi.currently_working,
    "top_current_earner": hi.top_current_earner,
    "latest_job_listing": hi.latest_job_listing,
    "top_salaries": hi.top_salaries,
    "avg_salary_by_person": sal.avg_salary_by_person,
    "top_paying_titles": sal.top_paying_titles,
    "popular_titles": lambda j: pop.popular_titles(j, 2019, 3),
}


@pytest.fixture(scope="module")
def jobs_two_ways(spark, sf0001):
    jobs = flatten_jobs(load_profiles(spark, sf0001))
    shuffled = jobs.repartition(7).orderBy(F.rand(seed=3))
    return jobs, shuffled


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_answer_after_reshuffling(jobs_two_ways, name):
    jobs, shuffled = jobs_two_ways
    op = OPERATORS[name]
    assert multiset(op(jobs).collect()) == multiset(op(shuffled).collect())
