"""Moves between jobs: who counts as one person, and how often jobs are shuffled."""

from __future__ import annotations

import re

import pytest

from careerlens.operators import models
from careerlens.operators import history as hi
from careerlens.plans import job_questions as jq
from careerlens.plans import model_questions as mq
from careerlens.schema import PLACEHOLDER_ID
from tests.rows import job, jobs_df, profiles_df
from tests.test_plans import plan


@pytest.fixture
def store(spark, tmp_path):
    """Made-up records: two without an id, two with the placeholder id, and two of one person."""
    profiles_df(spark, [
        (pid, "Ann", "Lee", [job("cook", salary=10, start=f"200{i}-01-01"), job("chef", salary=30, start=f"201{i}-01-01")])
        for i, pid in enumerate([None, None, PLACEHOLDER_ID, PLACEHOLDER_ID])
    ] + [("1", "Bo", "Roe", [job("cook", salary=5, start="2001-01-01")]),
         ("1", "Bo", "Roe", [job("chef", salary=9, start="2002-01-01")])]).write.parquet(f"{tmp_path}/profiles.parquet")
    return str(tmp_path)


def test_transitions_keep_records_without_an_id_apart(spark, store):
    assert [tuple(r) for r in jq.title_transitions(spark, store).collect()] == [("cook", "chef", 5, 5)]


def test_salary_changes_keep_records_without_an_id_apart(spark, store):
    assert sorted(r.change for r in jq.salary_change_between_jobs(spark, store).collect()) == [4, 20, 20, 20, 20]


def test_rank_keeps_records_without_an_id_apart(spark, store):
    ranks = {r.title: r["rank"] for r in mq.title_transition_rank(spark, store).collect()}
    # Only cooks become chefs, and nobody leaves that job.
    assert ranks["chef"] == pytest.approx(1.85 / 2.85) and ranks["cook"] == pytest.approx(1 / 2.85)


def test_a_date_without_a_title_lies_between_two_others(spark):
    rows = [("1", "A", "X", t, "l", 1, day, None) for t, day in [
        ("a", "2001-01-01"), (None, "2002-01-01"), ("b", "2003-01-01"), ("c", "2004-01-01"), ("c", "2004-01-01")]]
    assert [tuple(r) for r in hi.weighted_moves(jobs_df(spark, rows)).collect()] == [("1", "b", "c", 2)]


def test_jobs_are_shuffled_once_by_person(spark, store):
    for question, shuffles in ((jq.title_transitions, 2), (jq.salary_change_between_jobs, 1)):
        assert len(re.findall(r"(?<!Broadcast)Exchange hashpartitioning", plan(question(spark, store)))) <= shuffles


def test_next_titles_are_fitted_on_counts(spark, store):
    table, metrics = models.fit_next_title(jq.jobs(spark, store, ["title", "fromDate"]))
    assert "FileScan" not in plan(table) + plan(metrics)
