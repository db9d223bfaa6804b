"""Physical plan checks: the optimisations the operators rely on are
actually chosen by Catalyst."""

from __future__ import annotations

import inspect
import re

import pytest

from careerlens.plans import job_questions as jq
from careerlens.plans import report
from careerlens.plans import store_questions as sq
from careerlens.operators import popularity as pop
from careerlens.sources.tables import load_job_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _questions(module):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and name != "jobs":
            yield name, fn


@pytest.mark.parametrize("name,fn", list(_questions(jq)) + list(_questions(sq)))
def test_no_python_in_batch_questions(spark, sf0001, name, fn):
    text = plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_does_not_sort_everything(spark, sf0001):
    text = plan(jq.top_paying_titles(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "partial_avg" in text


def test_nested_columns_are_pruned(spark, sf0001):
    text = plan(jq.top_paying_titles(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "title" in scan and "salary" in scan
    assert "location" not in scan and "fromDate" not in scan and "firstName" not in scan


def test_one_row_per_person_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(jq.latest_job(spark, sf0001))
    assert text.count("WindowGroupLimit") == 2
    exchange = text.index("Exchange")
    assert "WindowGroupLimit" in text[exchange:]


def test_year_filter_reaches_flat_parquet(spark, sf0001):
    jobs = load_job_rows(spark, sf0001)
    text = jobs.transform(lambda j: pop.jobs_started_in(j, [2018, 2019]))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fromDate), GreaterThanOrEqual(fromDate,2018-01-01)" in text


@pytest.mark.parametrize("question,scans", [(report.store_report, 3), (report.job_rows_report, 2)])
def test_headline_answers_share_scans(spark, sf0001, question, scans):
    text = plan(question(spark, sf0001))
    assert len(set(re.findall(r"FileScan parquet [^\n]*", text))) <= scans
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
