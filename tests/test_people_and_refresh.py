"""Answers per person leave shared and missing ids out; whole profiles are told
apart; long chains stay one family; a refresh touches only the years it must."""

from __future__ import annotations

import os
import random

import pytest

from careerlens.operators import graph, models, quality, resolution
from careerlens.operators import history as hi
from careerlens.operators import salary as sal
from careerlens.schema import PLACEHOLDER_ID
from tests.rows import job, jobs_df, profiles_df


def test_shared_and_missing_ids_are_no_person(spark):
    careers = [("a", "Here", 10, "2010-01-01", "2011-01-01"), ("b", "There", 20, "2012-01-01", None)]
    jobs = jobs_df(spark, [(i, "A", "X", *c) for i in ("1", PLACEHOLDER_ID, None) for c in careers])
    assert [r.id for r in hi.job_gaps(jobs).collect()] == ["1"]
    assert [r.id for r in hi.salary_growth_by_person(jobs).collect()] == ["1"]
    assert [tuple(r) for r in hi.location_flows(jobs).collect()] == [("Here", "There", 1, 1)]
    assert {r.id for r in models.title_moves(hi.of_known_people(jobs)).collect()} == {"1"}


@pytest.mark.parametrize("one,other", [
    (("A", "X", None), ("A", "X", [])),
    (("A", "X", [job("t")]), ("A", "X", [None, job("t")])),
    (("A", "X", [job("t", None)]), ("A", "X", [job(None, "t")])),
    (None, (None, None, None)),
    (("A", None, None), (None, "A", None)),
])
def test_differing_profiles_are_distinct(spark, one, other):
    rows = [("1", *p) if p else ("1", None) for p in (one, other)]
    found = quality.duplicate_profile_ids(profiles_df(spark, [*rows, rows[0]])).first()
    assert (found.n_records, found.n_distinct) == (3, 2)


def test_long_chain_is_one_component(spark):
    nodes = list(range(150))
    random.Random(4).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    assert {r.component for r in graph.connected_components(edges).collect()} == {0}


def test_missing_first_names_link_nobody(spark):
    shared = [job("t", start="2010-01-01"), job("u", start="2012-01-01")]
    profiles = profiles_df(spark, [("1", "Ann", "Lee", shared), ("2", None, "Lee", shared), ("3", "", "Lee", shared),
                                   ("4", "Bob", "Lee", shared), ("5", "Ann", "Lee", [shared[0]])])
    records = resolution.record_keys(profiles)
    assert resolution.match_pairs(resolution.record_tokens(records), resolution.record_names(records)).count() == 0


def test_pay_trend_skips_no_gap(spark):
    jobs = jobs_df(spark, [("1", "A", "X", "t", "l", pay, f"{year}-05-01", None)
                           for year, pay in ((2010, 10), (2010, 20), (2011, 25), (2013, 40), (2014, None))])
    got = {r.year: (r.avg_salary, r.change) for r in sal.title_salary_trend(jobs).collect()}
    assert got == {2010: (15.0, None), 2011: (25.0, 10.0), 2013: (40.0, None), 2014: (None, None)}


def test_tokens_of_one_record_are_dropped(spark):
    tokens = spark.createDataFrame([("a", 2, "x"), ("a", 2, "y"), ("b", 1, "x"), ("c", 1, "z"), ("c", 1, "z")],
                                   "rec string, n int, token string")
    assert sorted(tuple(r) for r in resolution.shared_tokens(tokens).collect()) == [("a", 2, "x"), ("b", 1, "x")]
