"""Per-person windows, popularity and moves on hand-built rows, plus
properties of the tie-open answers on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careerlens.operators import history as hi
from careerlens.operators import popularity as pop
from careerlens.plans import job_questions as jq
from tests.compare import duck
from tests.rows import jobs_df


def test_older_open_job_does_not_count(spark):
    rows = [
        ("1", "A", "X", "old", "l", 1, "2010-01-01", None),
        ("1", "A", "X", "new", "l", 2, "2015-01-01", "2016-01-01"),
        ("2", "B", "Y", "now", "l", 3, "2015-01-01", None),
        ("3", "C", "Z", "future", "l", 3, "2015-01-01", "2099-01-01"),
    ]
    working = hi.currently_working(jobs_df(spark, rows)).collect()
    assert [r.id for r in working] == ["2"]
    assert hi.currently_working_count(jobs_df(spark, rows)).first()["n_working"] == 1


def test_open_job_wins_a_tied_start(spark):
    rows = [
        ("1", "A", "X", "ended", "l", 5, "2015-01-01", "2016-01-01"),
        ("1", "A", "X", "open", "l", 1, "2015-01-01", None),
    ]
    assert hi.latest_job(jobs_df(spark, rows)).first()["title"] == "open"


def test_null_dates_and_salaries_keep_the_person(spark):
    rows = [("1", "A", "X", "t", "l", None, None, None), ("1", "A", "X", "u", "l", None, None, None)]
    jobs = jobs_df(spark, rows)
    assert hi.latest_job(jobs).count() == 1
    best = hi.best_paid_job(jobs).collect()
    assert len(best) == 1 and best[0].salary is None and best[0].year is None


def test_best_paid_prefers_later_start_on_ties(spark):
    rows = [
        ("1", "A", "X", "a", "l", 9, "2010-05-01", None),
        ("1", "A", "X", "b", "l", 9, "2013-05-01", "2014-01-01"),
        ("1", "A", "X", "c", "l", None, "2020-05-01", None),
        (None, "N", "N", "d", "l", 1, "2001-01-01", None),
        (None, "M", "M", "e", "l", 2, "2002-01-01", None),
    ]
    best = {r.id: (r.title, r.year) for r in hi.best_paid_job(jobs_df(spark, rows)).collect()}
    assert best == {"1": ("b", 2013), None: ("e", 2002)}


def test_latest_listing_orders_names_and_nulls(spark):
    rows = [
        ("1", "Ben", "Adams", "t", "l", 1, "2015-01-01", None),
        ("2", "Ann", "Young", "t", "l", 1, "2015-01-01", None),
        ("3", None, "Young", "t", "l", 1, "2015-01-01", None),
        ("5", "Cat", "Young", "t", "l", 1, "2015-01-01", None),
        ("4", "Cat", "Young", "t", "l", 1, "2015-01-01", None),
        ("6", "Dan", None, "t", "l", 1, "2015-01-01", None),
    ]
    listing = hi.latest_job_listing(jobs_df(spark, rows))
    assert [r.id for r in listing.collect()] == ["3", "2", "4", "5", "1", "6"]
    assert [r.id for r in hi.latest_job_listing(jobs_df(spark, rows), 2).collect()] == ["3", "2"]


def test_top_earner_orders_salary_name_and_start(spark):
    rows = [
        ("1", "A", "Adams", "t", "l", 9, "2018-01-01", None),
        ("2", "B", "Young", "t", "l", 9, "2014-01-01", None),
        ("3", "C", "Young", "t", "l", 9, "2016-01-01", None),
        ("4", "D", "Zane", "t", "l", 5, "2019-01-01", None),
        ("5", "E", "Zane", "t", "l", None, "2019-01-01", None),
        ("6", "F", "Zane", "t", "l", 99, "2015-01-01", "2016-01-01"),
        ("7", "G", None, "t", "l", 9, "2019-01-01", None),
    ]
    earners = hi.top_current_earner(jobs_df(spark, rows), 9).collect()
    assert [r.id for r in earners] == ["3", "2", "1", "7", "4", "5"]
    by_title = hi.working_by_current_title(jobs_df(spark, rows)).collect()
    assert [(r.title, r.n_working) for r in by_title] == [("t", 6)]


def test_top_salaries_rank_rows(spark):
    rows = [
        ("1", "A", "Adams", "a", "l", 9, "2010-05-01", None),
        ("2", "B", "Baker", "b", "l", 9, "2013-05-01", None),
        ("2", "B", "Baker", "c", "l", 9, "2014-05-01", None),
        ("3", "C", "Cole", "d", "l", None, "2020-05-01", None),
    ]
    got = [r.title for r in hi.top_salaries(jobs_df(spark, rows), 3).collect()]
    assert got == ["c", "b", "a"]


def test_year_filter_boundaries_and_null_title(spark):
    rows = [
        ("1", "A", "X", "t", "l", 1, "2018-12-31", None),
        ("1", "A", "X", "t", "l", 1, "2019-01-01", None),
        ("1", "A", "X", "t", "l", 1, "2019-12-31", None),
        ("1", "A", "X", None, "l", 1, "2019-06-01", None),
        ("1", "A", "X", None, "l", 1, "2019-07-01", None),
        ("1", "A", "X", None, "l", 1, "2019-08-01", None),
        ("1", "A", "X", "t", "l", 1, "2020-01-01", None),
        ("1", "A", "X", "u", "l", 1, None, None),
    ]
    jobs = jobs_df(spark, rows)
    assert pop.jobs_started_in(jobs, [2019]).count() == 5
    assert pop.jobs_started_in(jobs, []).count() == 0
    assert pop.jobs_started_in(jobs, None).count() == 8
    ranked = {r.title: r.popularity for r in pop.popular_titles(jobs, 2019, 5).collect()}
    assert ranked == {"t": 2, None: 0}
    assert pop.popular_titles(jobs, [2018, 2019, 2020], 1).first()["popularity"] == 4


def test_next_jobs_use_next_distinct_date(spark):
    rows = [
        ("1", "A", "X", "a", "l", 10, "2010-01-01", None),
        ("1", "A", "X", "b", "l", 20, "2012-01-01", None),
        ("1", "A", "X", "c", "l", None, "2012-01-01", None),
        ("1", "A", "X", "d", "l", 5, "2015-01-01", None),
        ("1", "A", "X", "e", "l", 5, None, None),
    ]
    pairs = sorted((r.from_title, r.to_title, r.change)
                   for r in hi.salary_change_between_jobs(jobs_df(spark, rows)).collect())
    assert pairs == [("a", "b", 10), ("a", "c", None), ("b", "d", -15), ("c", "d", None)]


def test_headcount_counts_january_first(spark):
    rows = [
        ("1", "A", "X", "a", "l", 1, "1980-01-01", "1981-01-01"),
        ("1", "A", "X", "b", "l", 1, "1980-06-01", None),
        ("2", "B", "Y", "c", "l", 1, "2025-02-01", "2024-01-01"),
    ]
    counts = {r.year: (r.n_people, r.n_jobs) for r in hi.headcount_by_year(jobs_df(spark, rows)).collect()}
    assert counts[1980] == (1, 1)
    assert counts[1981] == (1, 2)
    assert counts[2026] == (1, 1)
    assert len(counts) == 47


# --- tie-open answers on the stored tables ------------------------------------------

@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


LATEST_STARTS = """WITH jobs AS (
  SELECT p.id, u.j.fromDate AS fromDate, u.j.toDate AS toDate
  FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
), m AS (SELECT id, max(fromDate) AS latest FROM jobs GROUP BY id)
SELECT m.id, m.latest,
       bool_and(j.toDate IS NULL) FILTER (WHERE j.fromDate IS NOT DISTINCT FROM m.latest) AS all_open,
       bool_or(j.toDate IS NULL) FILTER (WHERE j.fromDate IS NOT DISTINCT FROM m.latest) AS any_open
FROM m JOIN jobs j ON j.id IS NOT DISTINCT FROM m.id
GROUP BY m.id, m.latest"""


def test_latest_job_and_working_properties(spark, sf001, con):
    expected = {r[0]: r for r in con.sql(LATEST_STARTS).fetchall()}
    latest = jq.latest_job(spark, sf001).collect()
    assert len(latest) == len(expected) == len({r.id for r in latest})
    assert all(r.fromDate == expected[r.id][1] for r in latest)
    working = {r.id for r in jq.currently_working(spark, sf001).collect()}
    must = {k for k, v in expected.items() if v[2]}
    may = {k for k, v in expected.items() if v[3]}
    assert must <= working <= may
    n = jq.currently_working_count(spark, sf001).first()["n_working"]
    assert len(must) <= n <= len(may)


def test_best_paid_salary_is_the_maximum(spark, sf001, con):
    expected = dict(con.sql("""SELECT p.id, max(u.j.salary) FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
                               GROUP BY p.id""").fetchall())
    best = jq.best_paid_job(spark, sf001).collect()
    assert len(best) == len(expected)
    assert all(r.salary == expected[r.id] for r in best)
    counts = jq.best_paid_year_counts(spark, sf001).agg(F.sum("n_people")).first()[0]
    assert counts == len(expected)


def test_top_k_values_are_fixed(spark, sf001, con):
    got = [r.salary for r in jq.top_salaries(spark, sf001).collect()]
    want = [r[0] for r in con.sql("""SELECT u.j.salary FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
        ORDER BY 1 DESC NULLS LAST LIMIT 10""").fetchall()]
    assert got == want
    pop_got = [r.popularity for r in jq.popular_titles_in_years(spark, sf001).collect()]
    pop_want = [r[0] for r in con.sql("""SELECT count(u.j.title) FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)
        WHERE u.j.fromDate >= DATE '2018-01-01' AND u.j.fromDate < DATE '2021-01-01'
        GROUP BY u.j.title ORDER BY 1 DESC LIMIT 5""").fetchall()]
    assert pop_got == pop_want
    names = [r.lastName for r in jq.avg_salary_by_person(spark, sf001).collect()]
    want_names = [r[0] for r in con.sql("""SELECT lastName FROM (SELECT DISTINCT p.id, p.profile.firstName,
        p.profile.lastName AS lastName FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j))
        ORDER BY lastName DESC NULLS LAST LIMIT 10""").fetchall()]
    assert names == want_names


def test_working_count_equals_working_rows(spark, sf001):
    for tables in (sf001, sf001.replace("sf0.01", "odd")):
        rows = jq.currently_working(spark, tables).count()
        assert jq.currently_working_count(spark, tables).first()["n_working"] == rows


def test_empty_input_answers(spark):
    empty = jobs_df(spark, [])
    assert hi.currently_working_count(empty).first()["n_working"] == 0
    assert hi.latest_job(empty).count() == 0
    assert hi.top_salaries(empty).count() == 0
    assert pop.popular_titles(empty).count() == 0


def test_one_id_two_spellings_is_one_person(spark):
    rows = [
        ("1", "Ann", "Lee", "a", "l", 5, "2010-01-01", None),
        ("1", "Anne", "Lee", "b", "l", 9, "2012-01-01", None),
    ]
    jobs = jobs_df(spark, rows)
    latest = hi.latest_job(jobs).collect()
    assert len(latest) == 1 and latest[0].firstName == "Anne"
    assert hi.best_paid_job(jobs).count() == 1


def test_job_gaps_use_next_start(spark):
    rows = [
        ("1", "A", "X", "a", "l", 1, "2010-01-01", "2010-12-31"),
        ("1", "A", "X", "b", "l", 1, "2011-01-10", "2012-01-01"),
        ("1", "A", "X", "c", "l", 1, "2011-01-10", None),
        ("1", "A", "X", "d", "l", 1, "2011-06-01", "2013-01-01"),
        ("1", "A", "X", "e", "l", 1, None, "2014-01-01"),
        ("2", "B", "Y", "f", "l", 1, "2015-01-01", None),
    ]
    got = {r.id: (r.n_gaps, r.avg_gap_days, r.max_gap_days, r.n_overlaps)
           for r in hi.job_gaps(jobs_df(spark, rows)).collect()}
    # a -> 2011-01-10: 10 days; b -> 2011-06-01: -214 days (overlap); d is the last start.
    assert got == {"1": (2, (10 - 214) / 2, 10, 1)}
