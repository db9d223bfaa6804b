"""Flattening, counting and mean salaries on hand-built rows."""

from __future__ import annotations

from collections import Counter

import pytest

from careerlens.operators import flatten as fl
from careerlens.operators import quality as qa
from careerlens.operators import salary as sal
from tests.rows import job, jobs_df, profiles_df


@pytest.fixture()
def profiles(spark):
    return profiles_df(spark, [
        ("p1", "Ann", "Lee", [job("Cook", salary=10, start="2019-02-01"), job("Baker", salary=20)]),
        ("p2", "Bo", "Kim", []),
        ("p3", "Cy", "Ng", None),
        ("p4", None),
        ("p5", "Di", "Oh", [None, job("Cook", salary=None)]),
        ("p1", "Ann", "Lee", [job("Cook", salary=10, start="2019-02-01"), job("Baker", salary=20)]),
        (None, None),
    ])


def test_flatten_rows_and_order(profiles):
    jobs = fl.flatten_jobs(profiles)
    assert jobs.columns == ["id", "firstName", "lastName", "title", "location", "salary", "fromDate", "toDate"]
    rows = jobs.collect()
    # 2 + 0 + 0 + 0 + 2 + 2 (repeated record counts again)
    assert len(rows) == 6
    null_rows = [r for r in rows if r.id == "p5" and r.title is None]
    assert len(null_rows) == 1 and null_rows[0].location is None


def test_flatten_subset_of_fields_keeps_null_elements(profiles):
    jobs = fl.flatten_jobs(profiles, ["title"], person=False)
    assert jobs.columns == ["title"]
    assert jobs.count() == 6


def test_profile_count_counts_everything(profiles, spark):
    assert qa.profile_count(profiles).first()["n_profiles"] == 7
    empty = profiles.limit(0)
    assert qa.profile_count(empty).first()["n_profiles"] == 0


def test_overall_mean_skips_nulls_counts_zeros(spark):
    rows = [("a", "A", "X", "t", "l", s, None, None) for s in (15, 20, 5, None, 0)]
    assert sal.overall_avg_salary(jobs_df(spark, rows)).first()["avg_salary"] == 10.0
    assert sal.overall_avg_salary(jobs_df(spark, rows[:0])).first()["avg_salary"] is None


def test_person_means_limit_by_last_name(spark):
    rows = [
        ("1", "A", "Zed", "t", "l", None, None, None),
        ("2", "B", "Young", "t", "l", 60, None, None),
        ("2", "B", "Young", "t", "l", 70, None, None),
        ("3", "C", "Adams", "t", "l", 1, None, None),
        ("4", "D", None, "t", "l", 5, None, None),
    ]
    got = sal.avg_salary_by_person(jobs_df(spark, rows), top_k=2).collect()
    assert [(r.lastName, r.avg_salary) for r in got] == [("Zed", None), ("Young", 65.0)]
    allrows = sal.avg_salary_by_person(jobs_df(spark, rows), top_k=10).collect()
    assert allrows[-1].lastName is None


def test_one_id_two_spellings_two_groups(spark):
    rows = [("1", "Ann", "Lee", "t", "l", 1, None, None), ("1", "Anne", "Lee", "t", "l", 3, None, None)]
    assert sal.avg_salary_by_person_all(jobs_df(spark, rows)).count() == 2


def test_title_rankings_nulls_and_case(spark):
    rows = [
        ("1", "A", "X", "dev", "l", 30, None, None),
        ("1", "A", "X", "Dev", "l", 30, None, None),
        ("1", "A", "X", "boss", "l", 65, None, None),
        ("1", "A", "X", "temp", "l", None, None, None),
        ("1", "A", "X", None, "l", 20, None, None),
    ]
    jobs = jobs_df(spark, rows)
    top = [(r.title, r.avg_salary) for r in sal.top_paying_titles(jobs, 5).collect()]
    assert top == [("boss", 65.0), ("Dev", 30.0), ("dev", 30.0), (None, 20.0), ("temp", None)]
    bottom = [(r.title, r.avg_salary) for r in sal.bottom_paying_titles(jobs, 3).collect()]
    assert bottom == [("temp", None), (None, 20.0), ("Dev", 30.0)]


def test_exact_median_and_rank(spark):
    rows = [("1", "A", "X", "t", "l", s, None, None) for s in (1, 2, 2, 10, None)]
    rows += [("2", "B", "Y", "u", "l", 7, None, None)]
    jobs = jobs_df(spark, rows)
    med = {r.title: (r.n_salaries, r.median) for r in sal.median_salary_by(jobs, "title").collect()}
    assert med == {"t": (4, 2.0), "u": (1, 7.0)}
    ranks = sorted((r.salary, r.rank, r.dense_rank, r.n_in_title)
                   for r in sal.salary_rank_in_title(jobs).collect() if r.title == "t")
    assert ranks == [(1, 4, 3, 4), (2, 2, 2, 4), (2, 2, 2, 4), (10, 1, 1, 4)]


def test_histogram_negative_band(spark):
    rows = [("1", "A", "X", "t", "l", s, None, None) for s in (-1, 0, 9999, 10000, None)]
    got = {r.band_start: r.n_jobs for r in sal.salary_histogram(jobs_df(spark, rows)).collect()}
    assert got == {-10000: 1, 0: 2, 10000: 1}


def test_nest_round_trip(spark):
    rows = [
        ("1", "A", "X", "t", "l", 1, "2019-01-01", None),
        ("1", "A", "X", "u", "l", 2, None, None),
        ("1", "A", "X", "v", "l", 3, "2020-01-01", "2020-02-01"),
        ("1", "A", "X", "v", "l", 3, "2020-01-01", "2020-02-01"),
        ("1", None, "X", "w", "l", 4, "2018-01-01", None),
    ]
    jobs = jobs_df(spark, rows)
    nested = fl.nest_job_rows(jobs)
    assert nested.count() == 2
    rec = [r for r in nested.collect() if r.profile.firstName == "A"][0]
    assert [j.title for j in rec.profile.jobHistory] == ["v", "v", "t", "u"]
    back = Counter(tuple(r) for r in fl.flatten_jobs(nested).collect())
    assert back == Counter(tuple(r) for r in jobs.collect())


def test_records_keep_only_their_greatest_jobs(spark):
    from careerlens.operators.flatten import flatten_jobs, keep_greatest
    from tests.rows import job, profiles_df

    profiles = profiles_df(spark, [
        ("1", "A", "X", [job("a", salary=1), job("b", salary=5), job("c", salary=5), job("d"), None]),
        ("2", "B", "Y", [job("e"), None]), ("3", "C", "Z", None), ("4", None)])
    kept = [(r.id, r.title) for r in flatten_jobs(keep_greatest(profiles, "salary")).collect()]
    assert kept == [("1", "b"), ("1", "c"), ("2", "e"), ("2", None)]
