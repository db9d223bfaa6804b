"""Title premiums against a dense least-squares fit of the whole model."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from careerlens.operators import pay_premium
from careerlens.schema import PLACEHOLDER_ID
from tests.rows import job, profiles_df


def _dense(rows):
    """Title -> (group title, jobs, premium), from one matrix over people, titles and the year."""
    jobs = [(pid if pid and pid != PLACEHOLDER_ID else (n,), j) for n, (pid, _, _, history) in enumerate(rows) for j in history or []
            if j and j[0] is not None and j[3] and j[2] and 1_000 <= j[2] <= 10_000_000]
    people, titles = ({k: i for i, k in enumerate(dict.fromkeys(keys))} for keys in ([p for p, _ in jobs], [j[0] for _, j in jobs]))
    matrix = np.zeros((len(jobs), len(people) + len(titles) + 1))
    for i, (p, j) in enumerate(jobs):
        matrix[i, people[p]] = matrix[i, len(people) + titles[j[0]]] = 1
        matrix[i, -1] = j[3].year - 2000
    fit = np.linalg.lstsq(matrix, np.log([j[2] for _, j in jobs]), rcond=None)[0]
    group = {t: t for t in titles}
    for _ in titles:
        for person in people:
            linked = {j[0] for p, j in jobs if p == person}
            least = min(group[t] for t in linked)
            group.update(dict.fromkeys(linked, least))
    members = defaultdict(list)
    for _, j in jobs:
        members[group[j[0]]].append(fit[len(people) + titles[j[0]]])
    return {t: (group[t], sum(j[0] == t for _, j in jobs), np.exp(fit[len(people) + i] - np.mean(members[group[t]])))
            for t, i in titles.items()}


@pytest.mark.parametrize("most_paired", [12, 2])
def test_premiums_equal_a_dense_fit(spark, monkeypatch, most_paired):
    monkeypatch.setattr(pay_premium, "MOST_PAIRED", most_paired)
    pick = random.Random(21)

    def history(titles):
        return [job(pick.choice(titles), salary=pick.choice([None, 10, 10**8, *[pick.randint(20_000, 90_000)] * 6]),
                    start=pick.choice([None, *[f"20{y:02}-03-01" for y in range(20)]])) for _ in range(pick.randint(0, 6))] + [None]

    rows = [(pick.choice([None, PLACEHOLDER_ID, *[f"p{i}" for i in range(30)]]), "A", "B", history(["A", "B", "C", "D", None]))
            for _ in range(40)]
    rows += [(f"q{i}", "A", "B", history(["X", "Y", "Z"])) for i in range(12)]
    rows += [("alone", "A", "B", [job("Only", salary=5_000, start="2001-01-01")]), ("none", "A", "B", None)]
    wanted = _dense(rows)
    got = {r.title: r for r in pay_premium.title_pay_premium(profiles_df(spark, rows).repartition(2)).collect()}
    assert {t: (r.group_title, r.n_jobs) for t, r in got.items()} == {t: w[:2] for t, w in wanted.items()}
    assert all(abs(r.premium / wanted[t][2] - 1) < 1e-5 for t, r in got.items())


def test_years_that_titles_explain_give_no_growth(spark):
    rows = [("a", "A", "A", [job("X", salary=10_000, start="2001-01-01"), job("Y", salary=20_000, start="2002-01-01")])]
    got = {r.title: r.premium for r in pay_premium.title_pay_premium(profiles_df(spark, rows)).collect()}
    assert got["Y"] / got["X"] == pytest.approx(2, rel=1e-6)
    assert pay_premium.title_pay_premium(profiles_df(spark, [("a", None)])).count() == 0


def test_jobs_are_shuffled_once_by_person(spark, sf0001):
    from careerlens.operators.pay_premium import person_titles
    from careerlens.sources.tables import load_profiles
    from tests.test_plans import plan

    assert plan(person_titles(load_profiles(spark, sf0001))).count("Exchange") == 1
