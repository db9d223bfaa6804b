"""Estimates against exact answers, graph analytics against brute force on
the driver, and learned models against their baselines."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from careerlens.operators import graph, similarity
from careerlens.plans import job_questions as jq
from careerlens.plans import model_questions as mq
from tests.compare import duck

JOBS = """WITH jobs AS (SELECT p.id, u.j.title AS title, u.j.location AS location, u.j.salary AS salary,
    u.j.fromDate AS fromDate FROM profiles p, UNNEST(p.profile.jobHistory) AS u(j)) """


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_estimates_within_bounds(spark, sf001, con):
    exact = dict(con.sql(JOBS + "SELECT location, count(DISTINCT title) FROM jobs WHERE location IS NOT NULL "
                                "GROUP BY 1").fetchall())
    est = {r.location: r.n_titles_est for r in mq.approx_distinct_titles_by_location(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    exact = dict(con.sql(JOBS + "SELECT CAST(year(fromDate) AS INTEGER), count(DISTINCT id) FROM jobs "
                                "WHERE fromDate IS NOT NULL GROUP BY 1").fetchall())
    est = {r.year: r.est_people for r in mq.approx_distinct_people_by_start_year(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.02 * v for k, v in exact.items())


def test_quantile_ranks_within_bounds(spark, sf001, con):
    values = defaultdict(list)
    for title, salary in con.sql(JOBS + "SELECT title, salary FROM jobs WHERE title IS NOT NULL "
                                        "AND salary IS NOT NULL").fetchall():
        values[title].append(salary)
    got = {r.title: r for r in mq.approx_salary_quantiles_by_title(spark, sf001).collect()}
    assert set(got) == set(values)
    for title, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            v = got[title][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - slack <= target <= hi + slack, (title, col)


def test_top_titles_thresholds(spark, sf001, con):
    counts = dict(con.sql(JOBS + "SELECT title, count(*) FROM jobs WHERE title IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.title: r.est_jobs for r in mq.approx_top_titles(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(c - counts[t]) <= 0.001 * n for t, c in got.items())


def _moves(spark, sf001):
    return jq.title_transitions(spark, sf001)


def test_pagerank_matches_power_iteration(spark, sf001):
    moves = [(r.from_title, r.to_title, r.n_moves) for r in _moves(spark, sf001).collect()]
    nodes = sorted({a for a, _, _ in moves} | {b for _, b, _ in moves})
    out = Counter()
    for a, _, w in moves:
        out[a] += w
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in moves:
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    got = {r.title: r.rank for r in mq.title_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - rank[v]) / rank[v] for v in nodes) < 1e-6


def test_components_match_union_find(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "d")], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "g": "d", "f": "f"}


def test_title_components_sizes(spark, sf001):
    comps = mq.title_components(spark, sf001).collect()
    sizes = Counter(r.component for r in comps)
    assert all(r.size == sizes[r.component] for r in comps)
    assert all(r.component <= r.title for r in comps)


def test_similar_pairs_against_brute_force(spark):
    # Made-up careers: 1 and 2 share 4 of 5 titles, 3 and 4 are identical.
    rows = []
    for pid, titles in {"1": "abcde", "2": "abcd", "3": "xyz", "4": "zyx", "5": "abq", "6": "ab"}.items():
        rows += [(pid, t) for t in titles]
    jobs = spark.createDataFrame(rows, "id string, title string")
    got = {(r.id_a, r.id_b): r.jaccard for r in similarity.similar_career_pairs(jobs).collect()}
    assert got == {("1", "2"): 0.8, ("3", "4"): 1.0}


def test_people_of_a_common_career_all_meet(spark):
    # Made-up careers: ids alternate between two careers that share 4 of 5 titles.
    rows = [(f"{i:02}", t) for i in range(12) for t in ("abcde" if i % 2 else "abcd")]
    pairs = similarity.similar_career_pairs(spark.createDataFrame(rows, "id string, title string")).collect()
    assert len(pairs) == 66
    assert {(r.id_a, r.id_b): r.jaccard for r in pairs} == {
        (f"{a:02}", f"{b:02}"): 1.0 if (b - a) % 2 == 0 else 0.8 for b in range(12) for a in range(b)}


def test_similar_pairs_recall_on_tables(spark, sf001):
    jobs = jq.jobs(spark, sf001, ["title"])
    sets = {r.id: set(r.titles) for r in similarity.title_sets(jobs).collect()}
    ids = sorted(sets)
    want = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    got = {(r.id_a, r.id_b) for r in mq.similar_career_pairs(spark, sf001).collect()}
    assert got <= want
    assert len(got) >= 0.9 * len(want)


def test_salary_model_beats_title_median(spark, sf001):
    row = mq.salary_model_report(spark, sf001).first()
    assert row.n_holdout > 0
    assert row.model_error <= row.baseline_error
    pred = mq.salary_prediction(spark, sf001).collect()
    assert pred and all(r.predicted_salary > 0 for r in pred)


def test_salary_model_computes_features_once(spark):
    from pyspark.sql import functions as F

    from careerlens.operators import models
    from tests.rows import job, profiles_df

    people = profiles_df(spark, [(f"p{i}", "A", "B", [job("Cook", start="2001-01-01", salary=20_000 + 100 * i),
                                                      job("Chef", start="2005-01-01", salary=40_000 + 100 * i)])
                                 for i in range(60)])
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(year):
        computed.add(1)
        return year

    features = models.salary_features(people)
    models.fit_salary_model(features.withColumn("year", counted("year")))
    assert 0 < computed.value <= features.count()


def test_place_among_earlier_jobs_skips_missing_dates(spark):
    from careerlens.operators import models
    from tests.rows import job, profiles_df

    history = [job("C", start="2005-01-01"), job("A", start=None), None, job("B", start="2001-01-01"), job("D", start="2005-01-01")]
    rows = models.salary_features(profiles_df(spark, [("p", "A", "B", history)])).collect()
    assert {r.title: (r.pos, r.n_hist, r.n_earlier) for r in rows} == {
        "C": (0, 5, 1), "A": (1, 5, -1), "B": (3, 5, 0), "D": (4, 5, 1)}


def test_next_title_model_outputs(spark, sf001):
    row = mq.next_title_report(spark, sf001).first()
    # The tables' moves carry little signal, so the model may only tie.
    assert row.n_holdout > 0 and row.model_accuracy >= 0.95 * row.baseline_accuracy > 0
    preds = mq.next_title_model(spark, sf001)
    assert preds.columns == ["id", "current_title", "predicted_title", "probability"]
    assert preds.count() > 0


def test_resolution_groups_same_id_variants(spark):
    from careerlens.operators.resolution import resolve_people
    from tests.rows import job, profiles_df

    # Made-up records: the same person under two ids with a shorter history.
    a = [job("Cook", start="2001-01-01"), job("Chef", start="2005-01-01"), job("Owner", start="2010-01-01")]
    profiles = profiles_df(spark, [
        ("x1", "Ann", "Lee", a),
        ("x2", "Ann", "Lee ", a[:2]),
        ("x3", "Bob", "Lee", [job("Cook", start="2001-01-01")]),
    ])
    got = {r.id: r.person for r in resolve_people(profiles).collect()}
    assert got["x1"] == got["x2"] != got["x3"]


def test_resolution_matches_all_pairs(spark):
    from careerlens.operators import resolution
    from tests.rows import job, profiles_df

    # Made-up records: few names and jobs, so that tokens are shared widely.
    rng = random.Random(11)
    rows = [(str(i), rng.choice(["Ann", "An", "Bob", "ann ", None]), rng.choice(["Lee", "Roe"]),
             [job(rng.choice("tuvw"), start=f"20{rng.randrange(10, 15)}-01-01") for _ in range(rng.randrange(1, 9))])
            for i in range(90)]
    records = resolution.record_keys(profiles_df(spark, rows))
    held = defaultdict(set)
    for r in resolution.record_tokens(records).collect():
        held[r.rec].add(r.token)
    first = {r.rec: (r.firstName or "").strip().lower() for r in resolution.record_names(records).collect()}
    edges = []
    for a, b in itertools.combinations(sorted(held), 2):
        shared, fewer = len(held[a] & held[b]), min(len(held[a]), len(held[b]))
        names = first[a] and first[b] and (first[a].startswith(first[b]) or first[b].startswith(first[a]))
        if names and shared >= 2 and 2 * shared >= fewer:
            edges.append((a, b))
    group = {rec: rec for rec in first}
    for _ in first:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) < len(group) - 10
    assert {r.rec: r.person for r in resolution.resolve_people(profiles_df(spark, rows)).collect()} == group


def test_small_sets_only_meet_those_one_title_apart(spark):
    # Made-up careers: b lacks one title of a, c swaps one for another, d shares all but two.
    sets = spark.createDataFrame([("a", [*"stuvw"]), ("b", [*"stuv"]), ("c", [*"stuvx"]), ("d", [*"stu"])],
                                 "id string, titles array<string>")
    assert sorted(tuple(r) for r in similarity.one_title_apart(sets, 0.8).collect()) == [("a", "b"), ("b", "c")]
