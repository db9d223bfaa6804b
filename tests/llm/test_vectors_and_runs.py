"""Near-duplicate vectors, hard negatives and periodic runs against brute-force
versions, on made-up rows with nulls, odd values, ties and large groups."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careerlens.llm import hard_negatives, periodic_runs, vector_copies

VECTORS = "vec_id long, embedding array<double>, label int, cell int, owner string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, clusters around and beyond the limit, exact copies, and odd rows."""
    pick = np.random.default_rng(4)
    rows = [(pick.normal(size=16), int(pick.integers(3))) for _ in range(400)]
    centre = pick.normal(size=16)
    rows += [(centre + pick.normal(size=16) * spread, 1) for spread in (0.05, 0.1, 0.15, 0.2) for _ in range(60)]
    rows += [(centre, 1)] * 40 + [(centre, 2)] * 2 + [(3 * centre, 1), (centre, None), (np.zeros(16), 1), (np.zeros(16), 1)]
    rows = [(v.tolist(), label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([1.0, None] * 8, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1), ([1.0], 1), ([2.0], 1)]
    ids = random.Random(3).sample(range(5000), len(rows))
    return [(i, v, label, 1, "x") for i, (v, label) in zip(ids, rows)]


def _usable(row) -> bool:
    return row[2] is not None and bool(row[1]) and None not in row[1] and bool(np.isfinite(row[1]).all())


@pytest.mark.parametrize("block", [1024, 40])
def test_vector_groups_match_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    links = {row[0]: set() for row in vectors}
    real = [row for row in vectors if _usable(row) and any(row[1])]
    for a in real:
        for b in real:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                    links[a[0]].add(b[0])
    component = {i: i for i in links}
    while True:
        least = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
        if least == component:
            break
        component = least
    got = vector_copies.group_vectors(spark.createDataFrame(vectors, VECTORS).repartition(4)).collect()
    assert len(got) == len(vectors)
    wanted = sum(map(len, links.values()))
    assert wanted > 5000
    assert sum(r.n_links for r in got) >= 0.995 * wanted
    assert all(r.n_links <= len(links[r.vec_id]) for r in got)
    assert sum(r.component_id == component[r.vec_id] for r in got) >= 0.995 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors_give_no_groups_or_negatives(spark, vectors):
    none = spark.createDataFrame(vectors, VECTORS).limit(0)
    assert vector_copies.group_vectors(none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0


@pytest.mark.parametrize("sizes", [(512, 4096, 16_384), (7, 50, 20)])
def test_hard_negatives_match_brute_force(spark, vectors, monkeypatch, sizes):
    for name, size in zip(("LEAF", "FEWEST_ROWS", "QUERY_BLOCK"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = [r for r in vectors if _usable(r)]
    scaled = {r[0]: np.floor(8 * np.array(r[1])) for r in rows}
    label, wanted = {r[0]: r[2] for r in rows}, set()
    for anchor in (i for i in label if i % 9 == 0):
        scores = sorted((-int(v @ scaled[anchor]), i) for i, v in scaled.items()
                        if i != anchor and len(v) == len(scaled[anchor]))
        for positive, own in [(s, i) for s, i in scores if label[i] == label[anchor]][:3]:
            fits = [(s, i) for s, i in scores if label[i] != label[anchor] and 50 * -positive <= -100 * s <= 100 * -positive]
            wanted |= {(anchor, own, n + 1, i, -positive, -s) for n, (s, i) in enumerate(fits[:4])}
    df = spark.createDataFrame(vectors, VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, df.filter("vec_id % 9 = 0"), 3, 4, min_percent=50, scale=8).collect()
    assert len(wanted) > 100
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def _plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force():
    pick = random.Random(8)
    for _ in range(1500):
        docs = []
        for _ in range(pick.randint(1, 4)):
            words = [pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(0, 90))]
            for _ in range(pick.randint(0, 3)):  # put part of the text in a loop
                period, first = pick.randint(1, 30), pick.randint(0, 90)
                for i in range(first + period, min(len(words), first + pick.randint(0, 90))):
                    words[i] = words[i - period]
            docs.append(words)
        bounds = np.cumsum([0, *map(len, docs)])
        min_words = pick.choice([12, 9, 2])
        wanted = [(s + b, n, p) for b, words in zip(bounds.tolist(), docs) for s, n, p in _plain_runs(words, min_words)]
        if bounds[-1]:
            codes = np.array([w for words in docs for w in words])
            assert [tuple(r) for r in periodic_runs.find_runs(codes, bounds, min_words).tolist()] == wanted


def test_runs_of_documents(spark):
    loop = " ".join(["the", "same", "old", "story"] * 5)
    texts = [None, "", " \n", "one", f"start {loop} end", "la " * 12, "la " * 11, "x" * 5000, "no break " * 20,
             " ".join(map(str, range(30_000))) + " tick tock" * 20_000]
    rows = [(i, t, 0, "x") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs.find_periodic_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    for i, text, *_ in rows:
        words = (text or "").split(" ") if i == 8 else (text or "").split()
        words = [w for w in words if w.strip(" \n")]
        runs = [(30_000, 40_000, 2)] if i == 9 else _plain_runs(words, 12)
        repeated = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for n, w in enumerate(words) if n not in repeated)
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    assert (summary[4].start, summary[4].length, summary[4].period, summary[4].exponent_milli) == (1, 20, 4, 5000)
    assert (summary[0].n_runs, summary[0].start, summary[0].exponent_milli) == (0, None, None)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0
    assert found.filter(F.size("runs") > 0).count() == 5
