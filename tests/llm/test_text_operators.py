"""Text operators against brute-force versions and exact round trips, on small
rows that hold nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm import (bpe, fingerprints, html_text, html_tree, lexicon, mixing, private_data, quality, repeats, sharding,
                            simhash, token_counts)
from careerlens.llm.boosting import BoostedTrees

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, block int"


def _documents(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, len(t or ""), "x", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    pick = random.Random(11)
    words = ["river", "stone", "Market", "evening", "the", "of", "and", "über", "train", "light", "paper", "12"]

    def prose(n):
        return " ".join(pick.choice(words) + pick.choice(["", "", ",", f"{pick.randrange(999)}"]) for _ in range(n))

    base = [prose(pick.randint(60, 160)) for _ in range(25)]
    shared = prose(90)
    return [None, "", " \n ", "one", *base, base[0], base[0], base[1].replace("river", "lake", 1),
            f"{base[2]} {shared}", f"{shared} {base[3]}", "De " * 400, "x" * 1500, prose(6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _documents(spark, texts).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_quality_measures_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.score_documents(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(inside))
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        assert got[i].base_failed == failed
        assert not (failed and got[i].kept)
    assert got[4].kept
    assert quality.score_documents(docs.limit(0)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = quality.document_quality(spark, sf001).filter("not base_failed").join(labels, "doc_id")
    right = seen.filter(F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 0.95 * seen.count()


def test_repeats_match_brute_force(spark, docs, texts):
    length = 120
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i: i + length] for b in raw for i in range(len(b) - length + 1))
    for batches in (1, 3):
        got = {r.doc_id: r for r in repeats.remove_repeats(docs, length, batches).collect()}
        for i, b in enumerate(raw):
            gone = bytearray(len(b))
            for s in range(len(b) - length + 1):
                if seen[b[s: s + length]] > 1:
                    gone[s: s + length] = b"\1" * length
            assert bytes(got[i].kept) == bytes(c for c, g in zip(b, gone) if not g)
            assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len([r for r in gone.split(b"\0") if r]))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_hot_anchors_are_split_without_loss(spark, docs, monkeypatch):
    whole = {tuple(r) for r in repeats.remove_repeats(docs, 120).select("doc_id", "n_removed").collect()}
    monkeypatch.setattr(repeats, "BLOCK", 1)
    assert {tuple(r) for r in repeats.remove_repeats(docs, 120).select("doc_id", "n_removed").collect()} == whole


def test_copies_of_one_passage_are_dealt_over_several_tasks(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "SHARE", 20)
    held = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in held}
    passage = texts[4].replace("ü", "u")[:120]
    copies = _documents(spark, [passage] * 400 + [f"{passage} and on"])
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        spans = repeats.repeated_spans(copies, 120).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.doc_id for r in spans} == set(range(401))
    assert max(Counter(r.task for r in spans).values()) < 0.5 * len(spans)


def test_trie_join_finds_every_near_pair():
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(4)]
    values = np.array(sorted({pick.choice(centres) ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(0, 5))})
                              for _ in range(300)}), dtype=np.uint64)
    left, right = simhash.join_tries(values, np.array([0, len(values)]), 4)
    wanted = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
              if (int(values[i]) ^ int(values[j])).bit_count() <= 4}
    assert {(min(p), max(p)) for p in zip(left.tolist(), right.tolist())} == wanted


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicate_groups_match_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    prints = [simhash.fingerprint_text(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert simhash.keep_one_per_group(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_private_data_is_found_and_redacted(spark):
    # Addresses, numbers and keys are made up for the test.
    text = "mail ann.b@mail.example.com or +1 (555) 010-9999, card 4539 5787 6362 1486, host 10.0.0.300 or 10.1.2.3"
    docs = _documents(spark, [text, None, "", "no private data in 2024"])
    assert [s[0] for s in private_data.strict_spans(text)] == ["email", "ip", "card", "phone"]
    clean = {r.doc_id: r for r in private_data.redact_documents(docs).collect()}
    assert clean[0].text == "mail <EMAIL> or <PHONE>, card <CARD>, host 10.0.0.300 or <IP>"
    assert clean[0].n_chars == len(clean[0].text)
    assert (clean[1].text, clean[2].text, clean[3].text) == (None, "", "no private data in 2024")
    assert private_data.redact_documents(docs.limit(0)).columns == docs.columns


def test_named_secrets_need_no_examples(spark):
    # Keys and numbers are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    long_number = "ab4539578763621486cdef99"  # holds a valid card number
    texts = [f'token = "{key}"', f"api_key={key}&x", f"password: '{long_number}'", f"commit {key}",
             *(f"order {n} {n}{n + 1}" for n in range(1_000_000, 1_003_000))]
    clean = {r.doc_id: r.text for r in private_data.redact_documents(_documents(spark, texts)).collect()}
    assert [clean[i] for i in range(4)] == ['token = "<SECRET>"', "api_key=<SECRET>&x", "password: '<SECRET>'", texts[3]]


def test_copies_and_frequent_kinds_leave_room_for_others(spark):
    # Keys and numbers are made up for the test.
    pick = random.Random(4)
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(50)]
    texts = [f'token = "{key}"' for key in keys] + ["number 1234567 " * 20] * 200
    texts += [f"number {pick.randrange(10 ** pick.randint(6, 30), 10 ** 31)} " for _ in range(3000)]
    assert "secret" in private_data.fit_span_model(_documents(spark, texts), sample_rows=1000).kinds


def test_strict_finds_equal_plain_patterns_and_read_long_texts_once():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    pick = random.Random(5)
    for _ in range(5000):  # made-up fragments, dense in the characters that matter
        text = "".join(pick.choices("a1.@_-+ 25é", k=pick.randint(0, 40)))
        wanted = [(kind, m.start(), m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
                  if kind == "email" or all(int(p) <= 255 for p in m.group().split("."))]
        assert [s for s in private_data.strict_spans(text) if s[0] in plain] == wanted
    for text in ("x" * 300_000 + "@", "1" * 300_000 + ".", "(" * 300_000 + "@"):  # minutes, if read once per character
        assert private_data.strict_spans(text) == []
        private_data.propose_spans(text)


def test_boosted_trees_learn_held_out_rows():
    rows = np.random.default_rng(3).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = BoostedTrees().fit(rows[:3000], labels[:3000])
    assert ((trees.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_fingerprints_follow_edits(docs, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1
        if len(text) > 300 and len(set(text.split())) > 50 and after != text:
            assert got[i].near_edited > 0.1
    assert got[29].fingerprint == got[30].fingerprint == got[4].fingerprint
    assert got[29].near_next == 1
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 4 else "de", "big" if i % 3 else f"small{i % 2}", 0, "", 0)
            for i in range(6000)]
    docs = spark.createDataFrame([*rows, (6000, None, None, None, None, None, None)], SCHEMA)
    mixed = mixing.mix_documents(docs, keep_share=0.5, power=0.5).cache()
    assert mixed.count() == 6001
    for dimension in ("source", "lang"):
        sums = {r[0]: (r.n, r.w) for r in mixed.groupBy(dimension).agg(
            F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("probability")).alias("w")).collect()}
        parts = {k: n ** 0.5 for k, (n, _) in sums.items()}
        taken = sum(w for _, w in sums.values())
        for value, (_, weight) in sums.items():
            assert weight / taken == pytest.approx(parts[value] / sum(parts.values()), abs=0.01)
    assert mixing.sample_to_targets(docs.limit(0)).columns == docs.columns


def test_raking_goes_on_while_weights_move(spark):
    # Value a0 is used up at once and keeps its gap; the other cells need more rounds.
    tokens = np.array([[10.0, 10, 10], [900, 50, 300], [20, 700, 400]])
    shares = {"a": [0.4, 0.3, 0.3], "b": [0.2, 0.5, 0.3]}
    weights, total = tokens / 2, tokens.sum() / 2
    for _ in range(500):
        for axis, share in ((1, shares["a"]), (0, shares["b"])):
            factor = np.array(share) * total / weights.sum(axis=axis)
            weights = np.minimum(weights * (factor[:, None] if axis else factor), tokens)
    cells = spark.createDataFrame([(i, j, float(tokens[i, j])) for i in range(3) for j in range(3)],
                                  "a int, b int, tokens double")
    targets = {d: spark.createDataFrame(list(enumerate(s)), f"{d} int, target double") for d, s in shares.items()}
    for row in mixing.rake(cells, targets, 0.5).collect():
        assert row.weight == pytest.approx(weights[row.a, row.b], abs=0.005 * total)


def test_raking_steps_read_the_cells_at_most_twice(spark, monkeypatch):
    cells = spark.createDataFrame([(a, b, c, 10.0 + len(a + b)) for a in ("x", "yy") for b in ("p", "qqq") for c in "mn"],
                                  "source string, lang string, topic string, tokens double")
    targets = {d: mixing.given_targets(spark, d, w) for d, w in
               {"source": {"x": 1, "yy": 2}, "lang": {"p": 1, "qqq": 1}, "topic": {"m": 1, "n": 1}}.items()}
    reads, write = [], mixing.staged

    def counted(df, label):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        reads.append(plan.count("Relation ["))
        return write(df, label)

    monkeypatch.setattr(mixing, "staged", counted)
    cells = write(cells, "cells")
    assert mixing.rake(cells, targets, 0.5).count() == 8
    assert reads and max(reads) <= 2


def test_page_text_leaves_the_template_out(spark):
    pages = [(i, f"https://news.example.com/{i}",
              f"<html><head><title>t</title></head><body><nav><ul><li>Home</ul></nav><div>Always here</div><div class=story>"
              f"<p>Story&nbsp;{i}  of&amp;\n day<br>{i * 7}<p>More {i}</div><div class='comment-list'>me too</div>"
              f"<script>var a='<p>no</p>'</script><footer>&copy; us</footer></body></html>") for i in range(8)]
    pages += [(90, None, None), (91, "x", ""), (92, "https://one.example.com", "<article>Only <b>one</b>")]
    got = {r.page_id: r for r in html_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()}
    assert all(got[i].text == f"Story {i} of& day {i * 7}\nMore {i}" for i in range(8))
    assert (got[90].text, got[91].text, got[92].text, got[92].n_chars) == ("", "", "Only one", 8)


def test_copies_of_an_article_are_no_template(spark):
    story = "\n".join(f"A long paragraph {i} of the story that many pages of this host tell again." for i in range(3))

    def page(i, host, text, title):
        parts = "".join(f"<p>{p}</p>" for p in text.split("\n"))
        return (i, f"https://{host}/{i}", f"<head><title>{i}</title></head><body><div>Always here</div>"
                                          f"<h1>{title}</h1>{parts}<div class=ad>Buy {i}</div></body>")

    pages = [page(i, "small.example.com", story, f"Title {i}") for i in range(5)]
    pages += [page(i, "large.example.com", story, "Same") for i in range(10, 300)]
    pages += [page(i, "large.example.com", f"Another article, number {i}.", f"Title {i}") for i in range(300, 310)]
    got = {r.page_id: r.text for r in html_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Always here\nTitle {i}\n{story}" for i in range(5))
    assert all(got[i] == f"Same\n{story}" for i in range(10, 300))
    assert all(got[i] == f"Title {i}\nAnother article, number {i}." for i in range(300, 310))


def test_tokens_equal_the_library(spark, docs, texts, tokenizer):
    odd = ["it's <|endoftext|>x", "Σας ΣΑΣ", "été ½ \x1c\x85", "'tis 'll", "日本語 한국어 😀"]
    rows = _documents(spark, [*texts, *odd])
    counts = {r.doc_id: r for r in token_counts.count_tokens(rows).collect()}
    both = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(rows)).collect()}
    for i, text in enumerate([*texts, *odd]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert both[i].token_ids == ids
        assert both[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(ids), len((text or "").encode()))


def test_lexicon_keeps_words_and_shares_endings():
    words = {b"baking": [1], b"making": [2, 3], b"make": [4], b"a": [5], "über".encode(): [6]}
    compiled = lexicon.Lexicon(lexicon.compile_lexicon(words.items()))
    assert {w: compiled.get(w) for w in words} == words
    assert [compiled.get(w) for w in (b"", b"mak", b"makes", b"z")] == [None] * 4


def test_shards_are_equal_and_keep_copies_together(spark, docs, texts):
    rows = _documents(spark, [*texts, *(f"text {i} " * (i % 40) for i in range(3000)), *["same copy"] * 2500])
    got = sharding.shard_documents(rows, 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert got[got.doc_id.isin([4, 29, 30])]["shard"].nunique() == 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_label_model_learns_each_rules_accuracy():
    # Made-up votes of five rules of known accuracy on documents of known quality.
    pick = np.random.default_rng(6)
    good = pick.random(40_000) < 0.7
    right = {"good": np.array([0.95, 0.9, 0.97, 0.85, 0.92]), "bad": np.array([0.8, 0.6, 0.9, 0.5, 0.7])}
    chance = np.where(good[:, None], right["good"], 1 - right["bad"])
    votes = np.where(pick.random(chance.shape) < chance, 1, -1) * (pick.random(chance.shape) < 0.9)
    kinds, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = quality.fit_label_model(kinds, counts.astype(float))[which]
    assert abs(posterior.mean() - 0.7) < 0.03
    for rule, (of_good, of_bad) in enumerate(zip(right["good"], right["bad"])):
        voted = votes[:, rule] != 0
        keeps = votes[voted, rule] == 1
        assert abs(np.average(keeps, weights=posterior[voted]) - of_good) < 0.03
        assert abs(np.average(~keeps, weights=1 - posterior[voted]) - of_bad) < 0.05


def test_round_trip_digests_equal_the_library(spark, docs, texts, tokenizer):
    got = {r.doc_id: r for r in bpe.check_round_trips(docs).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.check_round_trips(docs.limit(0)).count() == 0
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_tries_are_followed_in_bounded_parts(monkeypatch):
    values = np.array(sorted({1 << a | 1 << b for a in range(64) for b in range(64)}), dtype=np.uint64)
    whole = simhash.join_tries(values, np.array([0, len(values)]), 2)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    parts = simhash.join_tries(values, np.array([0, len(values)]), 2)
    assert set(zip(*map(np.ndarray.tolist, whole))) == set(zip(*map(np.ndarray.tolist, parts))) and len(whole[0]) == len(parts[0])


@pytest.mark.parametrize("at_once", [1, 20, 30_000])
def test_leaving_out_connected_pairs_keeps_every_connection(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", at_once)
    pick = random.Random(5)
    values = sorted({1 << a | 1 << b for a in range(12) for b in range(12)} | {pick.getrandbits(64) for _ in range(30)})
    rows = pd.DataFrame({"fp": np.array(values, dtype=np.uint64).view(np.int64), "owner": range(len(values)), "key": 1, "pair": 0})
    links = pd.concat(simhash._links_of_groups(rows, 4))
    group = simhash.least_connected(len(values), links["src"].to_numpy(), links["dst"].to_numpy())
    whole = simhash.least_connected(len(values), *simhash.join_tries(
        np.array(values, dtype=np.uint64), np.array([0, len(values)]), 4))
    assert group.tolist() == whole.tolist() and len(links) < len(values)


def test_trees_find_what_strict_patterns_miss(spark):
    # Numbers and addresses are made up for the test.
    pick = random.Random(12)

    def phone():
        return f"({pick.randint(200, 999)}) {pick.randint(100, 999)}-{pick.randint(1000, 9999)}"

    texts = [f"call +1 {phone()} or write to ann{i}@mail.example.com" for i in range(40)]
    for few in (texts[:2], texts * 5):
        model = private_data.fit_span_model(_documents(spark, few))
        assert set(model.kinds) == set(private_data.KINDS)

        def found(text):
            return private_data.redact_text(text, model) or text

        phones = [found(f"call {phone()} today") for _ in range(50)]
        mails = [found(f"write to {name} {sign} example.com now") for name in ("ann", "b.lee7") for sign in ("(at)", "[at]")]
        assert sum("<PHONE>" in t for t in phones) >= 45
        assert all("<EMAIL>" in t for t in mails)
        for plain in ("order 48151623 of 2024-01-15", "in 1999 and 2001", "a total of 12,345,678", "meet (at) noon",
                      "on 15/03/2019 we met", "page 1234567890"):
            assert found(plain) == plain


def test_mix_meets_given_targets_and_keeps_given_topics(spark):
    rows = [(i, "word " * (1 + i % 7), ("en", "de", "fr")[i % 3], f"s{i % 2}", ("x", "y")[i % 5 > 0]) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, "word", "en", "s0", "x")], "doc_id long, text string, lang string, source string, topic string")
    targets = {"lang": {"en": 3, "de": 1}, "topic": {"x": 0.4, "y": 0.6}}
    mixed = mixing.mix_documents(docs, keep_share=0.3, targets=targets).cache()
    assert mixed.count() == 6001 and mixed.filter("lang = 'fr' and selected").count() == 0
    taken = mixed.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    for dimension, shares in targets.items():
        weights = dict(mixed.groupBy(dimension).agg(F.sum(F.col("n_tokens") * F.col("probability")) / taken).collect())
        for value, share in shares.items():
            assert weights[value] == pytest.approx(share / sum(shares.values()), abs=0.01)


@pytest.mark.parametrize("name", ["has-sidebar", "comments-open", "cookies-enabled", "navy-theme", "share-price", "ad"])
def test_class_names_of_the_page_hide_no_article(name):
    for page in (f"<body class='{name}'><article><p>Hello world</p></article></body>",
                 f"<body><main class='{name}'><p>Hello world</p></main></body>"):
        assert [b.text for b in html_tree.main_blocks(html_tree.parse_page(page))] == ["Hello world"]


def test_long_and_deep_pages_are_aligned_in_time(spark):
    deep = ["<div>" * 3000 + f"Story {i}" for i in range(5)]
    wide = ["".join(f"<p>{'same' if n % 2 else i} {n}</p>" for n in range(20_000)) for i in range(5)]
    unclosed = ["<div class='some long class name'>" * 20_000 + str(i) for i in range(5)]
    started = time.monotonic()
    for pages in (deep, wide, unclosed):
        html_text.induce_template(pages)
    assert time.monotonic() - started < 60
    assert len(html_text.induce_template(wide)) == 10_000


def test_template_goes_without_telling_tags(spark):
    # Made-up pages of one host; no tag or class name tells the template from the story.
    pages = [(i % 9, f"https://a.example.com/{i}", f"<div><p>All about tea</p><p>Story {i % 9} begins.</p><div><p>It goes on, {i % 9}.</p>"
                                               "<p>Read us daily</p></div></div><p>Made in Town</p>") for i in range(10)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = [tuple(r) for r in html_text.extract_pages(df).select("page_id", "text").collect()]
    assert sorted(got) == sorted((i % 9, f"Story {i % 9} begins.\nIt goes on, {i % 9}.") for i in range(10))
    assert html_text.extract_pages(df.limit(0)).count() == 0
