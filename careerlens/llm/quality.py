"""Document quality by weak supervision.

Nine rules look at a document's measurements and vote to keep it, to reject
it, or abstain.  No rule is trusted as such: expectation-maximisation over
the votes of the whole corpus estimates how often each rule votes either way
on good and on bad documents, and each document gets the posterior
probability of being good.  The votes of a corpus are summarised exactly by
the number of documents per combination of votes, at most 3**9 rows, so the
estimate costs one small aggregate whatever the number of documents.

Nulls and empty texts have no words, fail the length limit and are rejected.
Repeated documents each count.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from careerlens.llm.tables import load_documents, staged

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_marks", "n_exclaims", "n_distinct_words",
)
#: Share of the corpus's weight that the starting beliefs about rules have.
BELIEF_WEIGHT = 0.01
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = CAPITALS + CAPITALS.lower()
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, LETTERS)),
        len(raw) - len(raw.translate(None, CAPITALS)),
        len(raw) - len(raw.translate(None, MARKS)),
        text.count("!"),
        len(set(words)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 keep, -1 reject, 0 abstain."""

    def vote(keep: Column, reject: Column) -> Column:
        return F.when(reject, -1).when(keep, 1).otherwise(0)

    symbols, capitals = _share("n_symbols", "n_words"), _share("n_capitals", "n_letters")
    repeats, lines = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines")
    exclaims, distinct = _share("n_exclaims", "n_words"), _share("n_distinct_words", "n_words")
    length, marks = _share("word_chars", "n_words"), _share("n_marks", "word_chars")
    return {
        "few_symbols": vote(symbols < 0.02, symbols > 0.1),
        "few_marks": vote(marks < 0.05, marks > 0.1),
        "few_capitals": vote(capitals < 0.1, (capitals > 0.3) & (F.col("n_letters") >= 20)),
        "few_repeats": vote(repeats < 0.1, repeats > 0.3),
        "few_repeated_lines": vote(lines < 0.05, lines > 0.3),
        "few_exclaims": vote(exclaims < 0.05, exclaims > 0.2),
        "varied_words": vote(distinct > 0.5, distinct < 0.2),
        "usual_word_length": vote((length >= 3) & (length <= 10), (length < 2) | (length > 25)),
        "enough_words": vote(F.col("n_words") >= 100, F.col("n_words") < 20),
    }


def fit_label_model(votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The probability of being good for each row of votes, by
    expectation-maximisation.

    ``votes`` is (combinations, rules) of -1, 0, 1 and ``counts`` the
    documents per combination.  Given the hidden class, votes are taken as
    independent; an abstention says nothing.  Each rule starts from the belief
    that it rejects one good document in 200 and four bad ones in ten, held
    with the weight of ``BELIEF_WEIGHT`` of the corpus.  That names the two classes
    and leaves it to the votes how far each rule is to be trusted.
    """
    if not len(votes):
        return np.zeros(0)
    keeps, rejects = votes == 1, votes == -1
    good = np.where(rejects.any(1), 0.2, 0.9)
    total = counts.sum()
    held = BELIEF_WEIGHT * total
    while True:
        of_good, of_bad = counts * good, counts * (1 - good)
        accuracy = {}
        for name, weight, belief in (("good", of_good, 0.995), ("bad", of_bad, 0.6)):
            kept = weight @ keeps + belief * held
            accuracy[name] = kept / (kept + weight @ rejects + (1 - belief) * held)
        prior = (of_good.sum() + 1) / (total + 2)
        odds = np.log(prior / (1 - prior))
        odds = odds + keeps @ np.log(accuracy["good"] / accuracy["bad"])
        odds = odds + rejects @ np.log((1 - accuracy["good"]) / (1 - accuracy["bad"]))
        updated = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        change = counts @ np.abs(updated - good) / total
        good = updated
        if change < tolerance:
            return good


def score_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    min_probability: float = 0.5) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document with ``doc_id``, the measurements
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` percent of them in repeated three-word
    windows), ``kept`` and ``quality_probability``.
    """
    rules = rule_votes()
    code = F.concat_ws(",", *[v.cast("string") for v in rules.values()])
    measured = staged(
        docs.select("doc_id", _measure("text").alias("m")).select("doc_id", "m.*").withColumn("votes", code),
        "quality-measures")
    # At most 3**9 combinations of votes exist, whatever the corpus.
    seen = measured.groupBy("votes").count().collect()
    votes = np.array([[int(v) for v in r.votes.split(",")] for r in seen]).reshape(len(seen), len(rules))
    good = fit_label_model(votes, np.array([r["count"] for r in seen], dtype=float))
    posterior = docs.sparkSession.createDataFrame(
        [(r.votes, float(p)) for r, p in zip(seen, good)], "votes string, quality_probability double")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.join(F.broadcast(posterior), "votes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality_probability") >= min_probability)).alias("kept"),
        "quality_probability",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict for every stored document."""
    return score_documents(load_documents(spark, tables_dir))
