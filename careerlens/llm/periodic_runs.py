"""Stretches of a document that repeat themselves with a fixed period.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, which holds its smallest period at least twice and at least
``min_words`` words, and which no neighbouring word extends.  Text generated in
loops, broken pagination and copied boilerplate show up as runs.

Runs are found by seeds and diagonals.  Every run of period ``q`` matches itself
``q`` words later over at least half of ``min_words`` words, and over at least
``q`` words; so grams of that guaranteed overlap are indexed, and two places of a
document with equal grams are a seed on the diagonal of their lag.  A table of the
furthest word covered on each lag lets a diagonal be extended only once.  Longer
lags use longer grams, each made of two grams half as long; so a text with one
word a million times has no more seeds than words.

Work is proportional to the words, up to a logarithm.  Documents are independent,
so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents

#: Characters whose words are looked at together, a longer text aside.
PIECE = 2_000_000
FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _first_grams(codes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; equal only inside one
    document, and a value of its own where the document ends before."""
    spread, total = _mix(codes.astype(np.uint64) + np.uint64(1)), len(codes)
    grams = np.zeros(total, dtype=np.uint64)
    for i in range(min(size, total)):
        grams[: total - i] = grams[: total - i] * np.uint64(0x9E3779B97F4A7C15) + spread[i:]
    lengths = np.diff(bounds)
    grams = _mix(grams ^ _mix(np.repeat(np.arange(1, len(bounds), dtype=np.uint64) << np.uint64(32), lengths)))
    short = np.arange(total) + size > np.repeat(bounds[1:], lengths)
    grams[short] = np.flatnonzero(short)
    return grams


def _near_seeds(grams: np.ndarray, size: int, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags and places of all seeds with a lag under ``2 * size``."""
    for lag in range(1, min(2 * size, len(grams))):
        same = grams[:-lag] == grams[lag:]
        rest = max(min_words - lag, lag) - size  # the end of the overlap matches too
        at = np.flatnonzero(same[: max(len(same) - rest, 0)] & same[rest:])
        yield np.full(len(at), lag), at


def _far_seeds(at: np.ndarray, values: np.ndarray, grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags and places of seeds with a lag from ``size`` to ``2 * size - 1``.

    ``at`` are the places of repeated grams, sorted by ``values``, then place.
    A place whose gram also starts at most half a gram earlier lies inside a
    shorter period.  Two such places have equal words before them, so their
    diagonal starts elsewhere and one of a seed's places can be another one.
    """
    group = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    key = group * (len(grams) + 2 * size) + at
    leads = np.flatnonzero(np.diff(key, prepend=-size) > size // 2)
    lags, starts = [], []
    for low, high, later in ((size, 2 * size, True), (1 - 2 * size, 1 - size, False)):
        first, after = np.searchsorted(key, key[leads] + low), np.searchsorted(key, key[leads] + high)
        n = after - first
        own = np.repeat(at[leads], n)
        other = at[np.arange(n.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n)]
        starts.append(own if later else other)
        lags.append(np.abs(other - own))
    lag, start = np.concatenate(lags), np.concatenate(starts)
    rest = start + lag - size  # the last gram of the overlap's first lag words
    inside = rest + lag < len(grams)
    lag, start, rest = lag[inside], start[inside], rest[inside]
    square = grams[rest] == grams[rest + lag]
    return lag[square], start[square]


def _match_end(codes: np.ndarray, at: int, lag: int, end: int) -> int:
    """The first place from ``at`` on whose word differs from that ``lag`` later."""
    step = 32
    while at < end:
        upto = min(at + step, end)
        differ = codes[at:upto] != codes[at + lag: upto + lag]
        if differ.any():
            return at + int(differ.argmax())
        at, step = upto, 4 * step
    return end


def find_runs(codes: np.ndarray, bounds: np.ndarray, min_words: int = 12) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs, sorted by start, then period.

    ``codes`` has a number per word for several documents in a row, and
    ``bounds`` where each document starts, and the end.
    """
    size = (min_words + 1) // 2
    grams = _first_grams(codes, bounds, size)
    seeds = list(_near_seeds(grams, size, min_words))
    order = np.argsort(grams)
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    repeated = np.zeros(len(codes), dtype=bool)
    repeated[order[again]] = repeated[order[again + 1]] = True
    while 2 * size < len(codes):
        at = np.flatnonzero(repeated[:-size] & repeated[size:])
        if not len(at):
            break
        values = _mix(grams[at] * np.uint64(0x9E3779B97F4A7C15) + grams[at + size])
        order = np.lexsort((at, values))
        at, values = at[order], values[order]
        same = np.concatenate([[False], values[1:] == values[:-1], [False]])
        at, values = at[same[1:] | same[:-1]], values[same[1:] | same[:-1]]
        size *= 2
        grams, repeated = np.arange(len(codes), dtype=np.uint64), np.zeros(len(codes), dtype=bool)
        grams[at], repeated[at] = values, True
        seeds.append(_far_seeds(at, values, grams, size))
    if not seeds:
        return np.zeros((0, 3), dtype=np.int64)
    lags, starts = map(np.concatenate, zip(*seeds))
    order = np.lexsort((starts, lags))
    lags, starts = lags[order], starts[order]
    ends = bounds[np.searchsorted(bounds, starts, side="right")]
    covered: dict[int, int] = {}  # the furthest word covered on each lag
    known: dict[int, list[tuple[int, int]]] = defaultdict(list)  # periods and ends of the runs from a word on
    runs, i = [], 0
    while i < len(starts):
        lag, start = int(lags[i]), int(starts[i])
        if start < covered.get(lag, 0):
            # Go on behind what this lag has covered.
            i += int(np.searchsorted(starts[i: np.searchsorted(lags, lag, side="right")], covered[lag]))
            continue
        i += 1
        # A multiple of a run's period gives the same stretch again.
        end = next((e for period, e in known[start] if lag % period == 0 and e >= start + 2 * lag), None)
        if end is None:
            end = _match_end(codes, start, lag, int(ends[i - 1]) - lag) + lag
            runs.append((start, end - start, lag))
            known[start].append((lag, end))
        covered[lag] = end - lag
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, list[str]]]:
    """Ids and texts of neighbouring rows with a bounded total length, a longer text aside."""
    for rows in batches:
        texts = rows["text"].fillna("")
        for _, own in texts.groupby(texts.map(len).cumsum() // PIECE):
            yield rows["doc_id"][own.index], own.to_list()


def collapse_texts(texts: list[str], min_words: int) -> Iterator[tuple[int, list, str]]:
    """Word count, runs, and words outside repeats, for each of some texts."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = [text.encode("utf-8", "replace").split() for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    codes = np.fromiter((numbers[w] for own in words for w in own), np.int64, bounds[-1])
    runs = find_runs(codes, bounds, min_words) if len(codes) else np.zeros((0, 3), dtype=np.int64)
    owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, own in enumerate(words):
        found = runs[cuts[i]: cuts[i + 1]] - np.array([bounds[i], 0, 0])
        if len(found):
            start, length, period = found.T
            change = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            own = [w for w, repeats in zip(own, np.cumsum(change).tolist()) if not repeats]
        yield len(words[i]), found.tolist(), b" ".join(own).decode("utf-8")


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` per document.

    Words end at ASCII white space.  ``runs`` lists ``start`` (number of its
    first word, from 0), ``length`` and ``period`` of each run by start, then
    period.  ``collapsed`` keeps the words that no run holds after its first
    ``period`` words, joined by one space.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  A null or
    empty text has no words and no runs.  Rows that repeat a ``doc_id`` each
    give a row, and an empty table gives an empty result.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _pieces(batches):
            n_words, runs, collapsed = zip(*collapse_texts(texts, min_words))
            yield pd.DataFrame({"doc_id": ids, "n_words": n_words, "collapsed": collapsed, "runs": [
                [dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, FOUND)


def summarise_runs(found: DataFrame) -> DataFrame:
    """The longest run (then the first, then that of the smallest period) and
    digests of all runs and of the collapsed text, per document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periodic runs of every stored document."""
    return summarise_runs(find_periodic_runs(load_documents(spark, tables_dir)))
