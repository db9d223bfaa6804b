"""Remove passages that repeat anywhere in a corpus, byte for byte.

Every string of ``length`` bytes that starts at two or more places counts as
repeated, and each byte it covers is removed.  Documents are described by
suffixes sampled by content (see ``suffixes``).  The index of suffixes is a
logarithmic family: a new batch is sorted and counted as a level of its own,
and merged with the level of equal size there is, that with the next, and so
on, so each entry is rewritten only as often as the index doubles.

Documents are then scanned against the merged levels.  A suffix that only
occurs with the same bytes is repeated as a whole.  Where equal anchors stand
in differing surroundings, one suffix of each kind is cut out and its strings
are compared one by one.  For very common anchors the strings are counted
instead, so no task gathers a group whole and work grows with the texts alone.

A null text counts as empty, and an empty table gives an empty result.  Rows that repeat a ``doc_id`` must repeat its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.suffixes import hash_strings, sample_suffixes
from careerlens.llm.tables import load_documents, staged, whole_groups

#: Differing surroundings of one anchor that one place compares.
BLOCK = 4096
#: Rows with one key that one task joins.
SHARE = 1000
SPANS = "doc_id long, first long, after long"


def document_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``anchor``, ``content``, ``start`` and ``strings`` of each sampled suffix."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):  # a batch's suffixes take more room than its texts
                part = rows.iloc[at: at + 500]
                found = [sample_suffixes((t or "").encode("utf-8", "replace"), length) for t in part["text"]]
                anchor, content, start, strings = map(np.concatenate, zip(*found))
                yield pd.DataFrame({
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                    "anchor": anchor.view(np.int64), "content": content.view(np.int64),
                    "start": start, "strings": strings})

    return docs.select("doc_id", "text").mapInPandas(
        sample, "doc_id long, anchor long, content long, start long, strings long")


def _join_counted(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row with the one entry that ``counted`` has for its keys, if any.

    ``copies`` tells how many rows have these keys.  The rows of very common
    keys are dealt over several tasks, each with a copy of the entry.
    """
    parts = F.ceil(F.col("copies") / SHARE)
    common = counted.filter(F.col("copies") > SHARE).select(*keys, parts.alias("parts"))
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn(
        "part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1)))).drop("parts")
    entries = counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(entries, [*keys, "part"]).drop("part", "copies")


class SuffixIndex:
    """Levels of counted suffixes whose sizes double."""

    def __init__(self):
        self.levels: dict[int, DataFrame] = {}

    @staticmethod
    def _merged(parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.groupBy("anchor").agg(
            F.sum("copies").alias("copies"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))

    def add(self, suffixes: DataFrame) -> None:
        """Add one batch, and merge levels of equal size."""
        parts = [suffixes.select("anchor", F.lit(1).cast("long").alias("copies"),
                                 F.col("content").alias("least"), F.col("content").alias("greatest"))]
        rank = 0
        while rank in self.levels:
            parts.append(self.levels.pop(rank))
            rank += 1
        self.levels[rank] = staged(self._merged(parts).sortWithinPartitions("anchor"), "suffix-level")

    def repeated(self) -> DataFrame:
        """Anchors that occur twice or more, and their ``copies``; ``uniform`` if always in the same bytes."""
        levels = list(self.levels.values())
        counted = levels[0] if len(levels) == 1 else self._merged(levels)
        return counted.filter(F.col("copies") > 1).select(
            "anchor", "copies", (F.col("least") == F.col("greatest")).alias("uniform"))


def _piece_strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in its document of every string of ``length`` bytes in some pieces."""
    hashes = [hash_strings(b, 0, len(b) - length + 1, length) for b in rows["piece"]]
    sizes = [len(h) for h in hashes]
    at = np.concatenate([np.arange(n) for n in sizes]) + np.repeat(rows["start"].to_numpy(), sizes)
    return np.concatenate(hashes), np.repeat(np.arange(len(rows)), sizes), at


def _spans_of(again: np.ndarray, row: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> pd.DataFrame:
    """One span for neighbouring repeated strings of a piece."""
    begins = again & ~np.concatenate([[False], again[:-1] & (row[1:] == row[:-1])])
    ends = again & ~np.concatenate([again[1:] & (row[1:] == row[:-1]), [False]])
    return pd.DataFrame({"doc_id": docs[row[begins]], "first": at[begins], "after": at[ends] + length})


def _compare_strings(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of the strings that two or more pieces with one anchor share.

    The pieces of an anchor with up to ``BLOCK`` of them are compared in one
    place.  For more common anchors each string is counted on its own by its
    hash, with a partial aggregate, so work grows with the pieces and none are paired.
    """
    hot = staged(pieces.groupBy("anchor").count().filter(F.col("count") > BLOCK).select("anchor"), "hot-anchors")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["anchor"]):
            hashes, row, at = _piece_strings(rows, length)
            _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            yield _spans_of(counts[inverse] > 1, row, at, rows["doc_id"].to_numpy(), length)

    few = pieces.join(hot, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").select(
        "doc_id", "anchor", "start", "piece").mapInPandas(compare, SPANS)

    def list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):  # a piece has some hundred strings
                part = rows.iloc[at: at + 500]
                hashes, row, place = _piece_strings(part, length)
                yield pd.DataFrame({"string": hashes.view(np.int64), "doc_id": part["doc_id"].to_numpy()[row], "first": place})

    strings = staged(pieces.join(hot, "anchor", "left_semi").select("doc_id", "start", "piece").mapInPandas(
        list_strings, "string long, doc_id long, first long"), "hot-strings")
    common = staged(strings.groupBy("string").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "common-strings")
    return few.union(_join_counted(strings, common, ["string"]).select(
        "doc_id", "first", (F.col("first") + length).alias("after")))


def repeated_spans(docs: DataFrame, length: int, batches: int = 2) -> DataFrame:
    """``doc_id``, ``first`` and ``after``: byte ranges covered by repeated strings."""
    index = SuffixIndex()
    for batch in range(batches):
        part = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        index.add(document_suffixes(part, length))
    found = staged(_join_counted(document_suffixes(docs, length), index.repeated(), ["anchor"]), "repeated-suffixes")
    span = ["doc_id", F.col("start").alias("first"), (F.col("start") + F.col("strings") + length - 1).alias("after")]
    mixed = found.filter(~F.col("uniform"))
    kinds = staged(mixed.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "strings")).alias("model")), "suffix-kinds")
    again = _join_counted(mixed, kinds.filter(F.col("copies") > 1).drop("model"), ["anchor", "content"])
    wanted = kinds.groupBy("model.doc_id").agg(F.collect_list(F.struct(
        "anchor", "content", F.col("model.start").alias("start"), F.col("model.strings").alias("strings"))).alias("cuts"))
    # The same left join from the same columns as when the texts are cut, so
    # that Spark shuffles the texts once for both.
    cuts = docs.select("doc_id", "text").join(wanted, "doc_id", "left").select(
        "doc_id", F.encode("text", "utf-8").alias("raw"), F.explode("cuts").alias("cut"))
    pieces = cuts.select("doc_id", "cut.anchor", "cut.content", "cut.start", F.substring(
        "raw", (F.col("cut.start") + 1).cast("int"), (F.col("cut.strings") + length - 1).cast("int")).alias("piece"))
    return found.filter("uniform").select(*span).union(again.select(*span)).union(_compare_strings(pieces, length))


def cut_spans(text: str | None, spans: list) -> tuple[bytes, int, int]:
    """A text's bytes without the spans, and how many bytes and runs went."""
    raw = (text or "").encode("utf-8", "replace")
    kept, at, removed, runs = [], 0, 0, 0
    for first, after in sorted(spans):
        if first > at or not runs:
            kept.append(raw[at:first])
            runs += 1
            removed += after - first
            at = after
        elif after > at:
            removed += after - at
            at = after
    return b"".join([*kept, raw[at:]]), removed, runs


def remove_repeats(docs: DataFrame, length: int = 400, batches: int = 2) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) per document.

    ``kept`` may cut a character in two, as passages are compared by bytes.
    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [cut_spans(t, [] if s is None else [(x["first"], x["after"]) for x in s]) for t, s in zip(texts, spans)]
        return pd.DataFrame({"n_removed": [f[1] for f in found], "n_spans": [f[2] for f in found],
                             "kept": [f[0] for f in found]})

    spans = repeated_spans(docs, length, batches).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "after")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 400 bytes take from every stored document."""
    return remove_repeats(load_documents(spark, tables_dir)).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")
