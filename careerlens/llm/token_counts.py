"""Token counts per document without shuffling any word.

Two tiers answer how many tokens a word has.  A compact hash table with the
frequent words of the vocabulary is built once and broadcast; its size is
bounded by the vocabulary.  Words it lacks go through the tokenizer's exact
merges, and each worker remembers what it has seen.

A null or empty text has zero tokens.  Texts are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents, read_tokenizer
from careerlens.llm.vocabulary import REMEMBERED_CHUNKS, WordCutter, split_chunks


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Tokens per frequent word; at most one entry per vocabulary entry."""
    cutter = WordCutter(tokenizer_json)
    return {word: len(cutter.merge(word)) for word in cutter.whole_words()}


class WordCounts(dict):
    """Tokens per word that the frequent table lacks: merged exactly, once."""

    def __init__(self, cutter: WordCutter):
        super().__init__()
        self.cutter = cutter

    def __missing__(self, word: str) -> int:
        count = self[word] = len(self.cutter.merge(word))
        return count


class ChunkCounts(dict):
    """Tokens per chunk, worked out at the first look."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__()
        self.cutter, self.frequent = WordCutter(tokenizer_json), frequent
        self.rare = WordCounts(self.cutter)

    def __missing__(self, chunk: bytes) -> int:
        text = chunk.decode("utf-8")
        if self.cutter.has_special(text):
            count = len(self.cutter.encode_whole(text))
        else:
            count = sum(self.frequent.get(w) or self.rare[w] for w in self.cutter.words(text))
        self[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
            self.rare.clear()
        return sum(map(self.__getitem__, split_chunks(text)))


@lru_cache(maxsize=1)
def _worker_counts(tokenizer_json: str, frequent: tuple) -> ChunkCounts:
    return ChunkCounts(tokenizer_json, dict(frequent))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Counts are those of the tokenizer file at ``tokenizer_path`` without
    added special tokens; special tokens written in a text count as one.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    tables = spark.sparkContext.broadcast((tokenizer_json, tuple(frequent_lengths(tokenizer_json).items())))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _worker_counts(*tables.value)
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every stored document."""
    return count_tokens(load_documents(spark, tables_dir), tokenizer_path)
