"""Byte-pair encoding and decoding of whole documents.

Frequent words are compiled, with their ids, into a minimal acyclic automaton
that every worker maps into memory; its size is bounded by the vocabulary.
Words it lacks are merged exactly by the tokenizer's own rules.  Ids and
decoded texts equal those of the ``tokenizers`` library.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.lexicon import Lexicon, compile_lexicon
from careerlens.llm.tables import load_documents, read_tokenizer
from careerlens.llm.vocabulary import REMEMBERED_CHUNKS, WordCutter, split_chunks


def frequent_words(tokenizer_json: str) -> bytes:
    """The compiled lexicon of the words that the vocabulary holds whole."""
    cutter = WordCutter(tokenizer_json)
    return compile_lexicon((word.encode("utf-8"), cutter.merge(word)) for word in cutter.whole_words())


class WordIds(dict):
    """Token ids per word: from the lexicon, or else merged exactly."""

    def __init__(self, cutter: WordCutter, compiled: bytes):
        super().__init__()
        self.cutter, self.lexicon = cutter, Lexicon(compiled)

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = tuple(self.lexicon.get(word.encode("utf-8")) or self.cutter.merge(word))
        return ids


class ChunkIds(dict):
    """Token ids per chunk, worked out at the first look."""

    def __init__(self, tokenizer_json: str, compiled: bytes):
        super().__init__()
        self.cutter = WordCutter(tokenizer_json)
        self.word_ids = WordIds(self.cutter, compiled)

    def __missing__(self, chunk: bytes) -> tuple[int, ...]:
        text = chunk.decode("utf-8")
        if self.cutter.has_special(text):
            ids = tuple(self.cutter.encode_whole(text))
        else:
            words = [self.word_ids[w] for w in self.cutter.words(text)]
            # A chunk of one word shares that word's ids, which saves memory.
            ids = words[0] if len(words) == 1 else tuple(chain.from_iterable(words))
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
            self.word_ids.clear()
        return list(chain.from_iterable(map(self.__getitem__, split_chunks(text))))


class Codec:
    """Encodes and decodes texts as the tokenizer does."""

    def __init__(self, tokenizer_json: str, compiled: bytes):
        self.ids = ChunkIds(tokenizer_json, compiled)
        self.tokenizer = self.ids.cutter.tokenizer
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, text: str | None) -> list[int]:
        return self.ids.encode(text)

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def _worker_codec(tokenizer_json: str, compiled: bytes) -> Codec:
    return Codec(tokenizer_json, compiled)


def _shared_tables(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """The tokenizer and its lexicon for all workers; both as large as the vocabulary."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    return spark.sparkContext.broadcast((tokenizer_json, frequent_words(tokenizer_json)))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, output: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as column ``output`` (array of int).

    All columns of ``docs`` are kept; one already named ``output`` is replaced.
    An empty table gives an empty result.
    """
    tables = _shared_tables(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _worker_codec(*tables.value)
        for texts in batches:
            # One flat array of ids takes a fraction of a list's memory per text.
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                ids.extend(codec.encode(text.as_py()))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(np.array(ends)), pa.array(np.array(ids)))

    return docs.withColumn(output, encode("text"))


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None, ids: str = "token_ids",
                     output: str = "decoded") -> DataFrame:
    """Add the text that column ``ids`` decodes to, special tokens included; null ids give an empty text."""
    tables = _shared_tables(encoded.sparkSession, tokenizer_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _worker_codec(*tables.value)
        for rows in batches:
            yield pd.Series(["" if row is None else codec.decode(row.tolist()) for row in rows], dtype=object)

    return encoded.withColumn(output, decode(ids))


def check_round_trips(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids (decimal, one space
    between) and of the text that they decode to.

    Texts are encoded and decoded in one step, so neither ids nor decoded
    texts leave the worker.  ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored, and an empty table gives an empty result.
    """
    tables = _shared_tables(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _worker_codec(*tables.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text)
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("digests")).select("doc_id", "digests.*")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per stored document."""
    return check_round_trips(load_documents(spark, tables_dir), tokenizer_path)
