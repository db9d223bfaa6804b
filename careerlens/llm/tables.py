"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.session import fresh_path
from careerlens.sources import load_table


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return load_table(spark, tables_dir, "documents")


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored web pages: ``page_id``, ``url``, ``html``."""
    return load_table(spark, tables_dir, "pages")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once under the shared checkpoint folder and read it back.

    The columnar copy cuts the lineage, keeps column pruning and survives the
    loss of executors.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that the frame does not have yet."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def pair_blocks(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """Add ``pair``, so that groups of ``key`` and ``pair`` are of bounded size.

    A group of up to ``most`` rows keeps one pair.  A larger one is cut into
    blocks by a hash of ``item`` and each row goes to every pair of blocks
    that its own is part of: any two rows of a group still meet, and no task
    has to hold a hot group.
    """
    hot = rows.groupBy(key).count().filter(F.col("count") > most).select(
        key, F.ceil(F.col("count") / most).cast("int").alias("n_blocks"))
    blocks = F.coalesce("n_blocks", F.lit(1))
    own = F.pmod(F.hash(item), blocks)
    return rows.join(hot, key, "left").select(
        *rows.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    ).select(*rows.columns, (F.least("own", "other") * F.lit(1 << 20).cast("long")
                             + F.greatest("own", "other")).alias("pair"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``keys`` so that no group is cut."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if len(rows):
            is_last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            rest = rows[is_last]
            if not is_last.all():
                yield rows[~is_last]
    if rest is not None:
        yield rest


def read_tokenizer(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, read on the driver.

    Without a path it is the file ``name`` in the folder that the environment
    variable ``TOKENIZER_DIR`` gives.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
