"""Prepare a corpus of documents for training: drop poor documents and near
duplicates, redact private data, mix the sources to their target weights and
encode what is left.

Each stage takes a session, the documents that the stage before it kept and
the folder of the stored tables.  ``run`` writes every stage's result under the
shared checkpoint folder, so a lost executor costs at most one stage's tasks.

    python corpus_pipeline.py TABLES_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.bpe import encode_documents
from careerlens.llm.mixing import sample_to_targets
from careerlens.llm.private_data import redact_documents
from careerlens.llm.quality import score_documents
from careerlens.llm.simhash import keep_one_per_group
from careerlens.llm.tables import load_documents, staged, unused_name
from careerlens.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose posterior quality is high enough.  Those without a
    ``doc_id`` stay if any of them is good."""
    kept = unused_name(docs, "kept_id")
    good = score_documents(docs).filter("kept").select(F.col("doc_id").alias(kept))
    return docs.join(good, docs["doc_id"].eqNullSafe(F.col(kept)), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return keep_one_per_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with private spans replaced by their kind."""
    return redact_documents(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample that meets the target weights of sources, languages and topics."""
    return sample_to_targets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    return encode_documents(docs).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("source mix", mix_to_targets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
