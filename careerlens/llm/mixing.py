"""Mix sources, languages and topics to target weights.

Documents are summed to cells, one per combination of source, language and
topic.  Iterative proportional fitting rakes the cells' token weights: each
dimension in turn is scaled so that its totals meet their targets, and no
cell may give more tokens than it has.  A cell's raked weight over its tokens
is the probability with which each of its documents is sampled, so the
sample's token totals meet the targets in expectation.

Cells stay in Spark, so the number of sources is not limited.  Null and
empty values of a dimension are one value, ``''``.  Documents without words
weigh nothing and get their cell's probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents, staged, unused_name

DIMENSIONS = ("source", "lang", "topic")
#: Words that name a topic; the topic with the most of them in a text wins.
TOPIC_WORDS = {
    "legal": "license|licence|copyright|warranty|liability",
    "software": "software|token|server|code|data",
    "business": "market|price|company|sales|invoice",
    "science": "theory|experiment|energy|species|research",
}


def topic_of(text: Column) -> Column:
    """A text's topic by its words; ``general`` without any, the first of ties."""
    counts = [F.struct(F.regexp_count(text, F.lit(rf"(?i)\b(?:{words})\b")).alias("n"), F.lit(-i).alias("order"),
                       F.lit(topic).alias("topic")) for i, (topic, words) in enumerate(TOPIC_WORDS.items())]
    best = F.greatest(*counts)
    return F.when(best["n"] > 0, best["topic"]).otherwise("general")


def smoothed_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target share per value: its share of all tokens to ``power``, scaled to one.

    A power of 1 keeps the shares, 0 makes all values equal.
    """
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    all_parts = totals.agg(F.sum("part")).first()[0] or 1.0
    return totals.select(dimension, (F.col("part") / all_parts).alias("target"))


def given_targets(spark: SparkSession, dimension: str, weights: Mapping[str, float]) -> DataFrame:
    """Target share per value from weights that need not sum to one."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"target weights of {dimension} must be positive: {dict(weights)}")
    return spark.createDataFrame([(value, w / total) for value, w in weights.items()], f"{dimension} string, target double")


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float, tolerance: float = 1e-3) -> DataFrame:
    """Add ``weight``: the tokens to take from each cell.

    ``cells`` has the dimensions and ``tokens``; ``targets`` has per dimension
    a frame of its values and their ``target`` share (values without one get
    nothing).  ``keep_share`` of all tokens are taken where the cells allow it.
    Rounds end when one moves less than ``tolerance`` of the sample between
    cells.  Totals may miss their targets then, where cells are used up.
    """
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep_share
    weighed = cells.withColumn("weight", F.col("tokens") * F.lit(float(keep_share)))
    target_of = {dimension: unused_name(cells, "target") for dimension in targets}
    for dimension, shares in targets.items():
        weighed = weighed.join(shares.withColumnRenamed("target", target_of[dimension]), dimension, "left")
    weighed = staged(weighed, "raked-cells")
    moved = float("inf")
    while total and moved >= tolerance * total:
        weighed = weighed.withColumn("before", F.col("weight"))
        for dimension, target in target_of.items():
            sums = weighed.groupBy(dimension).agg(F.sum("weight").alias("sum"))
            factor = F.coalesce(F.col(target) * total / F.nullif("sum", F.lit(0.0)), F.lit(0.0))
            # Each step reads the cells twice, so without a copy the plan would double with every dimension.
            weighed = staged(weighed.join(sums, dimension).withColumn(
                "weight", F.least(F.col("weight") * factor, F.col("tokens"))).drop("sum"), "raked-cells")
        moved = weighed.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        weighed = weighed.drop("before")
    return weighed.drop(*target_of.values())


def mix_documents(docs: DataFrame, keep_share: float = 0.7, power: float = 0.7, seed: int = 17,
                  dimensions: Sequence[str] = DIMENSIONS,
                  targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Each document's dimensions, tokens, sampling ``probability`` and ``selected``.

    ``targets`` gives weights per value for some dimensions, as in
    ``{"lang": {"en": 3, "de": 1}}``; values that it leaves out are not sampled.
    Other dimensions keep their shares, evened out by ``power``.

    ``docs`` needs ``doc_id``, ``text`` and the dimensions; a ``topic`` that it lacks
    comes from the text's words.  Documents without a ``doc_id`` share one draw, and
    an empty table gives an empty result.  Tokens are words.  Whether a document is
    selected depends on its ``doc_id`` and ``seed`` alone, so a repeated run
    takes the same documents.
    """
    labelled = docs.withColumn("topic", topic_of(F.col("text"))) if "topic" in {*dimensions} - {*docs.columns} else docs
    sized = staged(labelled.select(
        "doc_id", *[F.coalesce(F.col(d).cast("string"), F.lit("")).alias(d) for d in dimensions],
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"),
    ), "document-sizes")
    cells = staged(sized.groupBy(*dimensions).agg(F.sum("n_tokens").cast("double").alias("tokens")), "cells")
    given = targets or {}
    shares = {d: given_targets(docs.sparkSession, d, given[d]) if d in given else
              staged(smoothed_targets(cells, d, power), "targets") for d in dimensions}
    raked = rake(cells, shares, keep_share).select(
        *dimensions, F.coalesce(F.col("weight") / F.nullif("tokens", F.lit(0.0)), F.lit(keep_share)).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return sized.join(raked, list(dimensions)).select(
        "doc_id", *dimensions, "n_tokens", "probability", (draw < F.col("probability")).alias("selected"))


def sample_to_targets(docs: DataFrame, keep_share: float = 0.7, power: float = 0.7, seed: int = 17,
                      targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """The selected documents with all their columns; see ``mix_documents``."""
    taken = unused_name(docs, "taken_id")
    chosen = mix_documents(docs, keep_share, power, seed, targets=targets).filter("selected").select(
        F.col("doc_id").alias(taken))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(F.col(taken)), "left_semi")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and choice for every stored document."""
    return mix_documents(load_documents(spark, tables_dir))
