"""People with nearly the same set of job titles.

Comparing every pair of people is quadratic.  Two small sets that are alike differ in
one title only, so a set's hash is looked up among those of other sets less one
title, which finds exactly these pairs.  Larger sets get ``bands * rows`` MinHash
values; those that agree on all ``rows`` values of any band become candidates (a
join on the band key).  For Jaccard similarity J that happens with probability
``1 - (1 - J**rows)**bands`` -- above 0.999 at J = 0.8 with the defaults.
Every candidate is then checked with its exact Jaccard, so no reported
pair is wrong.

People with equal title sets share one career.  Careers are compared, not
people, so a career that thousands follow is hashed once and meets each other
career once; its people are paired only in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.session import ensure_checkpoint_dir

BANDS = 44
ROWS = 8


def title_sets(jobs: DataFrame, min_titles: int = 3) -> DataFrame:
    """(id, titles): distinct non-null titles per non-null id, for ids with
    at least ``min_titles`` of them.  Sets are bounded by the title
    vocabulary, even for an id shared by many people."""
    pairs = jobs.filter(F.col("id").isNotNull() & F.col("title").isNotNull()).select("id", "title").distinct()
    return (
        pairs.groupBy("id").agg(F.array_sort(F.collect_list("title")).alias("titles"))
        .filter(F.size("titles") >= min_titles)
    )


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, band, bucket): one bucket hash per band of the MinHash signature."""
    k = bands * rows
    seeds = F.sequence(F.lit(0), F.lit(k - 1))
    # The j-th hash of a title is xxhash64(j, title); the signature takes the
    # minimum over the set, element by element.
    signature = F.aggregate(
        "titles",
        F.array_repeat(F.lit(None).cast("long"), k),
        lambda acc, t: F.transform(
            seeds, lambda j: F.least(F.element_at(acc, j + 1), F.xxhash64(j, t))),
    )
    signed = sets.select("id", signature.alias("sig"))
    banded = signed.select(
        "id",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)),
        )).alias("band", "bucket"),
    )
    return banded


def one_title_apart(sets: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b): sets of which one has all titles of the other and one more, for
    sizes at which no other sets reach the threshold.  Needs a threshold below 1."""
    # Sets of n and n + 1 titles have a Jaccard of n / (n + 1).
    fewest, most = (k * threshold / (1 - threshold) for k in (1, 2))
    n = F.size("titles")
    whole = sets.filter(n.between(fewest - 1e-6, most + 1e-6)).select(F.col("id").alias("one"), F.xxhash64("titles").alias("key"))
    less = sets.filter(n.between(fewest + 1 - 1e-6, most + 1 + 1e-6)).select(F.col("id").alias("other"), F.explode(
        F.transform("titles", lambda t: F.xxhash64(F.filter("titles", lambda u: u != t)))).alias("key"))
    return whole.join(less, "key").select(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b"))


def similar_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (id_a < id_b) of different ``titles`` whose Jaccard is at least
    ``threshold``, with the exact Jaccard."""
    if threshold < 1:
        few = one_title_apart(sets, threshold)
        # Sets that differ in two titles or more are at least this large.
        b = minhash_bands(sets.filter(F.size("titles") >= 2 * threshold / (1 - threshold) - 1e-6), bands, rows)
    else:
        few, b = None, minhash_bands(sets, bands, rows)
    cand = (
        b.alias("a").join(b.alias("b"), ["band", "bucket"])
        .filter(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
    )
    cand = (cand if few is None else cand.unionByName(few)).distinct()
    sa = sets.select(F.col("id").alias("id_a"), F.col("titles").alias("ta"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("titles").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    scored = cand.join(sa, "id_a").join(sb, "id_b").select(
        "id_a", "id_b", (inter.cast("double") / union.cast("double")).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= threshold)


def similar_career_pairs(jobs: DataFrame, threshold: float = 0.8, min_titles: int = 3) -> DataFrame:
    """People whose sets of job titles are nearly the same."""
    ensure_checkpoint_dir(jobs.sparkSession)
    people = title_sets(jobs, min_titles).withColumn("career", F.sha2(F.to_json("titles"), 256)).checkpoint()
    careers = people.groupBy("career").agg(F.first("titles").alias("titles"), F.count("*").alias("n_people"))
    same = careers.filter("n_people > 1").select(F.col("career").alias("id_a"), F.col("career").alias("id_b"), F.lit(1.0).alias("jaccard"))
    alike = similar_pairs(careers.select(F.col("career").alias("id"), "titles"), threshold).unionByName(same)
    one, other = (people.select(F.col("career").alias(f"id_{side}"), F.col("id").alias(side)) for side in "ab")
    # People of one career meet twice, those of two careers once, in any order.
    return alike.join(one, "id_a").join(other, "id_b").filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b"))
    ).select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard")
