"""Near-duplicate embeddings by p-stable hashing.

Two vectors of one label are linked if their cosine is at least ``min_cosine``.
On unit vectors that is a Euclidean distance, which random projections with
normally distributed directions keep: a table cuts ``PROJECTIONS`` of them into
steps of ``STEP`` and vectors in the same cell of all of them share a bucket.
Members of a bucket are compared by their exact cosine in double precision.

With ``TABLES`` tables a pair at exactly 0.98 is missed about once in 1,300 times,
and closer pairs far less often (at 0.99 about once in 100,000 times).

Equal vectors are one class from the start, however many there are.  Buckets of
more than ``BLOCK`` classes are cut into blocks, and every pair of blocks is
compared as one matrix product; only counts and a spanning set of links leave it.
A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from careerlens.llm.simhash import least_connected
from careerlens.llm.tables import staged, whole_groups
from careerlens.operators.graph import connected_components
from careerlens.sources import load_table

TABLES = 24
PROJECTIONS = 12
STEP = 1.5
#: Classes of a bucket that are compared at once with as many others.
BLOCK = 1024
SEED = 5


def has_direction(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, usable) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_vectors(vectors: pd.Series) -> np.ndarray:
    """The cell of each vector in each table, as a (vectors, tables) array of hashes."""
    cells = np.zeros((len(vectors), TABLES), dtype=np.uint64)
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        pick = np.random.default_rng([SEED, int(size)])
        directions = pick.normal(size=(int(size), TABLES * PROJECTIONS))
        offsets = pick.uniform(0, STEP, TABLES * PROJECTIONS)
        steps = np.floor((unit_rows(vectors.iloc[own]) @ directions + offsets) / STEP).astype(np.int64)
        factors = pick.integers(0, 1 << 63, (TABLES, PROJECTIONS), dtype=np.int64).astype(np.uint64) * np.uint64(2)
        steps = steps.view(np.uint64).reshape(-1, TABLES, PROJECTIONS)
        cells[own] = (steps * (factors + np.uint64(1))).sum(axis=2, dtype=np.uint64) ^ np.uint64(size)
    return cells


@F.pandas_udf(ArrayType(LongType()))
def _cells(vectors: pd.Series) -> pd.Series:
    return pd.Series(list(hash_vectors(vectors).view(np.int64)), dtype=object)


def _compare_buckets(rows: pd.DataFrame, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Linked vectors per class, and links that connect what belongs together,
    for whole buckets sorted by ``bucket`` and ``pair``."""
    sizes = rows["vector"].map(len)
    if sizes.nunique() > 1:  # zeros at the end change no cosine
        rows = rows.assign(vector=[np.pad(v, (0, sizes.max() - len(v))) for v in rows["vector"]])
    units, all_cells = unit_rows(rows["vector"]), np.stack(rows["cells"].to_list())
    bucket, pair, table, all_blocks, all_copies, owners = (
        rows[c].to_numpy() for c in ("bucket", "pair", "table", "block", "copies", "owner"))
    edges = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(pair) != 0)) + 1
    for first, after in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
        if after - first == 1:
            continue
        own = slice(first, after)
        near = np.triu(units[own] @ units[own].T >= min_cosine, 1)
        if not near.any():
            continue
        cells, copies, owner, block = all_cells[own], all_copies[own], owners[own], all_blocks[own]
        for earlier in range(table[first]):
            near &= cells[:, None, earlier] != cells[None, :, earlier]
        if pair[first] >> 32 != pair[first] & 0xFFFFFFFF:
            near &= block[:, None] != block[None, :]  # a block alone meets itself elsewhere
        left, right = near.nonzero()
        linked = np.bincount(left, copies[right], len(near)) + np.bincount(right, copies[left], len(near))
        some = np.flatnonzero(linked)
        yield pd.DataFrame({"owner": owner[some], "other": owner[least_connected(len(near), left, right)[some]],
                            "linked": linked[some].astype(np.int64)})


def link_classes(classes: DataFrame, min_cosine: float) -> DataFrame:
    """``owner``, ``other`` and ``linked``: how many vectors a class is linked to,
    over several rows, and which class it is connected to.

    ``classes`` has distinct vectors: ``owner``, ``label``, ``vector``, ``copies``.
    """
    hashed = staged(classes.withColumn("cells", _cells("vector")), "vector-cells")
    placed = hashed.select("owner", "label", F.posexplode("cells").alias("table", "cell")).select(
        "owner", "table", F.xxhash64("label", "table", "cell").alias("bucket"))
    shared = placed.groupBy("bucket").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("owner"), blocks)
    # Vectors travel only for buckets that others share.
    met = placed.join(shared, "bucket").select(
        "owner", "table", "bucket", own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"),
    ).withColumn("pair", F.shiftleft(F.least("block", "with").cast("long"), 32) + F.greatest("block", "with"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["bucket", "pair"]):
            yield from _compare_buckets(rows, min_cosine)

    return met.drop("with").join(hashed.drop("label"), "owner").repartition("bucket", "pair").sortWithinPartitions(
        "bucket", "pair").mapInPandas(compare, "owner long, other long, linked long")


def group_vectors(vectors: DataFrame, min_cosine: float = 0.98, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    ``n_links`` counts the other vectors with the same label and a cosine of at
    least ``min_cosine``; ``component_id`` is the smallest ``vec_id`` that links
    lead to, its own included, and ``kept`` marks it.

    ``vectors`` needs ``vec_id`` (integer), ``label`` and the column ``vector``;
    other columns are ignored.  Vectors without a label, null, empty or zero ones
    and those with a null or non-finite component link with nothing, nor do vectors of
    different length.  Rows that repeat a ``vec_id`` count each; an empty table
    gives an empty result.
    """
    usable = F.col("label").isNotNull() & has_direction(vector)
    digest = [F.when(usable, F.xxhash64(F.lit(i), "label", vector)).alias(f"digest_{i}") for i in range(2)]
    rows = vectors.select("vec_id", "label", F.col(vector).alias("vector"), *digest)
    keys = ["digest_0", "digest_1"]
    classes = staged(rows.dropna(subset=keys).groupBy(*keys).agg(
        F.min("vec_id").alias("owner"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector")), "vector-classes")
    links = staged(link_classes(classes.drop(*keys), min_cosine), "vector-links")
    groups = connected_components(links.select(F.col("owner").alias("src"), F.col("other").alias("dst")))
    found = classes.select(*keys, "owner", "copies").join(
        links.groupBy("owner").agg(F.sum("linked").alias("linked")), "owner", "left").join(
        groups.withColumnRenamed("node", "owner"), "owner", "left").select(
        *keys, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "owner").alias("component_id"))
    return rows.select("vec_id", *keys).join(found, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return group_vectors(load_table(spark, tables_dir, "embeddings"))
