"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor and one of its positives (rows of its label that score best
against it), hard negatives are rows of other labels whose score comes close to
the positive's without passing it.  Scores are inner products.

Rows are packed by sort-tile-recursive into an R-tree.  The bounding box of a
node gives the least and the greatest inner product that its rows can have with
a query, one coordinate at a time.  A search takes the most promising node first
and prunes nodes outside the score window, or strictly below the query's k-th
find; equal scores stay, since the smaller id comes first.

Queries and rows are cut into blocks that meet on a grid of tasks.  A task holds one
block of queries and one Arrow batch of rows as a tree at a time, so its memory is
bounded, and a query's finds so far prune the trees that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import staged

#: Rows of a leaf, and children of a node above.
LEAF = 512
FANOUT = 8
#: Queries that a task holds at once.
QUERY_BLOCK = 16_384
#: Rows that one block of queries passes in a task: at least, to be worth a task, and at most.
FEWEST_ROWS, MOST_ROWS = 4096, 1 << 20


def pack_tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Leaves of up to ``LEAF`` neighbouring rows, by sort-tile-recursive: sort
    by one coordinate, cut into slabs, and pack each by the next coordinate."""
    pages, left = ceil(len(rows) / LEAF), vectors.shape[1] - axis
    if pages <= 1 or not left:
        return [rows[i: i + LEAF] for i in range(0, len(rows), LEAF)]
    slab = LEAF * ceil(pages / ceil(round(pages ** (1 / left), 9)))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    return [leaf for i in range(0, len(rows), slab) for leaf in pack_tiles(vectors, rows[i: i + slab], axis + 1)]


class BoxTree:
    """An R-tree over rows with an id, a label and a vector each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves = pack_tiles(vectors, np.arange(len(vectors)))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.concatenate([[0], np.cumsum([len(leaf) for leaf in leaves])])
        #: From the leaves up: where each node's parts start, and the least and greatest coordinates.
        self.levels = [(starts, np.minimum.reduceat(self.vectors, starts[:-1]),
                        np.maximum.reduceat(self.vectors, starts[:-1]))]
        while len(self.levels[-1][1]) > 1:
            _, low, high = self.levels[-1]
            starts = np.append(np.arange(0, len(low), FANOUT), len(low))
            self.levels.append((starts, np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])))

    def search(self, vector: np.ndarray, fits_label: np.ndarray, own_id: int, least: float, most: float,
               best: list[tuple[float, int]], k: int) -> None:
        """Update ``best``, the first ``k`` of ``(-score, id)``, with rows other
        than ``own_id`` that ``fits_label`` marks, with scores from ``least`` to ``most``."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        queue = [(-inf, len(self.levels) - 1, 0)]
        while queue:
            bound, level, node = heappop(queue)
            kth = -best[-1][0] if len(best) == k else -inf
            if -bound < kth:
                return
            starts = self.levels[level][0]
            part = slice(starts[node], starts[node + 1])
            if level:
                _, low, high = self.levels[level - 1]
                # Rounding must not prune a row on the edge of its box.
                greatest, smallest = high[part] @ up + low[part] @ down, low[part] @ up + high[part] @ down
                slack = 1e-9 * (np.abs(greatest) + np.abs(smallest))
                for i in np.flatnonzero((greatest + slack >= max(least, kth)) & (smallest - slack <= most)):
                    heappush(queue, (-min(greatest[i] + slack[i], most), level - 1, starts[node] + int(i)))
                continue
            scores = self.vectors[part] @ vector
            found = np.flatnonzero(fits_label[part] & (scores >= max(least, kth)) & (scores <= most)
                                   & (self.ids[part] != own_id))
            if len(found):
                ids = self.ids[part][found]
                first = np.lexsort((ids, -scores[found]))[:k]
                best[:] = sorted([*best, *zip((-scores[found][first]).tolist(), ids[first].tolist())])[:k]


def _matrix(vectors: pd.Series, scale: float | None) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows if scale is None else np.floor(scale * rows)


def _trees(rows: pd.DataFrame, scale: float | None) -> dict[int, BoxTree]:
    """A tree for each length of vector; others can't be compared."""
    return {size: BoxTree(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], scale))
            for size, part in rows.groupby(rows["vector"].map(len))}


def best_scores(queries: DataFrame, rows: DataFrame, same_label: bool, k: int, scale: float | None) -> DataFrame:
    """The first ``k`` rows for each query, by score, then id.

    ``queries`` has ``vec_id``, ``label``, ``vector``, ``least`` and ``most`` (score
    window) and ``query``, a number of its own; ``rows`` has ``vec_id``, ``label`` and
    ``vector``.  Returns ``query``, ``found_id``, ``score`` and ``place`` (from 1).
    """
    n_queries, n_rows = queries.count(), rows.count()
    spark = queries.sparkSession
    blocks = max(1, ceil(n_queries / QUERY_BLOCK))
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    stripes = max(1, ceil(n_rows / MOST_ROWS), min(ceil(wanted / blocks), ceil(n_rows / FEWEST_ROWS)))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (("query", "long"), ("least", "double"), ("most", "double"))]
    block, stripe = F.pmod(F.xxhash64("query"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(stripes))
    both = queries.select("vec_id", "label", "vector", "query", "least", "most", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(stripes - 1)), lambda s: block * stripes + s)).alias("cell")).union(
        rows.select("vec_id", "label", "vector", *empty, F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * stripes + stripe)).alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, asked = None, []

        def finds() -> pd.DataFrame:
            return pd.DataFrame([(q, found, -score) for q, *_, best in asked for score, found in best],
                                columns=["query", "found_id", "score"])

        for batch in batches:
            for own, part in batch.groupby("cell"):
                if own != cell:
                    yield finds()
                    cell, asked = own, []
                new = part[part["query"].notna()]
                if len(new):
                    asked += [(int(q), i, label, _matrix(pd.Series([v]), scale)[0], least, most, [])
                              for q, i, label, v, least, most in new[
                                  ["query", "vec_id", "label", "vector", "least", "most"]].itertuples(index=False)]
                passing = part[part["query"].isna()]
                trees = _trees(passing, scale) if len(passing) else {}
                fits = {(size, label): (tree.labels == label) == same_label
                        for size, tree in trees.items() for label in {a[2] for a in asked}}
                for _, own_id, label, vector, least, most, best in asked:
                    if tree := trees.get(len(vector)):
                        tree.search(vector, fits[len(vector), label], own_id, least, most, best, k)
        yield finds()

    found = both.repartition(blocks * stripes, "cell").sortWithinPartitions(
        "cell", F.col("query").isNull()).mapInPandas(search, "query long, found_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("place", place).filter(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
                        min_percent: float = 80, max_percent: float = 100, scale: float | None = None,
                        vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score`` (double): the first ``n_negatives`` negatives for each
    anchor and each of its first ``n_positives`` positives.

    ``rows`` needs ``vec_id`` (integer, its own for each row), ``label`` and the
    column ``vector``; other columns are ignored.  ``anchors`` holds the ``vec_id`` of
    the rows to mine for.  A negative scores from ``min_percent`` to ``max_percent``
    percent of the positive's score, so a positive with a score below zero has
    none.  Ties go to the smaller ``vec_id``.  With ``scale`` each component becomes
    ``floor(scale * component)``, which makes scores whole numbers and exact.

    Rows without a label or vector, or with a null or non-finite component,
    take no part, and vectors of different length don't meet.  An empty table or no anchors
    give an empty result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = staged(rows.filter(F.col("label").isNotNull() & (F.size(vector) > 0) & finite).select(
        "vec_id", "label", F.col(vector).alias("vector")), "mined-vectors")
    asked = staged(usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    everything = {"least": F.lit(-inf), "most": F.lit(inf)}
    positives = staged(best_scores(asked.withColumns({"query": F.col("vec_id"), **everything}), usable, True,
                                   n_positives, scale), "positives")
    # A positive's number among those of its anchor tells the queries apart.
    query = F.col("query") * n_positives + F.col("place") - 1
    windows = positives.select(F.col("query").alias("vec_id"), query.alias("query"), (
        F.col("score") * min_percent / 100).alias("least"), (F.col("score") * max_percent / 100).alias("most"))
    negatives = best_scores(asked.join(windows, "vec_id"), usable, False, n_negatives, scale)
    return positives.select(F.col("query").alias("anchor_id"), F.col("found_id").alias("positive_id"),
                            F.col("score").alias("positive_score"), query.alias("query")).join(
        negatives, "query").select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
