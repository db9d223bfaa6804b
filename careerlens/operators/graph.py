"""Graph analytics over the title transition graph, as iterative DataFrame
jobs: PageRank by power iteration and connected components by alternating
star contractions.

Each iteration is a join of the edge list with the current node values and
a grouped aggregate.  Node values are cut from their lineage with
``checkpoint()`` (a reliable checkpoint in the shared checkpoint folder)
every few iterations, so plans stay small and a lost executor only costs
the iterations since the last checkpoint.  Convergence tests are one-row
aggregates; nothing but a scalar reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.session import ensure_checkpoint_dir


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, check_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph.

    ``edges`` has columns ``src``, ``dst``, ``weight`` (self-loops allowed).
    Nodes are every ``src`` and ``dst``.  Rank mass of nodes without
    out-edges is spread evenly over all nodes.  That only scales all ranks
    alike, so the steps iterate ``x_b = 1/N + d * sum_a x_a w_ab / W_a`` and the
    result is scaled to sum to 1.  Steps end when ``check_every`` of them change
    the ranks by less than ``tol`` in total; with a damping under 1, which is
    required, they always do.  Returns ``node``, ``rank``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be in [0, 1): {damping}")
    ensure_checkpoint_dir(edges.sparkSession)
    agg_edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")).checkpoint()
    out_w = agg_edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    probs = agg_edges.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    nodes = probs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().checkpoint()
    n = nodes.count()
    base = nodes.select("node", F.lit(1.0 / max(n, 1)).alias("rank"))
    ranks, change = base, float("inf") if n else 0.0
    while change >= tol:
        previous = ranks
        for _ in range(check_every):
            received = probs.join(ranks.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("rank"))
            ranks = received.union(base).groupBy("node").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        # No rank ever shrinks here, so the sums tell the whole change.
        total, before = (r.agg(F.sum("rank")).first()[0] for r in (ranks, previous))
        change = (total - before) / total
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("hub"), F.least("src", "m").alias("m"))
    return (
        both.filter(F.col("dst") > F.col("src")).join(least, F.col("src") == F.col("hub"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of those neighbours."""
    least = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = edges.join(least.withColumnRenamed("src", "hub"), F.col("src") == F.col("hub")).filter(
        F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return least.select("src", F.col("m").alias("dst")).union(moved).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Count and order-free checksums of a set of edges."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
        F.sum(F.hash("src", "dst").cast("long"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has ``src`` and ``dst`` (comparable node values; direction
    ignored; a self-loop only names its node, a null end links nothing).
    Returns ``node`` and ``component`` = the least node of its component.

    Alternates large-star and small-star steps until a pair of steps changes
    no edge.  Every component is then a star around its least node; long
    chains need a number of rounds that grows with the logarithm of their
    length.  There is no cap on the rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select("src", "dst").dropna().distinct().checkpoint()
    links = given.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    before = _edge_digest(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _edge_digest(links)
        if after == before:
            break
        before = after
    nodes = given.select(F.col("src").alias("node")).union(given.select(F.col("dst").alias("node"))).distinct()
    return nodes.join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def title_transition_rank(moves: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of titles over the transition graph (weights = moves)."""
    edges = moves.select(F.col("from_title").alias("src"), F.col("to_title").alias("dst"),
                         F.col("n_moves").cast("double").alias("weight"))
    return pagerank(edges, damping).select(F.col("node").alias("title"), "rank")


def title_components(moves: DataFrame) -> DataFrame:
    """Families of titles linked by moves: each title with the least title
    of its component and the component's size."""
    comp = connected_components(moves.select(F.col("from_title").alias("src"), F.col("to_title").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("title"), "component", "size")
