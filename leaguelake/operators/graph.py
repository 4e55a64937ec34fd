"""Connected components of an undirected graph held as DataFrames.

Alternating star contraction: a large-star step links every larger neighbour of
a node to the node's smallest neighbour, a small-star step links the smaller
ones. Repeated, every component turns into a star around its smallest node, in
a number of rounds that grows with the logarithm of the graph's size, whatever
its shape (a long chain included). Each round is checkpointed to the shared
folder, so a lost executor recomputes one round only, and a hub's edges meet in
joins that Spark can split, never in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelake.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the smallest node id of its component: (node, label).

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. Nodes
    that appear only in edges are included; NULL ids take no part. Raises
    ``RuntimeError`` if the stars are not complete after ``max_rounds``.
    """
    shared_dir(nodes.sparkSession)
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.distinct().checkpoint()
    state = _state(stars)
    rounds = 0
    while state[0]:
        if rounds == max_rounds:
            raise RuntimeError(f"components are not complete after {max_rounds} rounds")
        stars = _small_star(_large_star(stars)).checkpoint()
        before, state = state, _state(stars)
        rounds += 1
        if state == before:
            break
    known = nodes.select("node").unionByName(links.select(F.col("a").alias("node"))).unionByName(
        links.select(F.col("b").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()
    labels = stars.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return known.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the edges; equal states mean nothing moved."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
