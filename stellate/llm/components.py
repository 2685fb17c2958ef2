"""Connected components of a link table, by alternating star contractions.

Every round points each node at the smallest node it can see, first from its
larger neighbours and then from its smaller ones. The tree height shrinks
quickly, so the number of rounds grows with the logarithm of the longest
chain. Links never leave the executors; a checkpoint after each round cuts the
lineage, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def _lowest(links: DataFrame) -> DataFrame:
    """Smallest neighbour or self of every node that has a neighbour in ``links`` (node, other)."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))


def _rejoin(links: DataFrame, low: DataFrame) -> DataFrame:
    # The second key makes both sides exchange rows for the join, which lets
    # adaptive execution split a node with very many links.
    pad = F.col("node") % 2
    return links.withColumn("pad", pad).join(low.withColumn("pad", pad), ["node", "pad"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b long): the smallest node reachable.

    Nodes without a link do not appear; self links and repeats are harmless.
    """
    edges = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        # Larger neighbours move to the node's smallest one.
        large = _rejoin(both, _lowest(both)).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = large.where("node <> other").distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        low = _lowest(large)
        moved = _rejoin(large, low).select(F.col("other").alias("a"), F.col("low").alias("b"))
        edges = checkpoint(moved.union(low.select("node", "low")).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
