"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored


def _join_minimum(edges: DataFrame) -> DataFrame:
    """``a, b, low`` where ``low`` is the smallest node among ``a`` and its partners ``b``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    low = low.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return edges.join(low, F.col("a") == F.col("node")).select("a", "b", "low")


def _pass_to_larger(edges: DataFrame) -> DataFrame:
    """Every node links its larger partners to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_join_minimum(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _pass_to_smaller(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller partners to the smallest of them."""
    known = _join_minimum(edges)
    return (known.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Nodes are ``bigint``; edges have no direction, and repeated edges and loops are harmless.
    Each step replaces edges by edges to smaller nodes, until every node hangs directly on the
    smallest of its component; the number of steps grows with the logarithm of the longest chain.
    No step needs the partners of one node in one task: minima are combined before the shuffle
    and adaptive execution splits a join on a node with many partners. Each step's edges are
    checkpointed, so a lost executor repeats one step at most.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
        edges = stored(_pass_to_smaller(_pass_to_larger(edges)))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
