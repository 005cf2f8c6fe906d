"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Reconnect neighbours of each node to its least neighbour.

    ``larger`` moves the neighbours above the node, otherwise the node itself
    and those below it. Neither changes which nodes are connected.
    """
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger:
        # A node may have very many neighbours above it. Stored, its row leaves the join free to split them over tasks.
        least = stored(least)
    joined = edges.join(least, "a")
    moved = joined.where("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of ``edges`` (a, b) but the least ones.

    Alternates two local steps until every component is a star around its least
    node, which takes a number of rounds that grows with the logarithm of the
    component's size. Each round is stored, so its plan stays short.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = stored(_towards_least(_towards_least(edges, True), False))
