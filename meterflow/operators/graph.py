"""Zone graphs built from trips: weighted PageRank and connected components.

Both are iterative DataFrame jobs. Edges are aggregated first (one row per zone
pair, so the graph never grows with the number of trips), then each iteration
is a join of edges with the current node values and a grouped aggregate. The
node table is checkpointed to the session's checkpoint folder after every
iteration: each iteration reads the previous node table twice, so without the
cut the plan would double in size per iteration, and with it a lost executor
recomputes at most one iteration. Only scalars (a change measure and a
dangling-mass total, observed while the checkpoint is written) come back to
the driver to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .marts import route_trips
from .staging import STAGED_TRIPS_SQL

def flow_edges(trips: DataFrame) -> DataFrame:
    """Directed edges pickup → dropoff weighted by trip count, over trips between different known zones."""
    return (
        route_trips(trips)
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_error: float = 1e-7,
    max_iter: int = 1000,
) -> DataFrame:
    """Weighted PageRank of the nodes of ``edges`` (src, dst, w); ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over edges u→v of rank(u) * w / out(u)
    + mass of nodes without out-edges / N). Power iteration contracts the
    summed absolute error by ``d`` per step, so once a step changes the ranks
    by ``delta`` in total, the remaining total error is at most
    ``delta * d / (1 - d)``. Every rank is at least ``(1 - d) / N``, so
    stopping when ``delta < rel_error * (1 - d)^2 / (d * N)`` bounds every
    node's relative error by ``rel_error``.
    """
    edges = edges.checkpoint()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_w"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w, "node", "left")
        .select("node", F.col("out_w").isNull().alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("zone_id"), F.lit(0.0).alias("rank"))
    probs = edges.join(out_w.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p")
    ).checkpoint()

    tol = rel_error * (1.0 - damping) ** 2 / (damping * n)
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (
            probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.select("node", "dangling", F.col("rank").alias("old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                "old",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            )
        )
        # The change and the dangling mass are observed while the checkpoint
        # writes the new ranks, so each iteration is a single Spark job.
        seen = Observation()
        new = new.observe(
            seen,
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).checkpoint()
        stats = seen.get
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return ranks.select(F.col("node").cast("int").alias("zone_id"), "rank")


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the pickup → dropoff flow graph weighted by trip counts."""
    return pagerank(flow_edges(trips), damping)


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Smallest node id of each node's connected component, by min-label propagation.

    ``nodes`` has a ``node`` column; ``edges`` has undirected pairs (a, b).
    Each round every node takes the smallest label among itself and its
    neighbours; it stops when no label changes, after at most diameter rounds.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = (
            both.join(labels.select(F.col("node").alias("a"), "label"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        new = (
            labels.join(offered, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old"))
        )
        seen = Observation()
        new = new.observe(seen, F.count_if(F.col("label") != F.col("old")).alias("changed")).checkpoint()
        labels = new.select("node", "label")
        if seen.get["changed"] == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return labels


def route_graph_components(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Connected components of zones joined by regularly travelled routes.

    Nodes are zones seen as pickup or dropoff on trips with both zones present.
    Two different zones are joined when trips between them, both directions
    together, number at least ``min_trips``.
    """
    both = trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    nodes = (
        both.select(F.col("pickup_location_id").alias("node"))
        .union(both.select(F.col("dropoff_location_id").alias("node")))
        .distinct()
    )
    pairs = (
        route_trips(both)
        .select(
            F.least("pickup_location_id", "dropoff_location_id").alias("a"),
            F.greatest("pickup_location_id", "dropoff_location_id").alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_trips)
    )
    labels = connected_components(nodes, pairs)
    return labels.select(F.col("node").cast("int").alias("zone_id"), F.col("label").cast("int").alias("component_id"))


#: Zone codes that stand for an unknown place.
UNKNOWN_ZONES = [264, 265]


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``length`` of the shortest path between any two different nodes that ``edges`` (a, b, length) connect.

    Every round joins paths end to end, so it doubles the number of edges that
    paths may have; it is stored, and the rounds end when none got shorter. The
    result has a row per connected pair, so this suits graphs of some thousand nodes.
    """
    paths = edges.select("a", "b", "length").checkpoint()
    state = lambda df: df.agg(F.sum(F.xxhash64("a", "b", "length").cast("decimal(38,0)"))).first()[0]
    seen = state(paths)
    while True:
        onward = paths.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("length").alias("rest"))
        longer = paths.join(onward, "b").where("a != c").select("a", F.col("c").alias("b"), (F.col("length") + F.col("rest")).alias("length"))
        paths = paths.union(longer).groupBy("a", "b").agg(F.min("length").alias("length")).checkpoint()
        now = state(paths)
        if now == seen:
            return paths
        seen = now


def fastest_zone_times(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Minutes from any zone to any other: the median of direct trips, and the least sum over routes through other zones.

    A direct time needs ``min_trips`` trips in that direction between two known zones.
    """
    known = ~F.col("pickup_location_id").isin(UNKNOWN_ZONES) & ~F.col("dropoff_location_id").isin(UNKNOWN_ZONES)
    direct = (
        route_trips(trips).where(known)
        .groupBy(F.col("pickup_location_id").alias("a"), F.col("dropoff_location_id").alias("b"))
        .agg(F.percentile("trip_duration_minutes", 0.5).alias("length"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= min_trips)
        .select("a", "b", "length")
        .checkpoint()
    )
    return shortest_paths(direct).join(direct.withColumnRenamed("length", "direct"), ["a", "b"], "left").select(
        F.col("a").alias("from_zone_id"), F.col("b").alias("to_zone_id"),
        F.col("direct").alias("direct_minutes"), F.col("length").alias("fastest_minutes"),
    )


# ---- the same results as SQL ---------------------------------------------------
# Components written as SQL: the reachability closure of each zone over the
# regular routes, and its smallest reachable zone. The closure holds at most
# (zones)^2 pairs.

ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE
staged AS ({STAGED_TRIPS_SQL}),
known AS (
  SELECT pickup_location_id AS a, dropoff_location_id AS b FROM staged
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
),
nodes AS (SELECT a AS node FROM known UNION SELECT b FROM known),
pairs AS (
  SELECT least(a, b) AS a, greatest(a, b) AS b FROM known WHERE a != b
  GROUP BY 1, 2 HAVING count(*) >= 5
),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON r.other = l.a
)
SELECT CAST(node AS INTEGER) AS zone_id, CAST(min(other) AS INTEGER) AS component_id
FROM reach GROUP BY node
"""
