"""Exact k-means on integer vectors that skips distances which old ones already settle.

Every vector keeps its last measured distance to each centroid and the round it
was measured in. All past centroids are kept too, so a stored distance is off
by at most the length of the one straight line from where the centroid was then
to where it is now; that is never more than the sum of its steps since. Only
vectors whose nearest centroid these bounds leave open are measured again.

Components are integers, so means and distances are exact and every run on any
number of tasks gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored, tidied

LARGEST = 1 << 27  # integer components stay below, so that squared distances of 64 of them fit 64 bits
SLACK = 1e-5  # covers the rounding of square roots of such distances
STATE = "vec_id long, point array<int>, cluster int, distances array<long>, measured array<int>"


def integer_points(embeddings: DataFrame, components: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``point``, each component times ``scale`` rounded down.

    Vectors that are NULL, have another number of components, a NULL or
    non-finite one, or one of ``LARGEST / scale`` or more take no part.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    usable = embeddings.where((F.size("embedding") == components) & fits)
    return usable.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )


def reassign(
    points: np.ndarray, cluster: np.ndarray, distances: np.ndarray, measured: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """The nearest of the newest centroids for every point, the first of equally near ones.

    ``distances`` (squared) and ``measured`` (the round of each) are brought up
    to date in place where the bounds leave the nearest centroid open.
    ``history`` holds the centroids of every round so far.
    """
    now, centroids = len(history) - 1, history[-1]
    rows, numbers = np.arange(len(points)), np.arange(len(centroids))

    def measure(some: np.ndarray, j: int) -> None:
        distances[some, j] = ((points[some] - centroids[j]) ** 2).sum(1)
        measured[some, j] = now

    moved = np.sqrt(((history - centroids) ** 2).sum(2))[measured, numbers]
    least = np.sqrt(distances) - moved - SLACK
    most = (np.sqrt(distances) + moved)[rows, cluster] + SLACK
    least[rows, cluster] = np.inf
    unsettled = np.flatnonzero(least.min(1) <= most)
    for j in numbers:
        measure(unsettled[cluster[unsettled] == j], j)
    most = np.sqrt(distances[unsettled, cluster[unsettled]]) + SLACK
    for j in numbers:
        measure(unsettled[least[unsettled, j] <= most], j)
    known = np.where(measured[unsettled] == now, distances[unsettled], np.iinfo(np.int64).max)
    nearest = cluster.copy()
    nearest[unsettled] = known.argmin(1)
    return nearest


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), kind))


def _assigned(state: DataFrame, history: np.ndarray, last: bool) -> DataFrame:
    k = history.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            if len(history) == 1:
                distances = np.stack([((points - c) ** 2).sum(1) for c in history[0]], 1)
                measured, cluster = np.zeros_like(distances), distances.argmin(1)
            else:
                distances, measured = (batch.column(i).flatten().to_numpy().reshape(-1, k).copy() for i in (3, 4))
                cluster = reassign(points, batch.column(2).to_numpy(), distances, measured, history)
            if last:
                distances[np.arange(len(points)), cluster] = ((points - history[-1][cluster]) ** 2).sum(1)
            yield pa.record_batch({
                "vec_id": batch.column(0),
                "point": batch.column(1),
                "cluster": pa.array(cluster, pa.int32()),
                "distances": _lists(distances, pa.int64()),
                "measured": _lists(measured, pa.int32()),
            })

    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every cluster rounded down; empty ones stay where they are. One row per cluster and component comes back."""
    sums = (
        state.select("cluster", F.posexplode("point").alias("place", "value"))
        .groupBy("cluster", "place")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    moved = centroids.copy()
    for r in sums.collect():  # in one job; an iterator would start one for every shuffle partition
        moved[r.cluster, r.place] = r.total // r.n
    return moved


@tidied
def cluster_points(points: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, the squared ``distance`` to its ``centroid``, and that, for every row of ``points``.

    The first centroids are the points whose ``seed`` and id hash least. After
    ``rounds`` rounds of assigning and averaging, points are assigned once
    more. With fewer points than ``clusters`` each is a centroid; without any
    the result is empty. Equal points share a cluster, repeated ids are points
    of their own.
    """
    state = stored(points.select(
        "vec_id", "point", F.lit(0).alias("cluster"),
        F.array().cast("array<long>").alias("distances"), F.array().cast("array<int>").alias("measured"),
    ))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(order.asc_nulls_last(), "vec_id", "point").select("point").limit(clusters).collect()
    if not first:
        return state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance"), F.col("point").alias("centroid"))
    history = np.array([[r.point for r in first]], np.int64)
    for _ in range(rounds):
        state = stored(_assigned(state, history, False))
        moved = _means(state, history[-1])
        if (moved == history[-1]).all():
            break  # every further round would repeat this one
        history = np.concatenate([history, moved[None]])
    places = F.array(*[F.array(*[F.lit(int(x)) for x in c]) for c in history[-1]])
    return _assigned(state, history, True).select(
        "vec_id", "cluster", F.get("distances", F.col("cluster")).alias("distance"),
        F.get(places, F.col("cluster")).alias("centroid"),
    )
