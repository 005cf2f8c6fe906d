"""Clustering by bounds against plain k-means in Python integers."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from meterflow.llm.centroids import cluster_points, integer_points, reassign


def plain_clusters(points: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple[int, int, list[int]]]:
    first = sorted(points, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for i, p in points.items():
            members.setdefault(nearest(p)[1], []).append(p)
        for j, ps in members.items():
            centroids[j] = [sum(x) // len(ps) for x in zip(*ps)]
    return {i: (nearest(p)[1], nearest(p)[0], centroids[nearest(p)[1]]) for i, p in points.items()}


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_plain_k_means(spark, rounds):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(6, 64)).repeat(40, 0) * 0.5 + random.normal(size=(240, 64)) * 0.6
    vectors[7] = vectors[8]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [
        (900, None), (901, []), (902, [0.5] * 63), (903, [float("nan")] + [0.5] * 63), (904, [None] + [0.5] * 63),
        (905, [float("inf")] * 64), (906, [1e30] * 64), (907, [0.0] * 64), (908, [-1000.0] * 64),
    ]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = cluster_points(integer_points(df.repartition(7)), rounds=rounds).collect()
    points = {i: [int(np.floor(x * 1024)) for x in v] for i, v in [*rows, *odd[-2:]]}
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == plain_clusters(points, 8, rounds)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0] * 64, "x"), (2, [2.0] * 64, None)], "vec_id long, embedding array<float>, cluster string")
    found = {r.vec_id: r for r in cluster_points(integer_points(df)).collect()}
    assert found[1].cluster != found[2].cluster and found[1].distance == found[2].distance == 0
    assert cluster_points(integer_points(df.where("vec_id > 5"))).count() == 0


def test_rounds_start_no_job_per_shuffle_partition(spark):
    df = spark.createDataFrame([(i, [float(i % 7)] * 64) for i in range(40)], "vec_id long, embedding array<double>")
    points, context, jobs = integer_points(df), spark.sparkContext, {}
    kept = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in (2, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            context.setJobGroup(f"clusters-{partitions}", "clustering")
            cluster_points(points, rounds=1)
            jobs[partitions] = len(context.statusTracker().getJobIdsForGroup(f"clusters-{partitions}"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert jobs[2] == jobs[40] > 0


def test_settled_points_are_not_measured_again():
    points = np.array([[0, 0], [100, 0], [49, 0]])
    history = np.array([[[0, 0], [100, 0]], [[1, 0], [99, 0]], [[0, 0], [100, 0]]])
    distances = ((points[:, None] - history[0]) ** 2).sum(2)
    measured = np.zeros((3, 2), int)
    assert reassign(points, np.array([0, 1, 0]), distances, measured, history).tolist() == [0, 1, 0]
    # The centroids are back where they were: no bound is loosened, though each took two steps.
    assert not measured.any()
