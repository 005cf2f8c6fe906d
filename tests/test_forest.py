"""Forests on made-up rows whose labels are known functions of their features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import forest


@pytest.fixture(scope="module")
def rows(spark):
    x, y = F.col("id") % 97, F.col("id") % 10
    label = F.when(x > 40, 8.25).otherwise(-3.5) + F.when(y > 6, 1.0).otherwise(0.0)
    return spark.range(6000).select("id", x.alias("x"), y.alias("y"), F.lit(None).cast("int").alias("none"), label.alias("label"))


def _fit(rows, **options):
    return forest.fit_forest(rows, ["x", "y", "none"], "label", "id", **{"trees": 20, "depth": 8, "seed": 3} | options)


def test_forest_learns_steps(rows):
    found = _fit(rows).predict(rows, "id", "guess")
    assert found.dtypes == [("id", "bigint"), ("guess", "double")] and found.count() == 6000
    joined = found.join(rows, "id")
    error, spread = joined.agg(F.avg((F.col("guess") - F.col("label")) ** 2), F.var_pop("label")).first()
    assert error < 0.05 * spread


def test_forest_is_the_same_however_rows_are_spread(rows):
    first, second = _fit(rows.coalesce(1)), _fit(rows.repartition(7, "y").sortWithinPartitions(F.desc("id")))
    for name in ("feature", "cut", "means"):
        assert np.array_equal(getattr(first, name), getattr(second, name), equal_nan=True)


def test_rows_without_label_are_left_out(rows):
    unknown = rows.select((F.col("id") + 10_000).alias("id"), "x", "y", "none", F.lit(None).cast("double").alias("label"))
    assert np.array_equal(_fit(rows.union(unknown)).means, _fit(rows).means, equal_nan=True)


def test_a_single_row_is_repeated(rows):
    one = rows.limit(1)
    (guess,) = _fit(one).predict(one, "id", "guess").collect()
    assert guess.guess == one.first().label


def test_best_split_of_a_node_matches_brute_force():
    random = np.random.default_rng(1)
    sums = np.zeros((2, 2, 3, forest.RANGES))
    nodes, values, labels = random.integers(3, size=200), random.integers(forest.RANGES, size=200), random.integers(-50, 50, 200)
    for slot in range(2):
        ranges = (values * (slot + 1) + slot) % forest.RANGES
        np.add.at(sums, (0, slot, nodes, ranges), 1)
        np.add.at(sums, (1, slot, nodes, ranges), labels)
    tried = np.array([[4, 6]] * 3)
    feature, cut, means = forest._best(sums, tried)
    for node in range(3):
        own, best = labels[nodes == node], []
        for slot in range(2):
            ranges = ((values * (slot + 1) + slot) % forest.RANGES)[nodes == node]
            for at in range(forest.RANGES):
                sides = own[ranges <= at], own[ranges > at]
                if all(map(len, sides)):
                    best.append((sum(((s - s.mean()) ** 2).sum() for s in sides), tried[node, slot], at, *[s.mean() for s in sides]))
        error, *expected = min(best)
        assert [feature[node], cut[node], *means[node]] == pytest.approx(expected)
