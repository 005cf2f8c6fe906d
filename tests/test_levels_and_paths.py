"""Level shifts and shortest paths against plain-Python versions (all series and routes are made up)."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

import pytest

from meterflow.operators import graph, levels

from .test_fleet import STAGED


def plain_shifts(values, start=0, shortest=28):
    error = lambda part: sum((v - mean(part)) ** 2 for v in part)
    cuts = [(round(error(values[:i]) + error(values[i:]), 6), i) for i in range(shortest, len(values) - shortest + 1)]
    if not cuts or not 2 * min(cuts)[0] < round(error(values), 6):
        return []
    i = min(cuts)[1]
    found = (start + i, mean(values[:i]), mean(values[i:]))
    return [found, *plain_shifts(values[:i], start), *plain_shifts(values[i:], start + i)]


@pytest.mark.parametrize("steps", [[100] * 90, [100] * 40 + [180] * 40, [50] * 30 + [90] * 35 + [20] * 50, [7] * 55, [0] * 28 + [1] * 28])
@pytest.mark.parametrize("noise", [0, 9])
def test_level_shifts_equal_plain_search(steps, noise):
    chance = random.Random(len(steps) + noise)
    values = [v + chance.randint(0, noise) for v in steps]
    found = sorted((i, float(a), float(b)) for i, a, b in levels.level_shifts(values))
    expected = sorted(plain_shifts(values))
    assert [f[0] for f in found] == [e[0] for e in expected]
    assert all(f[1:] == pytest.approx(e[1:]) for f, e in zip(found, expected))


def test_revenue_level_shifts_per_zone(spark):
    day = lambda i: dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=i)
    trip = lambda i, zone, total: (day(i), day(i) + dt.timedelta(minutes=9), zone, 1, 1.0, 5.0, 1.0, total)
    rows = [trip(i, None, 10.0 if i < 30 else 25.5) for i in range(60)] + [trip(i, 5, 12.25) for i in range(80)]
    found = levels.revenue_level_shifts(spark.createDataFrame(rows, STAGED)).collect()
    assert [tuple(r) for r in found] == [(None, dt.date(2024, 1, 31), 10.0, 25.5)]


def test_shortest_paths_equal_plain_relaxation(spark):
    chance = random.Random(3)
    edges = {(chance.randint(0, 40), chance.randint(0, 40)): float(chance.randint(1, 99)) for _ in range(90)}
    edges |= {(i, i + 1): 1.0 for i in range(50, 70)}  # a long chain
    edges = {(a, b): n for (a, b), n in edges.items() if a != b}
    best, nodes = dict(edges), {n for edge in edges for n in edge}
    for k in nodes:
        for i in nodes:
            for j in nodes:
                if i != j and (i, k) in best and (k, j) in best:
                    best[i, j] = min(best.get((i, j), 1e9), best[i, k] + best[k, j])
    df = spark.createDataFrame([(a, b, n) for (a, b), n in edges.items()], "a int, b int, length double")
    assert {(r.a, r.b): r.length for r in graph.shortest_paths(df).collect()} == best
