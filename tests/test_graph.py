"""Zone graph ranks and components against brute-force versions in plain Python."""

from __future__ import annotations

import datetime as dt

from meterflow.operators import graph, marts, staging
from meterflow.sources import trips


def _brute_pagerank(edges, d=0.85, iters=2000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0.0) + w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dm = sum(r[v] for v in nodes if v not in out)
        nr = {v: (1 - d) / n + d * dm / n for v in nodes}
        for a, b, w in edges:
            nr[b] += d * r[a] * w / out[a]
        r = nr
    return r


def test_pagerank_matches_power_iteration(spark):
    # Made-up graph with a dangling node (4) and a node with no in-edges (5).
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0), (2, 4, 5.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    got = {r.zone_id: r.rank for r in graph.pagerank(df).collect()}
    want = _brute_pagerank(edges)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_zone_flow_rank_on_trips(spark, sf0001):
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001), dt.datetime(2024, 5, 1)).checkpoint()
    edges = [
        (r.pickup_location_id, r.dropoff_location_id, float(r["count"]))
        for r in marts.route_trips(staged).groupBy("pickup_location_id", "dropoff_location_id").count().collect()
    ]
    want = _brute_pagerank(edges)
    got = {r.zone_id: r.rank for r in graph.zone_flow_rank(staged).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def _brute_components(nodes, pairs):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    smallest = {}
    for v, c in comp.items():
        smallest[c] = min(smallest.get(c, v), v)
    return {v: smallest[c] for v, c in comp.items()}


def test_route_components_match_union_find(spark, sf0001):
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001), dt.datetime(2024, 5, 1)).checkpoint()
    rows = staged.where("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL").select(
        "pickup_location_id", "dropoff_location_id"
    ).collect()
    nodes = {r[0] for r in rows} | {r[1] for r in rows}
    counts: dict = {}
    for a, b in rows:
        if a != b:
            k = (min(a, b), max(a, b))
            counts[k] = counts.get(k, 0) + 1
    want = _brute_components(nodes, [k for k, c in counts.items() if c >= 5])
    got = {r.zone_id: r.component_id for r in graph.route_graph_components(staged).collect()}
    assert got == want
    assert all(c <= z for z, c in got.items())


def test_components_of_made_up_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node int")
    # A chain 8-7-6-5 (labels must travel three hops), a pair 2-3, and singletons.
    edges = spark.createDataFrame([(5, 6), (6, 7), (7, 8), (2, 3)], "a int, b int")
    got = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 5, 7: 5, 8: 5}
