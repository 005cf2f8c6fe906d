"""Estimates against exact answers computed by brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators import estimates, marts, staging
from meterflow.sources import trips

from .conftest import data_root


def _staged(spark, folder):
    return staging.stage_trips(trips.read_raw_trips(spark, folder), dt.datetime(2024, 5, 1)).checkpoint()


def test_distinct_routes_per_day_within_five_percent(spark, sf001):
    staged = _staged(spark, sf001)
    est = {r.trip_date: r.routes_estimate for r in estimates.approx_distinct_routes_per_day(staged).collect()}
    exact = {
        r.d: r.n
        for r in staged.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("d"))
        .agg(F.countDistinct("pickup_location_id", "dropoff_location_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_distinct_trips_within_two_percent(spark, sf001):
    raw = trips.read_raw_trips(spark, sf001)
    r = staging.approx_distinct_trips(staging.filter_valid(raw)).collect()[0]
    exact = staging.stage_trips(raw).count()
    assert r.valid_rows == staging.filter_valid(raw).count()
    assert abs(r.distinct_trips_estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_bounds(spark, folder):
    staged = _staged(spark, os.path.join(data_root(), folder))
    got = {r.pickup_location_id: r for r in estimates.approx_fare_quantiles(staged).collect()}
    fares: dict = {}
    for r in staged.select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r.pickup_location_id, []).append(r.fare_amount)
    assert got.keys() == fares.keys()
    for zone, values in fares.items():
        values.sort()
        n = len(values)
        g = got[zone]
        assert g.trips == n
        for q, v in [(0.5, g.fare_p50), (0.9, g.fare_p90)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1], (zone, q, v)
            assert v in values


def _check_heavy_hitters(out, exact, n, share=0.001):
    listed = {(r.pickup_location_id, r.dropoff_location_id): r.count_estimate for r in out}
    assert len(listed) <= 100
    for k, est in listed.items():
        assert exact[k] <= est <= exact[k] + share * n
        assert exact[k] >= share * n
    heavy = sorted((c for k, c in exact.items() if c > 2 * share * n), reverse=True)
    if len(heavy) <= 100:
        for k, c in exact.items():
            if c > 2 * share * n:
                assert k in listed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_routes_bounds(spark, folder):
    staged = _staged(spark, os.path.join(data_root(), folder))
    routes = marts.route_trips(staged)
    exact = {(r.pickup_location_id, r.dropoff_location_id): r["count"] for r in routes.groupBy("pickup_location_id", "dropoff_location_id").count().collect()}
    n = routes.count()
    _check_heavy_hitters(estimates.approx_top_routes(staged).collect(), exact, n)


def test_approx_top_routes_with_truncating_summaries(spark):
    # Made-up skewed routes: one hot pair, a few warm ones and a long tail,
    # with summaries far smaller than the number of distinct pairs.
    rows = [(1, 2)] * 3000 + [(3, 4)] * 800 + [(5, 6)] * 400
    rows += [(10 + i % 500, 600 + i % 7) for i in range(6000)]
    df = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int").repartition(7)
    exact: dict = {}
    for k in rows:
        exact[k] = exact.get(k, 0) + 1
    share = 0.02
    out = estimates.approx_top_routes(df, share=share).collect()
    _check_heavy_hitters(out, exact, len(rows), share)
    assert {(r.pickup_location_id, r.dropoff_location_id) for r in out} >= {(1, 2), (3, 4), (5, 6)}


def test_route_summary_bounds_a_route_that_starts_late():
    """A route that every batch drops again must still be within ``floor`` of its count."""
    batch = lambda *routes: pd.DataFrame(
        [(p, d) for p, d, n in routes for _ in range(n)], columns=["pickup_location_id", "dropoff_location_id"]
    )
    first = batch(*[(i, 1000, 30) for i in range(10)])
    later = [batch((500, 501, 25)) for _ in range(40)]
    out = pd.concat(estimates._space_saving(10)(iter([first, *later])))
    floor, rows = int(out.floor.max()), int(out["rows"].max())
    late = out[out.pickup_location_id == 500]
    assert int(late.lower.sum()) <= 1000 <= int(late.lower.sum()) + floor
    assert len(late) == 1 and floor <= rows / 11
