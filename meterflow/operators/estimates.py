"""Approximate answers with stated error bounds, each computed in one pass.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna summaries,
both built into Spark as mergeable aggregates: each task summarizes its rows and
only the summaries are shuffled, so a hot zone or a hot day never lands whole
on one task. Heavy routes use a space-saving summary per partition, merged by
an ordinary grouped sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import trip_date
from .marts import route_trips


def approx_distinct_routes_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) pairs per pickup date; same-zone pairs count.

    With ``rsd=0.01`` the standard error is about 1%, so the 5% bound is
    five standard errors; small counts are counted almost exactly.
    """
    both = trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    return (
        both.groupBy(trip_date("pickup_datetime").alias("trip_date"))
        .agg(
            F.approx_count_distinct(F.struct("pickup_location_id", "dropoff_location_id"), rsd)
            .cast("double")
            .alias("routes_estimate")
        )
        .orderBy("trip_date")
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile fare per pickup zone.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy`` of the zone's trips.
    """
    return (
        trips.groupBy("pickup_location_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("trips"),
            F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "pickup_location_id",
            "trips",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p90"),
        )
    )


def _space_saving(capacity: int):
    """Per-partition frequent-routes summary over Arrow batches of (pickup, dropoff).

    Keeps at most ``capacity`` counters, each a lower bound of its route's true
    count. When more routes are held, the largest count outside the first
    ``capacity`` is taken off every counter and added to ``floor``, and emptied
    counters go. A route lost no more than ``floor`` rows this way, however
    often it was dropped, so its true count is at most its counter plus
    ``floor``. Each subtraction takes rows from ``capacity + 1`` routes, so
    ``floor`` is at most (rows seen) / (capacity + 1). Memory is bounded by
    ``capacity`` plus one batch.

    Emits each kept route with its counter, and one row with a NULL route
    carrying the floor and the partition's row count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        floor = 0
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows += len(pdf)
            batch = pdf.groupby(["pickup_location_id", "dropoff_location_id"]).size().astype("int64")
            counts = counts.add(batch, fill_value=0).astype("int64") if len(counts) else batch
            if len(counts) > capacity:
                ordered = counts.sort_values(ascending=False, kind="stable")
                excess = int(ordered.iloc[capacity])
                floor += excess
                counts = ordered.iloc[:capacity] - excess
                counts = counts[counts > 0]
        if len(counts):
            idx = counts.index.to_frame(index=False)
            yield pd.DataFrame(
                {
                    "pickup_location_id": idx["pickup_location_id"].astype("int32"),
                    "dropoff_location_id": idx["dropoff_location_id"].astype("int32"),
                    "lower": counts.values.astype("int64"),
                    "floor": 0,
                    "rows": 0,
                }
            )
        yield pd.DataFrame(
            {
                "pickup_location_id": pd.array([None], dtype="Int32"),
                "dropoff_location_id": pd.array([None], dtype="Int32"),
                "lower": [0],
                "floor": [floor],
                "rows": [rows],
            }
        )

    return run


SUMMARY_SCHEMA = "pickup_location_id int, dropoff_location_id int, lower long, floor long, rows long"


def approx_top_routes(trips: DataFrame, n: int = 100, share: float = 0.001, capacity: int | None = None) -> DataFrame:
    """Heaviest routes from one pass of bounded-memory summaries, with estimated counts.

    Over route trips (both zones present and different), N of them: each
    partition builds a summary of at most ``capacity`` routes, which defaults
    to ``ceil(1 / share)`` so that the summed floors F stay below ``share * N``.
    A route's estimate is its summed counters plus F, never below its true
    count and at most ``share * N`` above it. Routes whose summed counters (a
    lower bound) reach ``share * N`` are listed, heaviest estimate first, at
    most ``n``; so every listed route truly has ``share * N`` trips, and every
    route above ``2 * share * N`` is listed.

    Only the summaries, at most ``capacity + 1`` rows per partition, are
    shuffled and merged.
    """
    import math

    capacity = capacity or math.ceil(1 / share)
    pairs = route_trips(trips).select("pickup_location_id", "dropoff_location_id")
    summary = pairs.mapInPandas(_space_saving(capacity), SUMMARY_SCHEMA).checkpoint()
    totals = summary.where(F.col("pickup_location_id").isNull()).agg(
        F.sum("floor").alias("floor"), F.sum("rows").alias("rows")
    ).first()
    floor, rows = int(totals["floor"] or 0), int(totals["rows"] or 0)
    threshold = share * rows
    merged = (
        summary.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.sum("lower").alias("lower"))
        .where(F.col("lower") >= F.lit(threshold))
    )
    return (
        merged.select(
            "pickup_location_id",
            "dropoff_location_id",
            (F.col("lower") + F.lit(floor)).cast("long").alias("count_estimate"),
            "lower",
        )
        .orderBy(
            F.col("count_estimate").desc(), F.col("lower").desc(), "pickup_location_id", "dropoff_location_id"
        )
        .limit(n)
        .drop("lower")
    )
