"""Distinct routes in any span of months, estimated from one small summary per pickup day.

A summary is a mergeable sketch, so a route that several days share counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import month_start, trip_date
from ..sources import versions
from .incremental import DAY_COLUMN, read_days, write_by_period

PRECISION = 14  # 2 ** 14 registers: a standard error of about 0.8%
SUMMARY = "trip_date date, routes binary"


def write_day_summaries(staged: DataFrame, path: str) -> None:
    """Store one summary for each pickup date of ``staged``, replacing those of the same dates only."""
    known = staged.where("pickup_location_id is not null and dropoff_location_id is not null")
    route = F.shiftleft(F.col("pickup_location_id").cast("long"), 32).bitwiseOR(F.col("dropoff_location_id").cast("long"))
    daily = known.groupBy(trip_date("pickup_datetime").alias("trip_date")).agg(F.hll_sketch_agg(route, PRECISION).alias("routes"))
    write_by_period(daily, path, "trip_date", "day")


def renew_day_summaries(spark: SparkSession, staged_path: str, path: str, days: Sequence[dt.date]) -> None:
    """Renew the summaries of the dates that a delivery touched from the stored staged trips of those dates."""
    if days:
        write_day_summaries(read_days(spark, staged_path, days), path)


def routes_between_months(spark: SparkSession, path: str) -> DataFrame:
    """The estimated number of different routes for every first and last month with summaries.

    Days are merged into months once; each span then adds a month to the one before.
    """
    empty = spark.createDataFrame([], SUMMARY).schema
    monthly = (
        versions.read_parts(spark, path, DAY_COLUMN, empty=empty)
        .groupBy(month_start("trip_date").alias("last_month"))
        .agg(F.hll_union_agg("routes").alias("routes"))
    )
    # One row per calendar month with trips, so a single task orders them.
    months_until = F.collect_list("last_month").over(Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0))
    spans = monthly.withColumn("first_months", months_until).withColumn("first_month", F.explode("first_months"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("routes").over(so_far)).cast("double").alias("routes_estimate")
    )
