"""Dashboard frames: second-level aggregates over stored marts.

Each function takes a mart DataFrame and returns a small DataFrame; only the
caller decides whether to collect it. Means here are deliberately unweighted
means of the mart's per-group figures, as the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import DAY_NAMES, route_label, round2
from .marts import DAILY_TRIP_SUMMARY_SQL, HOURLY_DEMAND_SQL, PAYMENT_ANALYSIS_SQL, TOP_ROUTES_SQL, payment_order, route_order


def latest_daily(daily: DataFrame, n: int | None = 1000) -> DataFrame:
    """The ``n`` newest daily summary rows: date and trips descending, zone ascending, NULL last.

    ``n=None`` keeps every row.
    """
    out = daily.orderBy(
        F.col("trip_date").desc(), F.col("total_trips").desc(), F.col("pickup_location_id").asc_nulls_last()
    )
    return out.limit(n) if n is not None else out


def key_metrics(latest: DataFrame) -> DataFrame:
    """Total trips and revenue, and unweighted mean fare and distance, over daily summary rows."""
    return latest.agg(
        F.sum("total_trips").cast("long").alias("total_trips"),
        round2(F.sum("total_revenue")).alias("total_revenue"),
        round2(F.avg("avg_fare")).alias("avg_fare"),
        round2(F.avg("avg_distance")).alias("avg_distance"),
    )


def daily_volume(latest: DataFrame) -> DataFrame:
    """Trips and revenue per date over daily summary rows, oldest date first."""
    return (
        latest.groupBy("trip_date")
        .agg(F.sum("total_trips").cast("long").alias("total_trips"), round2(F.sum("total_revenue")).alias("total_revenue"))
        .orderBy("trip_date")
    )


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Mean trips per hour (rows) and weekday (columns Sun to Sat) over the hourly mart.

    Missing date-hours are absent, not zero. The pivot values are fixed, so
    all seven columns always exist and Spark needs no pass to find them.
    """
    pivoted = hourly.groupBy("hour_of_day").pivot("day_of_week", list(range(7))).agg(F.avg("trip_count"))
    return pivoted.select(
        "hour_of_day", *[round2(F.col(str(i))).alias(name) for i, name in enumerate(DAY_NAMES)]
    ).orderBy("hour_of_day")


def payment_mix(payments: DataFrame) -> DataFrame:
    """Trips, revenue and share of trips per payment method, busiest first.

    The several 'Unknown' codes merge into one row. The share's denominator is
    a window over the per-label rows, at most one per label.
    """
    per_label = payments.groupBy("payment_method").agg(
        F.sum("trip_count").cast("long").alias("trip_count"), F.sum("total_revenue").alias("_rev")
    )
    return per_label.select(
        "payment_method",
        "trip_count",
        round2("_rev").alias("total_revenue"),
        round2(F.try_divide(100.0 * F.col("trip_count"), F.sum("trip_count").over(Window.partitionBy()))).alias(
            "trip_share_pct"
        ),
    ).orderBy(F.col("trip_count").desc(), F.col("payment_method").asc())


def tip_by_hour(hourly: DataFrame) -> DataFrame:
    """Unweighted mean of each date-hour's tip percentage, per hour of day."""
    return (
        hourly.where(F.col("avg_tip_percentage").isNotNull())
        .groupBy("hour_of_day")
        .agg(round2(F.avg("avg_tip_percentage")).alias("avg_tip_percentage"))
        .orderBy("hour_of_day")
    )


def route_leaderboard(routes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest routes with a readable label, in route order."""
    top = routes.orderBy(*route_order()).limit(n)
    return top.select(route_label("pickup_location_id", "dropoff_location_id").alias("route"), *routes.columns)


def daily_summary_preview(latest: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows of the dashboard's daily summary."""
    return latest_daily(latest, n)


def route_preview(routes: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` rows of the route mart in its order."""
    return routes.orderBy(*route_order()).limit(n)


def payment_preview(payments: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows of the payment mart in dashboard order."""
    return payments.orderBy(*payment_order()).limit(n)


# ---- the same results as SQL ---------------------------------------------------
# The dashboard frames written as SQL over the trip tables, for checking the
# DataFrame code against another engine.


def _r(x: str) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(28,8)), 2) AS DOUBLE)"


LATEST_DAILY_SQL = f"""
SELECT * FROM ({DAILY_TRIP_SUMMARY_SQL}) AS daily
ORDER BY trip_date DESC, total_trips DESC, pickup_location_id ASC NULLS LAST
LIMIT 1000
"""

KEY_METRICS_SQL = f"""
SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, {_r('sum(total_revenue)')} AS total_revenue,
  {_r('avg(avg_fare)')} AS avg_fare, {_r('avg(avg_distance)')} AS avg_distance
FROM ({LATEST_DAILY_SQL}) AS latest
"""

DAILY_VOLUME_SQL = f"""
SELECT trip_date, CAST(sum(total_trips) AS BIGINT) AS total_trips, {_r('sum(total_revenue)')} AS total_revenue
FROM ({LATEST_DAILY_SQL}) AS latest
GROUP BY trip_date ORDER BY trip_date
"""

DEMAND_HEATMAP_SQL = (
    "SELECT hour_of_day, "
    + ", ".join(
        f"{_r(f'avg(trip_count) FILTER (WHERE day_of_week = {i})')} AS \"{name}\"" for i, name in enumerate(DAY_NAMES)
    )
    + f" FROM ({HOURLY_DEMAND_SQL}) AS hourly GROUP BY hour_of_day ORDER BY hour_of_day"
)

PAYMENT_MIX_SQL = f"""
SELECT payment_method, trip_count, {_r('rev')} AS total_revenue,
  {_r('100.0 * trip_count / sum(trip_count) OVER ()')} AS trip_share_pct
FROM (
  SELECT payment_method, CAST(sum(trip_count) AS BIGINT) AS trip_count, sum(total_revenue) AS rev
  FROM ({PAYMENT_ANALYSIS_SQL}) AS payments GROUP BY payment_method
)
ORDER BY trip_count DESC, payment_method
"""

TIP_BY_HOUR_SQL = f"""
SELECT hour_of_day, {_r('avg(avg_tip_percentage)')} AS avg_tip_percentage
FROM ({HOURLY_DEMAND_SQL}) AS hourly
WHERE avg_tip_percentage IS NOT NULL
GROUP BY hour_of_day ORDER BY hour_of_day
"""

ROUTE_LEADERBOARD_SQL = f"""
SELECT 'Zone ' || CAST(pickup_location_id AS VARCHAR) || ' → Zone ' || CAST(dropoff_location_id AS VARCHAR) AS route, *
FROM ({TOP_ROUTES_SQL}) AS routes
ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
LIMIT 20
"""

DAILY_SUMMARY_PREVIEW_SQL = f"SELECT * FROM ({LATEST_DAILY_SQL}) AS latest LIMIT 100"

ROUTE_PREVIEW_SQL = f"""
SELECT * FROM ({TOP_ROUTES_SQL}) AS routes
ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id LIMIT 50
"""

PAYMENT_PREVIEW_SQL = f"SELECT * FROM ({PAYMENT_ANALYSIS_SQL}) AS payments LIMIT 100"
