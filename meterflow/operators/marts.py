"""Aggregate marts over staged trips.

Every mart is one ``groupBy().agg()``, which Spark runs as a two-phase hash
aggregate: each map task pre-aggregates its rows, so a hot pickup zone holding
a large share of trips costs one partial row per task, not a skewed reducer.
All metrics except counts go through :func:`round2`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import (
    day_of_week,
    day_start,
    exact_money_sum,
    hour_of_day,
    month_start,
    payment_label,
    round2,
    trend_label,
    trip_date,
)
from ..sources.trips import ALL_RAW_TRIPS_SQL
from .staging import STAGED_TRIPS_SQL, staged_trips_sql

DAILY_SUMMARY_COLUMNS = [
    "trip_date",
    "pickup_location_id",
    "total_trips",
    "avg_distance",
    "min_distance",
    "max_distance",
    "avg_fare",
    "total_fare",
    "avg_tip",
    "avg_tip_percentage",
    "total_revenue",
    "avg_passengers",
    "avg_duration_minutes",
]

HOURLY_DEMAND_COLUMNS = [
    "trip_date",
    "hour_of_day",
    "day_of_week",
    "trip_count",
    "avg_fare",
    "total_fare",
    "avg_tip_percentage",
    "avg_distance",
    "avg_duration_minutes",
    "avg_passengers",
    "total_revenue",
]

ROUTE_COLUMNS = [
    "pickup_location_id",
    "dropoff_location_id",
    "trip_count",
    "avg_distance",
    "min_distance",
    "max_distance",
    "avg_fare",
    "total_fare",
    "avg_tip_percentage",
    "avg_duration_minutes",
    "min_duration_minutes",
    "max_duration_minutes",
    "avg_total_amount",
]


def _count() -> Column:
    return F.count(F.lit(1)).cast("long")


def daily_trip_summary(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Per pickup date and pickup zone: volume, distance, fares, tips, revenue, passengers, duration.

    A NULL zone forms its own group. Ordered by date descending, then trips
    descending (zone ascending, NULL last, breaks ties).
    """
    out = trips.groupBy(trip_date("pickup_datetime").alias("trip_date"), "pickup_location_id").agg(
        _count().alias("total_trips"),
        round2(F.avg("trip_distance")).alias("avg_distance"),
        round2(F.min("trip_distance")).alias("min_distance"),
        round2(F.max("trip_distance")).alias("max_distance"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.sum("fare_amount")).alias("total_fare"),
        round2(F.avg("tip_amount")).alias("avg_tip"),
        round2(F.avg("tip_percentage")).alias("avg_tip_percentage"),
        round2(F.sum("total_amount")).alias("total_revenue"),
        round2(F.avg("passenger_count")).alias("avg_passengers"),
        round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
    )
    if ordered:
        out = out.orderBy(*published_order("daily_trip_summary"))
    return out


def hourly_demand(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Per pickup date and hour (with weekday, 0 = Sunday): counts, fares, tips, distance, duration, revenue.

    Hours without trips have no row. Date, hour and weekday come from the
    zone-less pickup time, so the session time zone does not matter.
    """
    ts = F.col("pickup_datetime")
    out = trips.groupBy(
        trip_date(ts).alias("trip_date"), hour_of_day(ts).alias("hour_of_day"), day_of_week(ts).alias("day_of_week")
    ).agg(
        _count().alias("trip_count"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.sum("fare_amount")).alias("total_fare"),
        round2(F.avg("tip_percentage")).alias("avg_tip_percentage"),
        round2(F.avg("trip_distance")).alias("avg_distance"),
        round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
        round2(F.avg("passenger_count")).alias("avg_passengers"),
        round2(F.sum("total_amount")).alias("total_revenue"),
    )
    if ordered:
        out = out.orderBy(*published_order("hourly_demand"))
    return out


def payment_analysis(trips: DataFrame, ordered: bool = True) -> DataFrame:
    """Per pickup date and payment code, labelled by payment method.

    Groups are by code, so codes 0, 5 and NULL each give their own 'Unknown'
    row on a date. The tip percentage mean covers trips with a positive fare.
    """
    out = (
        trips.groupBy(trip_date("pickup_datetime").alias("trip_date"), "payment_type")
        .agg(
            _count().alias("trip_count"),
            round2(F.sum("total_amount")).alias("total_revenue"),
            round2(F.avg("total_amount")).alias("avg_total_amount"),
            round2(F.avg("fare_amount")).alias("avg_fare_amount"),
            round2(F.avg("tip_amount")).alias("avg_tip_amount"),
            round2(F.avg(F.when(F.col("fare_amount") > 0, F.col("tip_percentage")))).alias("avg_tip_percentage"),
        )
        .select(
            "trip_date",
            payment_label("payment_type").alias("payment_method"),
            "trip_count",
            "total_revenue",
            "avg_total_amount",
            "avg_fare_amount",
            "avg_tip_amount",
            "avg_tip_percentage",
        )
    )
    if ordered:
        out = out.orderBy(*payment_order())
    return out


def payment_order() -> list[Column]:
    """Date descending, trips descending, label, then the other columns, NULLs last."""
    return [
        F.col("trip_date").desc(),
        F.col("trip_count").desc(),
        F.col("payment_method").asc(),
        *[
            F.col(c).asc_nulls_last()
            for c in ["total_revenue", "avg_total_amount", "avg_fare_amount", "avg_tip_amount", "avg_tip_percentage"]
        ],
    ]


def route_trips(trips: DataFrame) -> DataFrame:
    """Trips between two different known zones (a NULL zone fails the comparison)."""
    return trips.where(F.col("pickup_location_id") != F.col("dropoff_location_id"))


def route_stats(trips: DataFrame) -> DataFrame:
    """Per (pickup zone, dropoff zone) over route trips: counts and rounded statistics."""
    return route_trips(trips).groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count().alias("trip_count"),
        round2(F.avg("trip_distance")).alias("avg_distance"),
        round2(F.min("trip_distance")).alias("min_distance"),
        round2(F.max("trip_distance")).alias("max_distance"),
        round2(F.avg("fare_amount")).alias("avg_fare"),
        round2(F.sum("fare_amount")).alias("total_fare"),
        round2(F.avg("tip_percentage")).alias("avg_tip_percentage"),
        round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
        round2(F.min("trip_duration_minutes")).alias("min_duration_minutes"),
        round2(F.max("trip_duration_minutes")).alias("max_duration_minutes"),
        round2(F.avg("total_amount")).alias("avg_total_amount"),
    )


def route_order() -> list[Column]:
    return [F.col("trip_count").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]


def top_routes(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` busiest routes; ties broken by pickup zone, then dropoff zone.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``n`` and only those are merged, never the full route list.
    """
    return route_stats(trips).orderBy(*route_order()).limit(n)


def zone_day_metrics(trips: DataFrame) -> DataFrame:
    """Unrounded trips, revenue and mean distance per pickup zone and pickup day.

    ``trip_date`` is midnight as a zone-less timestamp. Revenue is summed in
    whole cents, so equal revenues compare equal whatever the summation order;
    ranks and growth labels downstream depend on that.
    """
    return trips.groupBy("pickup_location_id", day_start("pickup_datetime").alias("trip_date")).agg(
        _count().alias("daily_trips"),
        exact_money_sum("total_amount").alias("daily_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def dense_rank_desc(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Dense rank of ``value`` descending over all rows, without a single-partition window.

    The distinct values are split into ranges at approximate quantiles (at
    most ``buckets - 1`` cut points, collected as literals). Each range is
    ranked by a window partitioned by range, and the number of distinct
    values in the higher ranges is added. Only the per-range count table, at
    most ``buckets`` rows, is ordered as a whole.
    """
    distinct = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    qs = [i / buckets for i in range(1, buckets)]
    row = distinct.agg(F.percentile_approx("_v", qs, 10000).alias("_cuts")).first()
    cuts = sorted(set(row["_cuts"] or [])) if row is not None else []
    # A value's range is the number of cut points strictly below it.
    rng = F.lit(0)
    for c in cuts:
        rng = rng + F.when(F.col("_v") > F.lit(c), 1).otherwise(0)
    ranked = distinct.withColumn("_range", rng).withColumn(
        "_local", F.dense_rank().over(Window.partitionBy("_range").orderBy(F.col("_v").desc()))
    )
    offsets = (
        ranked.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_range", "_offset")
    )
    ranks = ranked.join(F.broadcast(offsets), "_range").select(
        F.col("_v"), (F.col("_offset") + F.col("_local")).cast("long").alias(out)
    )
    return df.join(ranks, df[value] == ranks["_v"], "left").drop("_v")


def _with_zone_day_windows(metrics: DataFrame) -> DataFrame:
    """Adds the within-day ranks and share, and the within-zone average and lag."""
    by_day = Window.partitionBy("trip_date")
    by_zone = Window.partitionBy("pickup_location_id").orderBy("trip_date")
    return (
        metrics.withColumn(
            "revenue_rank",
            F.row_number()
            .over(by_day.orderBy(F.col("daily_revenue").desc(), F.col("pickup_location_id").asc_nulls_last()))
            .cast("long"),
        )
        .withColumn("trip_volume_rank", F.rank().over(by_day.orderBy(F.col("daily_trips").desc())).cast("long"))
        .withColumn(
            "pct_of_daily_revenue",
            round2(F.try_divide(100.0 * F.col("daily_revenue"), F.sum("daily_revenue").over(by_day))),
        )
        .withColumn("trips_7day_avg", round2(F.avg("daily_trips").over(by_zone.rowsBetween(-6, 0))))
        .withColumn("prev_day_revenue", F.lag("daily_revenue").over(by_zone))
    )


def _revenue_change() -> Column:
    return F.col("daily_revenue") - F.col("prev_day_revenue")


def zone_day_windows(metrics: DataFrame) -> DataFrame:
    """Ranks, revenue share, seven-row trip average and day-over-day change per zone-day.

    ``revenue_rank``, ``trip_volume_rank`` and the share are computed within
    each day; the trip average and the lag run over each zone's own rows in
    day order, so days without trips are skipped rather than counted as zero.
    ``distance_rank`` is a dense rank over all zone-days of the mean distance
    taken to eight decimals, so summation order cannot split a tie.
    """
    # The zone-day table is read several times below (quantiles, ranks, the
    # final join); a checkpoint stores it once and cuts its lineage.
    metrics = metrics.checkpoint()
    out = _with_zone_day_windows(metrics).withColumn("_dist_key", F.col("avg_distance").cast("decimal(28,8)"))
    out = dense_rank_desc(out, "_dist_key", "distance_rank")
    return out.select(
        "pickup_location_id",
        "trip_date",
        "daily_trips",
        "daily_revenue",
        "avg_distance",
        "revenue_rank",
        "trip_volume_rank",
        "distance_rank",
        "pct_of_daily_revenue",
        "trips_7day_avg",
        "prev_day_revenue",
        round2(_revenue_change()).alias("revenue_change"),
    )


def location_rankings(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue pickup zones of each day, with windows and a trend label.

    The cut comes after every window, so shares, averages and lags still count
    the zone-days that do not make the top ``n``. The trend reads the
    unrounded change: a zone's first day, or an equal revenue, is 'Stable'.
    """
    return (
        _with_zone_day_windows(zone_day_metrics(trips))
        .where(F.col("revenue_rank") <= n)
        .select(
            "trip_date",
            "pickup_location_id",
            "daily_trips",
            "daily_revenue",
            "revenue_rank",
            "trip_volume_rank",
            "pct_of_daily_revenue",
            "trips_7day_avg",
            "prev_day_revenue",
            round2(_revenue_change()).alias("revenue_change"),
            trend_label(_revenue_change()).alias("trend"),
        )
        .orderBy(*published_order("location_rankings"))
    )


def published_order(mart: str) -> list[Column]:
    """The row order a mart is published in, which stored files don't keep."""
    newest_first = F.col("trip_date").desc()
    return {
        "daily_trip_summary": [newest_first, F.col("total_trips").desc(), F.col("pickup_location_id").asc_nulls_last()],
        "hourly_demand": [newest_first, F.col("hour_of_day").asc()],
        "payment_analysis": payment_order(),
        "top_routes": route_order(),
        "location_rankings": [newest_first, F.col("revenue_rank").asc()],
    }[mart]


def monthly_zone_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup month and pickup zone.

    The month is the pickup's own, so late rows count in the month they
    happened, not the month of the file that delivered them.
    """
    return (
        trips.groupBy(month_start("pickup_datetime").alias("trip_month"), "pickup_location_id")
        .agg(
            _count().alias("total_trips"),
            round2(F.sum("total_amount")).alias("total_revenue"),
            round2(F.avg("fare_amount")).alias("avg_fare"),
        )
        .orderBy(F.col("trip_month").desc(), F.col("total_trips").desc(), F.col("pickup_location_id").asc_nulls_last())
    )


def route_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean fare per route and pickup hour, for every route."""
    return (
        route_trips(trips)
        .groupBy("pickup_location_id", "dropoff_location_id", hour_of_day("pickup_datetime").alias("hour_of_day"))
        .agg(
            _count().alias("trips"),
            round2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
            round2(F.avg("fare_amount")).alias("avg_fare"),
        )
    )


def credit_card_tip_by_hour(trips: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percentage per pickup hour over card payments (code 1)."""
    return (
        trips.where(F.col("payment_type") == 1)
        .groupBy(hour_of_day("pickup_datetime").alias("hour_of_day"))
        .agg(_count().alias("trips"), round2(F.avg("tip_percentage")).alias("avg_tip_percentage"))
        .orderBy("hour_of_day")
    )


# ---- the same results as SQL ---------------------------------------------------
# Each mart written as SQL over the trip tables, for checking the DataFrame code
# against another engine. ``R(x)`` is the same two-decimal rounding as round2.


def _r(x: str) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(28,8)), 2) AS DOUBLE)"


def daily_trip_summary_sql(staged_sql: str) -> str:
    """The daily summary over the staged trips that ``staged_sql`` returns."""
    return f"""
WITH staged AS ({staged_sql})
SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_location_id,
  CAST(count(*) AS BIGINT) AS total_trips,
  {_r('avg(trip_distance)')} AS avg_distance,
  {_r('min(trip_distance)')} AS min_distance,
  {_r('max(trip_distance)')} AS max_distance,
  {_r('avg(fare_amount)')} AS avg_fare,
  {_r('sum(fare_amount)')} AS total_fare,
  {_r('avg(tip_amount)')} AS avg_tip,
  {_r('avg(tip_percentage)')} AS avg_tip_percentage,
  {_r('sum(total_amount)')} AS total_revenue,
  {_r('avg(passenger_count)')} AS avg_passengers,
  {_r('avg(trip_duration_minutes)')} AS avg_duration_minutes
FROM staged
GROUP BY 1, 2
ORDER BY trip_date DESC, total_trips DESC, pickup_location_id ASC NULLS LAST
"""


DAILY_TRIP_SUMMARY_SQL = daily_trip_summary_sql(STAGED_TRIPS_SQL)

# The daily summary after a later delivery: staged trips of all three tables.
DAILY_TRIP_SUMMARY_ALL_TABLES_SQL = daily_trip_summary_sql(staged_trips_sql(ALL_RAW_TRIPS_SQL))

# The stored daily summary's rows for one pickup zone, as the lookup job reads them.
ZONE_237_DAILY_SQL = f"SELECT * FROM ({DAILY_TRIP_SUMMARY_SQL}) AS daily WHERE pickup_location_id = 237"

def hourly_demand_sql(staged_sql: str) -> str:
    """The hourly demand mart over the staged trips that ``staged_sql`` returns."""
    return f"""
WITH staged AS ({staged_sql})
SELECT CAST(pickup_datetime AS DATE) AS trip_date,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
  CAST(count(*) AS BIGINT) AS trip_count,
  {_r('avg(fare_amount)')} AS avg_fare,
  {_r('sum(fare_amount)')} AS total_fare,
  {_r('avg(tip_percentage)')} AS avg_tip_percentage,
  {_r('avg(trip_distance)')} AS avg_distance,
  {_r('avg(trip_duration_minutes)')} AS avg_duration_minutes,
  {_r('avg(passenger_count)')} AS avg_passengers,
  {_r('sum(total_amount)')} AS total_revenue
FROM staged
GROUP BY 1, 2, 3
ORDER BY trip_date DESC, hour_of_day
"""


HOURLY_DEMAND_SQL = hourly_demand_sql(STAGED_TRIPS_SQL)

PAYMENT_ANALYSIS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT trip_date,
  CASE WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash'
       WHEN payment_type = 3 THEN 'No Charge' WHEN payment_type = 4 THEN 'Dispute'
       ELSE 'Unknown' END AS payment_method,
  trip_count, total_revenue, avg_total_amount, avg_fare_amount, avg_tip_amount, avg_tip_percentage
FROM (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, payment_type,
    CAST(count(*) AS BIGINT) AS trip_count,
    {_r('sum(total_amount)')} AS total_revenue,
    {_r('avg(total_amount)')} AS avg_total_amount,
    {_r('avg(fare_amount)')} AS avg_fare_amount,
    {_r('avg(tip_amount)')} AS avg_tip_amount,
    {_r('avg(CASE WHEN fare_amount > 0 THEN tip_percentage END)')} AS avg_tip_percentage
  FROM staged GROUP BY 1, 2
)
ORDER BY trip_date DESC, trip_count DESC, payment_method, total_revenue NULLS LAST,
  avg_total_amount NULLS LAST, avg_fare_amount NULLS LAST, avg_tip_amount NULLS LAST, avg_tip_percentage NULLS LAST
"""

ROUTE_STATS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT pickup_location_id, dropoff_location_id,
  CAST(count(*) AS BIGINT) AS trip_count,
  {_r('avg(trip_distance)')} AS avg_distance,
  {_r('min(trip_distance)')} AS min_distance,
  {_r('max(trip_distance)')} AS max_distance,
  {_r('avg(fare_amount)')} AS avg_fare,
  {_r('sum(fare_amount)')} AS total_fare,
  {_r('avg(tip_percentage)')} AS avg_tip_percentage,
  {_r('avg(trip_duration_minutes)')} AS avg_duration_minutes,
  {_r('min(trip_duration_minutes)')} AS min_duration_minutes,
  {_r('max(trip_duration_minutes)')} AS max_duration_minutes,
  {_r('avg(total_amount)')} AS avg_total_amount
FROM staged
WHERE pickup_location_id != dropoff_location_id
GROUP BY 1, 2
"""

TOP_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_STATS_SQL}) AS routes
ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
LIMIT 100
"""

ZONE_DAY_METRICS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT pickup_location_id,
  CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date,
  CAST(count(*) AS BIGINT) AS daily_trips,
  CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS daily_revenue,
  avg(trip_distance) AS avg_distance
FROM staged
GROUP BY 1, 2
"""

_ZONE_DAY_WINDOWS_BODY = """
  row_number() OVER (PARTITION BY trip_date ORDER BY daily_revenue DESC, pickup_location_id ASC NULLS LAST)
    AS revenue_rank,
  rank() OVER (PARTITION BY trip_date ORDER BY daily_trips DESC) AS trip_volume_rank,
  dense_rank() OVER (ORDER BY CAST(avg_distance AS DECIMAL(28,8)) DESC) AS distance_rank,
  {pct} AS pct_of_daily_revenue,
  {avg7} AS trips_7day_avg,
  lag(daily_revenue) OVER (PARTITION BY pickup_location_id ORDER BY trip_date) AS prev_day_revenue,
  daily_revenue - lag(daily_revenue) OVER (PARTITION BY pickup_location_id ORDER BY trip_date) AS change
""".format(
    pct=_r("100.0 * daily_revenue / sum(daily_revenue) OVER (PARTITION BY trip_date)"),
    avg7=_r(
        "avg(daily_trips) OVER (PARTITION BY pickup_location_id ORDER BY trip_date "
        "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    ),
)

ZONE_DAY_WINDOWS_SQL = f"""
SELECT pickup_location_id, trip_date, daily_trips, daily_revenue, avg_distance,
  CAST(revenue_rank AS BIGINT) AS revenue_rank, CAST(trip_volume_rank AS BIGINT) AS trip_volume_rank,
  CAST(distance_rank AS BIGINT) AS distance_rank, pct_of_daily_revenue, trips_7day_avg,
  prev_day_revenue, {_r('change')} AS revenue_change
FROM (SELECT *, {_ZONE_DAY_WINDOWS_BODY} FROM ({ZONE_DAY_METRICS_SQL}) AS m) AS w
"""

LOCATION_RANKINGS_SQL = f"""
SELECT trip_date, pickup_location_id, daily_trips, daily_revenue,
  CAST(revenue_rank AS BIGINT) AS revenue_rank, CAST(trip_volume_rank AS BIGINT) AS trip_volume_rank,
  pct_of_daily_revenue, trips_7day_avg, prev_day_revenue, {_r('change')} AS revenue_change,
  CASE WHEN change > 0 THEN 'Growth' WHEN change < 0 THEN 'Decline' ELSE 'Stable' END AS trend
FROM (SELECT *, {_ZONE_DAY_WINDOWS_BODY} FROM ({ZONE_DAY_METRICS_SQL}) AS m) AS w
WHERE revenue_rank <= 10
ORDER BY trip_date DESC, revenue_rank
"""

MONTHLY_ZONE_SUMMARY_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, pickup_location_id,
  CAST(count(*) AS BIGINT) AS total_trips,
  {_r('sum(total_amount)')} AS total_revenue,
  {_r('avg(fare_amount)')} AS avg_fare
FROM staged GROUP BY 1, 2
"""

ROUTE_HOUR_PROFILE_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT pickup_location_id, dropoff_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS trips,
  {_r('avg(trip_duration_minutes)')} AS avg_duration_minutes,
  {_r('avg(fare_amount)')} AS avg_fare
FROM staged
WHERE pickup_location_id != dropoff_location_id
GROUP BY 1, 2, 3
"""

CREDIT_CARD_TIP_BY_HOUR_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS trips,
  {_r('avg(tip_percentage)')} AS avg_tip_percentage
FROM staged WHERE payment_type = 1
GROUP BY 1 ORDER BY 1
"""
