"""Reports on the fleet and its revenue: taxis in use, zone balance, voids, boroughs, re-sent files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import duration_minutes, hour_of_day, month_start, payment_label, round2, trip_date
from ..schema import RAW_COLUMNS, STAGED_KEY, TRIP_KEY
from ..sources.trips import RAW_TRIPS_SQL, conformed_select
from .staging import STAGED_TRIPS_SQL

HOUR_MICROS = 3_600_000_000


def _hour_number(ts: Column) -> Column:
    """Clock hours from the start of 1970 to a zone-less timestamp's hour."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def _micros_into_hour(ts: Column) -> Column:
    return F.minute(ts) * F.lit(60_000_000).cast("long") + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def fleet_in_use(staged: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: the most trips at one moment, and their mean number.

    Trips become +1 at pickup and -1 at dropoff, added up per moment before
    anything else. Running sums then need only one hour's moments at a time;
    what each hour starts with comes from the table of hourly changes, which
    has one row per hour of the calendar and is the only one ordered as a whole.
    """
    moments = (
        staged.select(
            F.explode(
                F.array(
                    F.struct(F.col("pickup_datetime").alias("ts"), F.lit(1).alias("change")),
                    F.struct(F.col("dropoff_datetime").alias("ts"), F.lit(-1).alias("change")),
                )
            ).alias("e")
        )
        .groupBy(_hour_number(F.col("e.ts")).alias("hour"), _micros_into_hour(F.col("e.ts")).alias("at"))
        .agg(F.sum("e.change").alias("change"))
    )
    calendar = Window.orderBy("hour")
    after = F.sum("change").over(calendar)
    hours = (
        moments.groupBy("hour")
        .agg(F.sum("change").alias("change"))
        .select("hour", (after - F.col("change")).alias("before"), after.alias("after"), F.lead("hour").over(calendar).alias("next"))
    )
    # Hours without any pickup or dropoff carry on with the trips under way.
    quiet = hours.where("after > 0 and next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("before")
    )
    openings = hours.select("hour", "before").unionByName(quiet).select("hour", F.lit(0).cast("long").alias("at"), F.col("before").alias("change"))
    states = moments.unionByName(openings).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("hour").orderBy("at")
    lasting = F.coalesce(F.lead("at").over(within), F.lit(HOUR_MICROS)) - F.col("at")
    return (
        states.select("hour", F.sum("change").over(within).alias("trips"), lasting.alias("micros"))
        .groupBy("hour")
        .agg(F.max("trips").alias("peak_trips"), (F.sum(F.col("trips") * F.col("micros")) / F.lit(float(HOUR_MICROS))).alias("avg_trips"))
        .where("peak_trips > 0")
        .select(
            F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("trip_date"),
            F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"),
            "peak_trips",
            "avg_trips",
        )
    )


def zone_hour_balance(staged: DataFrame) -> DataFrame:
    """Per zone and clock hour: taxis leaving, taxis arriving, and the net arrivals since midnight."""
    def end_of_trip(zone: str, ts: str, leaves: int) -> Column:
        return F.struct(
            F.col(zone).alias("zone_id"),
            trip_date(ts).alias("trip_date"),
            hour_of_day(ts).alias("hour_of_day"),
            F.lit(leaves).alias("leaves"),
        )

    ends = F.array(
        end_of_trip("pickup_location_id", "pickup_datetime", 1), end_of_trip("dropoff_location_id", "dropoff_datetime", 0)
    )
    counts = staged.select(F.inline(ends)).groupBy("zone_id", "trip_date", "hour_of_day").agg(
        F.sum("leaves").alias("pickups"), F.sum(1 - F.col("leaves")).alias("dropoffs")
    )
    so_far = Window.partitionBy("zone_id", "trip_date").orderBy("hour_of_day")
    return counts.withColumn("net_since_midnight", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


def net_daily_revenue(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Revenue per pickup date and zone, with and without the trips that a negative copy in ``raw`` voids."""
    void_key = [(-F.col(c) if c == "fare_amount" else F.col(c)).alias(f"void_{c}") for c in TRIP_KEY]
    voids = raw.where("total_amount < 0").select(*void_key).distinct().withColumn("voided", F.lit(True))
    same = [F.col(s).eqNullSafe(F.col(f"void_{r}")) for s, r in zip(STAGED_KEY, TRIP_KEY)]
    kept = F.when(F.col("voided").isNull(), F.col("total_amount")).otherwise(0.0)
    return (
        staged.join(voids, same, "left")
        .groupBy(trip_date("pickup_datetime").alias("trip_date"), "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("voided").alias("voided_trips"),
            round2(F.sum("total_amount")).alias("gross_revenue"),
            round2(F.sum(kept)).alias("net_revenue"),
        )
    )


def borough_daily_summary(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and borough; trips without a known borough count as 'Unknown'.

    Trips are added up per zone first, so the lookup joins a few rows a day.
    """
    by_zone = staged.groupBy(trip_date("pickup_datetime").alias("trip_date"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    boroughs = zones.groupBy(F.col("LocationID").alias("zone")).agg(F.min("Borough").alias("borough"))
    return (
        by_zone.join(boroughs, F.col("pickup_location_id") == F.col("zone"), "left")
        .groupBy("trip_date", F.coalesce("borough", F.lit("Unknown")).alias("borough"))
        .agg(F.sum("trips").alias("total_trips"), round2(F.sum("revenue")).alias("total_revenue"))
    )


def redelivery_changes(first: DataFrame, later: DataFrame, resent: Sequence[str]) -> DataFrame:
    """Per trip of the files named in ``resent``: whether the later delivery adds, omits, restates or keeps it.

    Both inputs have the raw columns. Rows are dealt out by trip before equal
    ones are counted as one: a task then holds only the rows of its own trips,
    never all different rows of the piece of a file that it reads.
    """
    marked = [
        df.where(F.col("source_file").isin(list(resent))).select(*RAW_COLUMNS, F.lit(i).alias("delivery"))
        for i, df in enumerate((first, later))
    ]
    key = ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    key += ["passenger_count", "fare_amount", "trip_distance"]
    versions = marked[0].unionByName(marked[1]).repartition(*key).groupBy(*RAW_COLUMNS).agg(
        F.min("delivery").alias("since"), F.max("delivery").alias("until")
    )
    before, after = F.col("since") == 0, F.col("until") == 1
    change = (
        F.when(F.min("since") == 1, "added")
        .when(F.max("until") == 0, "missing")
        .when(F.bool_and(before & after), "unchanged")
        .otherwise("restated")
    )
    return versions.groupBy(*key).agg(
        change.alias("change"),
        F.min(F.when(before, F.col("total_amount"))).alias("total_before"),
        F.min(F.when(after, F.col("total_amount"))).alias("total_after"),
    )


def taxi_turnaround(staged: DataFrame) -> DataFrame:
    """Per zone and hour of dropoff: trips that ended, how many a later pickup there followed, and the median wait for it.

    A dropoff looks for the next pickup within its own day first, where one task
    needs only a zone's events of that day. Failing that, the next one is the
    first pickup of a later day, found in the table of first pickups, which
    has one row per zone and day.
    """
    def event(zone: str, ts: str, is_pickup: bool) -> Column:
        pickup = F.col(ts) if is_pickup else F.lit(None).cast("timestamp_ntz")
        return F.struct(F.col(zone).alias("zone_id"), F.to_date(ts).alias("day"), F.col(ts).alias("ts"), pickup.alias("pickup"))

    ends = F.array(event("pickup_location_id", "pickup_datetime", True), event("dropoff_location_id", "dropoff_datetime", False))
    events = staged.select(F.inline(ends)).where("zone_id is not null")
    # Backwards in time, the least pickup so far is the next one; the range includes those of the same moment.
    later_that_day = Window.partitionBy("zone_id", "day").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy("zone_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("zone_id", "day").agg(F.min("pickup").alias("first"))
    days = days.select("zone_id", "day", F.min("first").over(later_days).alias("after"))
    dropoffs = events.withColumn("next", F.min("pickup").over(later_that_day)).where("pickup is null")
    wait = duration_minutes("ts", F.coalesce("next", "after"))
    return (
        dropoffs.join(days, ["zone_id", "day"])
        .groupBy("zone_id", hour_of_day("ts").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("dropoffs"),
            F.count(wait).alias("followed"),
            F.percentile(wait, 0.5).alias("median_wait_minutes"),
        )
    )


def demand_totals(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by borough, month and payment method, and for every way to leave some of them out.

    Trips are added up once per zone, month and payment code; all subtotals
    come from those few rows. A column that a row isn't grouped by is NULL and
    its flag is true.
    """
    counted = staged.groupBy("pickup_location_id", month_start("pickup_datetime").alias("trip_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    boroughs = zones.groupBy(F.col("LocationID").alias("zone")).agg(F.min("Borough").alias("borough"))
    flags = {"all_boroughs": "borough", "all_months": "trip_month", "all_methods": "payment_method"}
    totals = (
        counted.join(boroughs, F.col("pickup_location_id") == F.col("zone"), "left")
        .select(
            F.coalesce("borough", F.lit("Unknown")).alias("borough"), "trip_month",
            payment_label("payment_type").alias("payment_method"), "trips", "revenue",
        )
        .cube(*flags.values())
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()],
            F.sum("trips").alias("trips"), round2(F.sum("revenue")).alias("revenue"),
        )
    )
    return totals.select(*[c for pair in flags.items() for c in pair], "trips", "revenue")


# ---- the same results as SQL ---------------------------------------------------

TAXI_TURNAROUND_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL}),
pickups AS (SELECT DISTINCT pickup_location_id AS zone_id, pickup_datetime AS t FROM staged WHERE pickup_location_id IS NOT NULL),
waits AS (
  SELECT s.dropoff_location_id AS zone_id, CAST(hour(s.dropoff_datetime) AS INTEGER) AS hour_of_day,
    (epoch_us(p.t) - epoch_us(s.dropoff_datetime)) / 60000000.0 AS wait
  FROM staged s ASOF LEFT JOIN pickups p ON s.dropoff_location_id = p.zone_id AND s.dropoff_datetime <= p.t
  WHERE s.dropoff_location_id IS NOT NULL
)
SELECT zone_id, hour_of_day, count(*) AS dropoffs, count(wait) AS followed,
  CAST(median(wait) AS DOUBLE) AS median_wait_minutes
FROM waits GROUP BY 1, 2
"""

DEMAND_TOTALS_SQL = f"""
WITH trips AS (
  SELECT coalesce(z.Borough, 'Unknown') AS borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute'
      ELSE 'Unknown' END AS payment_method, total_amount
  FROM ({STAGED_TRIPS_SQL}) AS s LEFT JOIN taxi_zones z ON z.LocationID = s.pickup_location_id
)
SELECT grouping(borough) = 1 AS all_boroughs, borough, grouping(trip_month) = 1 AS all_months, trip_month,
  grouping(payment_method) = 1 AS all_methods, payment_method, count(*) AS trips,
  CAST(ROUND(CAST(sum(total_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS revenue
FROM trips GROUP BY CUBE (borough, trip_month, payment_method) HAVING count(*) > 0
"""

# Trips under way, counted directly: per hour, at each pickup in it and at its start.
FLEET_IN_USE_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL}),
spans AS (
  SELECT pickup_datetime AS p, dropoff_datetime AS d,
    unnest(generate_series(date_trunc('hour', pickup_datetime),
      date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h
  FROM staged
),
clipped AS (SELECT h, greatest(p, h) AS s, least(d, h + INTERVAL 1 HOUR) AS e FROM spans),
changes AS (
  SELECT h, t, sum(c) AS c FROM (SELECT h, s AS t, 1 AS c FROM clipped UNION ALL SELECT h, e, -1 FROM clipped) GROUP BY h, t
),
running AS (SELECT h, sum(c) OVER (PARTITION BY h ORDER BY t) AS n FROM changes),
peaks AS (SELECT h, max(n) AS peak FROM running GROUP BY h),
means AS (SELECT h, sum(epoch_us(e) - epoch_us(s)) / 3600000000.0 AS mean FROM clipped GROUP BY h)
SELECT CAST(h AS DATE) AS trip_date, CAST(hour(h) AS INTEGER) AS hour_of_day,
  CAST(peak AS BIGINT) AS peak_trips, CAST(mean AS DOUBLE) AS avg_trips
FROM peaks JOIN means USING (h)
"""

ZONE_HOUR_BALANCE_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL}),
ends AS (
  SELECT pickup_location_id AS zone_id, pickup_datetime AS t, 1 AS p, 0 AS d FROM staged
  UNION ALL SELECT dropoff_location_id, dropoff_datetime, 0, 1 FROM staged
),
counts AS (
  SELECT zone_id, CAST(t AS DATE) AS trip_date, CAST(hour(t) AS INTEGER) AS hour_of_day,
    CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
  FROM ends GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(dropoffs - pickups) OVER (PARTITION BY zone_id, trip_date ORDER BY hour_of_day) AS BIGINT) AS net_since_midnight
FROM counts
"""

NET_DAILY_REVENUE_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL}), raw AS ({RAW_TRIPS_SQL}),
marked AS (
  SELECT s.*, EXISTS (
    SELECT 1 FROM raw v WHERE v.total_amount < 0 AND v.tpep_pickup_datetime = s.pickup_datetime
      AND v.tpep_dropoff_datetime = s.dropoff_datetime AND v.passenger_count = s.passenger_count
      AND v.trip_distance = s.trip_distance AND v.fare_amount = -s.fare_amount
      AND coalesce(v.PULocationID, -1) = coalesce(s.pickup_location_id, -1)
      AND coalesce(v.DOLocationID, -1) = coalesce(s.dropoff_location_id, -1)) AS voided
  FROM staged s
)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_location_id, count(*) AS trips,
  count(*) FILTER (WHERE voided) AS voided_trips,
  CAST(ROUND(CAST(sum(total_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS gross_revenue,
  CAST(ROUND(CAST(coalesce(sum(total_amount) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,8)), 2) AS DOUBLE) AS net_revenue
FROM marked GROUP BY 1, 2
"""

BOROUGH_DAILY_SUMMARY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, coalesce(z.Borough, 'Unknown') AS borough,
  count(*) AS total_trips, CAST(ROUND(CAST(sum(total_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS total_revenue
FROM ({STAGED_TRIPS_SQL}) AS s LEFT JOIN taxi_zones z ON z.LocationID = s.pickup_location_id
GROUP BY 1, 2
"""

_FILE_TRIP_SQL = ", ".join(["source_file", *TRIP_KEY])
_SAME_TRIP_SQL = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in ["source_file", *TRIP_KEY])

REDELIVERY_CHANGES_SQL = f"""
WITH b0 AS ({conformed_select("trip_records")}), a0 AS ({conformed_select("trip_deliveries")}),
b AS (SELECT {_FILE_TRIP_SQL}, list_sort(list(DISTINCT hash(b0))) AS rows, min(total_amount) AS total FROM b0
  WHERE source_file IN (SELECT source_file FROM a0) GROUP BY ALL),
a AS (SELECT {_FILE_TRIP_SQL}, list_sort(list(DISTINCT hash(a0))) AS rows, min(total_amount) AS total FROM a0
  WHERE source_file IN (SELECT source_file FROM b0) GROUP BY ALL)
SELECT {", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "PULocationID", "DOLocationID", "passenger_count", "fare_amount", "trip_distance"])},
  CASE WHEN b.rows IS NULL THEN 'added' WHEN a.rows IS NULL THEN 'missing'
    WHEN a.rows = b.rows THEN 'unchanged' ELSE 'restated' END AS change,
  b.total AS total_before, a.total AS total_after
FROM b FULL JOIN a ON {_SAME_TRIP_SQL}
"""
