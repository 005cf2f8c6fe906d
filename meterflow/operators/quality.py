"""Declarative data checks and the report that runs them.

A check returns its failing rows (or values); it passes when that result is
empty. :func:`quality_report` runs a list of checks with one aggregation pass
per relation for the row checks, plus one grouped count per uniqueness check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .marts import DAILY_TRIP_SUMMARY_SQL, HOURLY_DEMAND_SQL, TOP_ROUTES_SQL
from .staging import STAGED_TRIPS_SQL


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts.

    A grouped count with map-side partial aggregation; NULLs never fail.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def out_of_range(column: str, low: float | None, high: float | None) -> Column:
    """True when the value is outside the inclusive range; NULL values pass."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return F.coalesce(cond, F.lit(False))


def check_range(df: DataFrame, column: str, low: float | None, high: float | None) -> DataFrame:
    """Rows whose ``column`` lies below ``low`` or above ``high`` (both inclusive bounds)."""
    return df.where(out_of_range(column, low, high))


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    name: str  # 'not_null', 'unique' or 'accepted_range'
    low: float | None = None
    high: float | None = None


# The checks declared on staged trips and the marts, in report order.
DECLARED_CHECKS: list[Check] = [
    Check("stage_trips", "trip_id", "unique"),
    Check("stage_trips", "trip_id", "not_null"),
    Check("stage_trips", "pickup_datetime", "not_null"),
    Check("stage_trips", "dropoff_datetime", "not_null"),
    Check("stage_trips", "trip_duration_minutes", "not_null"),
    Check("stage_trips", "passenger_count", "not_null"),
    Check("stage_trips", "trip_distance", "not_null"),
    Check("stage_trips", "trip_distance", "accepted_range", 0, 100),
    Check("stage_trips", "fare_amount", "not_null"),
    Check("stage_trips", "fare_amount", "accepted_range", 0, 1000),
    Check("stage_trips", "total_amount", "not_null"),
    Check("daily_trip_summary", "trip_date", "not_null"),
    Check("daily_trip_summary", "total_trips", "not_null"),
    Check("hourly_demand", "trip_date", "not_null"),
    Check("hourly_demand", "hour_of_day", "not_null"),
    Check("hourly_demand", "hour_of_day", "accepted_range", 0, 23),
    Check("hourly_demand", "day_of_week", "accepted_range", 0, 6),
    Check("top_routes", "pickup_location_id", "not_null"),
    Check("top_routes", "dropoff_location_id", "not_null"),
    Check("top_routes", "trip_count", "not_null"),
]


def quality_report(spark: SparkSession, relations: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """One row per check with its failure count.

    not_null counts NULL rows; accepted_range counts rows outside the
    inclusive range (NULL passes); unique counts non-NULL values that occur
    more than once.
    """
    checks = checks if checks is not None else DECLARED_CHECKS
    parts: list[DataFrame] = []
    row_checks: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        if chk.name == "unique":
            parts.append(
                check_unique(relations[chk.relation], chk.column).agg(
                    F.lit(i).alias("_order"),
                    F.lit(chk.relation).alias("relation"),
                    F.lit(chk.column).alias("column_name"),
                    F.lit(chk.name).alias("check_name"),
                    F.count(F.lit(1)).cast("long").alias("failures"),
                )
            )
        else:
            row_checks.setdefault(chk.relation, []).append((i, chk))
    for rel, items in row_checks.items():
        aggs = []
        for i, chk in items:
            if chk.name == "not_null":
                failing = F.col(chk.column).isNull()
            elif chk.name == "accepted_range":
                failing = out_of_range(chk.column, chk.low, chk.high)
            else:
                raise ValueError(f"unknown check {chk.name}")
            aggs.append(F.count_if(failing).cast("long").alias(f"c{i}"))
        counts = relations[rel].agg(*aggs)
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("_order"),
                            F.lit(chk.relation).alias("relation"),
                            F.lit(chk.column).alias("column_name"),
                            F.lit(chk.name).alias("check_name"),
                            F.col(f"c{i}").alias("failures"),
                        )
                        for i, chk in items
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


# ---- the same results as SQL ---------------------------------------------------
# The example checks and the declared-check report written as SQL.

NOT_NULL_PICKUP_FAILURES_SQL = "SELECT * FROM trip_records WHERE tpep_pickup_datetime IS NULL"

REPEATED_PICKUP_TIMES_SQL = """
SELECT tpep_pickup_datetime AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

DISTANCE_OUT_OF_RANGE_SQL = "SELECT * FROM trip_records WHERE trip_distance < 0 OR trip_distance > 100"


def _check_sql(chk: Check) -> str:
    if chk.name == "unique":
        cond = (
            f"(SELECT count(*) FROM (SELECT {chk.column} FROM {chk.relation} WHERE {chk.column} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1))"
        )
        return (
            f"SELECT '{chk.relation}' AS relation, '{chk.column}' AS column_name, '{chk.name}' AS check_name, "
            f"CAST({cond} AS BIGINT) AS failures"
        )
    if chk.name == "not_null":
        cond = f"{chk.column} IS NULL"
    else:
        cond = f"({chk.column} < {chk.low} OR {chk.column} > {chk.high})"
    return (
        f"SELECT '{chk.relation}' AS relation, '{chk.column}' AS column_name, '{chk.name}' AS check_name, "
        f"CAST((SELECT count(*) FROM {chk.relation} WHERE {cond}) AS BIGINT) AS failures"
    )


QUALITY_REPORT_SQL = (
    f"WITH stage_trips AS ({STAGED_TRIPS_SQL}), daily_trip_summary AS ({DAILY_TRIP_SUMMARY_SQL}), "
    f"hourly_demand AS ({HOURLY_DEMAND_SQL}), top_routes AS ({TOP_ROUTES_SQL}) "
    + " UNION ALL ".join(_check_sql(c) for c in DECLARED_CHECKS)
)
