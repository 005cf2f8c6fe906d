"""Staging: from raw delivered rows to one valid row per distinct trip.

The order of the steps matters. Rows are validated first, so an invalid copy
(for example a zero total) never displaces a valid one; then copies of one trip
are reduced to a single survivor chosen by a fixed order; then columns are
renamed and the derived ones added.

Deduplication is ``row_number() == 1`` over a window partitioned by the trip
key. Catalyst turns that into a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task forwards at most one row per key: even a trip
delivered millions of times sends only one row per map task to its reducer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import duration_minutes, tip_percentage, trip_id
from ..schema import RAW_COLUMNS, STAGED_COLUMNS, SURVIVOR_ORDER, TRIP_KEY
from ..sources.trips import RAW_TRIPS_SQL

def _rules() -> list[tuple[str, Column]]:
    """Validity rules in the order a rejected row reports the first one it breaks.

    Each is (name, predicate that is true when the row breaks the rule).
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    fare = F.col("fare_amount")
    dist = F.col("trip_distance")
    pax = F.col("passenger_count")
    total = F.col("total_amount")
    return [
        ("pickup_missing", pickup.isNull()),
        ("dropoff_missing", dropoff.isNull()),
        ("dropoff_not_after_pickup", pickup.isNotNull() & dropoff.isNotNull() & (dropoff <= pickup)),
        ("fare_out_of_range", fare.isNull() | (fare <= 0) | (fare >= 1000)),
        ("distance_out_of_range", dist.isNull() | (dist <= 0) | (dist >= 100)),
        ("passengers_out_of_range", pax.isNull() | (pax <= 0) | (pax > 6)),
        ("total_not_positive", total.isNull() | (total <= 0)),
    ]


# Rule names in the order above.
RULE_NAMES = [
    "pickup_missing",
    "dropoff_missing",
    "dropoff_not_after_pickup",
    "fare_out_of_range",
    "distance_out_of_range",
    "passengers_out_of_range",
    "total_not_positive",
]


def valid_condition() -> Column:
    """The staging rules as one conjunction; NULL (treated as false) when a checked column is NULL.

    Written as plain comparisons on the columns (no NULL-to-false wrapper) so
    that the NULL checks on the timestamps reach the Parquet scan as pushed
    filters.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & (dropoff > pickup)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") < 1000)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100)
        & (F.col("passenger_count") > 0)
        & (F.col("passenger_count") <= 6)
        & (F.col("total_amount") > 0)
    )


def is_valid() -> Column:
    """True exactly for rows that pass every staging rule (never NULL)."""
    return F.coalesce(valid_condition(), F.lit(False))


def filter_valid(raw: DataFrame) -> DataFrame:
    """Rows that pass the staging rules, unchanged; repeats stay repeated.

    A NULL in any checked column rejects the row. The NULL checks on the
    timestamps reach the Parquet scan as pushed filters; the range checks on
    doubles stay just above it, because a NaN must first become NULL.
    """
    return raw.where(valid_condition())


def first_broken_rule() -> Column:
    """Name of the first rule a row breaks, or NULL when it breaks none."""
    expr = None
    for name, broken in _rules():
        expr = F.when(broken, name) if expr is None else expr.when(broken, name)
    return expr


def quarantine_invalid(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with ``reject_reason``: the first rule broken."""
    return raw.where(~is_valid()).withColumn("reject_reason", first_broken_rule())


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """Rows failing each rule (a row may count under several), plus ``any_rule``.

    One pass over the raw rows with a conditional count per rule; the single
    result row is turned into one row per rule.
    """
    rules = _rules()
    counts = raw.agg(
        *[F.count_if(broken).alias(name) for name, broken in rules],
        F.count_if(~is_valid()).alias("any_rule"),
    )
    names = [n for n, _ in rules] + ["any_rule"]
    return counts.unpivot([], names, "rule", "failing_rows").select(
        "rule", F.col("failing_rows").cast("long").alias("failing_rows")
    )


def survivor_order() -> list[Column]:
    """Order among copies of a trip: lowest total, then tip, then the rest, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER]


def deduplicate(valid: DataFrame, keys: list[str] | None = None, tie_break: Sequence[Column] = ()) -> DataFrame:
    """One row per trip key; NULL key values compare equal to each other.

    The survivor is the first copy in :func:`survivor_order`. The order covers
    every column, so the survivor does not depend on partitioning or on the
    order rows arrive in. ``tie_break`` orders copies that agree on all of it.
    """
    keys = keys or TRIP_KEY
    w = Window.partitionBy(*keys).orderBy(*survivor_order(), *tie_break)
    return valid.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def standardize(
    deduped: DataFrame,
    loaded_at: _dt.datetime | Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Rename to staged names, derive duration, tip percentage and trip id.

    ``loaded_at`` is a fixed run time, a column holding each row's load time,
    or None for the current time. ``extra_columns`` are carried through after
    the staged columns.
    """
    if isinstance(loaded_at, Column):
        stamp = loaded_at
    elif loaded_at is not None:
        stamp = F.lit(loaded_at).cast("timestamp")
    else:
        stamp = F.current_timestamp()
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return deduped.select(
        trip_id(
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "PULocationID",
            "DOLocationID",
            "passenger_count",
            "fare_amount",
            "trip_distance",
        ).alias("trip_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        duration_minutes(pickup, dropoff).alias("trip_duration_minutes"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        F.col("Airport_fee").alias("airport_fee"),
        "total_amount",
        tip_percentage("tip_amount", "fare_amount").alias("tip_percentage"),
        "payment_type",
        F.col("VendorID").alias("vendor_id"),
        F.col("RatecodeID").alias("rate_code_id"),
        stamp.cast("timestamp").alias("loaded_at"),
        *extra_columns,
    )


def stage_trips(raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Raw trips to staged trips: validate, deduplicate, rename and derive.

    ``loaded_at`` is one run time for all rows; pass a fixed value to make a
    rerun produce identical rows.
    """
    return standardize(deduplicate(filter_valid(raw.select(*RAW_COLUMNS))), loaded_at).select(*STAGED_COLUMNS)


def unstage(staged: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Staged trips back to raw names, for merging with newly delivered raw rows.

    ``store_and_fwd_flag`` and ``source_file`` are taken from the staged rows
    when they carry them, else NULL. ``extra_columns`` are kept as they are.
    """
    def kept(name: str) -> Column:
        return F.col(name) if name in staged.columns else F.lit(None).cast("string")

    return staged.select(
        F.col("vendor_id").alias("VendorID"),
        F.col("pickup_datetime").alias("tpep_pickup_datetime"),
        F.col("dropoff_datetime").alias("tpep_dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        F.col("rate_code_id").alias("RatecodeID"),
        kept("store_and_fwd_flag").alias("store_and_fwd_flag"),
        F.col("pickup_location_id").alias("PULocationID"),
        F.col("dropoff_location_id").alias("DOLocationID"),
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        F.col("airport_fee").alias("Airport_fee"),
        kept("source_file").alias("source_file"),
        *extra_columns,
    )


def duplicate_trip_report(valid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trip keys delivered more than once, with copies and distinct versions.

    Versions compare every column except ``source_file``, NULLs equal. Two
    aggregations rather than a distinct count: the first groups by key and
    version, which spreads a hot key's versions over many tasks; the second
    counts per key with map-side partial aggregation. No single task ever
    holds all copies of a hot trip.
    """
    keys = keys or TRIP_KEY
    others = [c for c in RAW_COLUMNS if c not in keys and c != "source_file"]
    per_version = valid.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("copies") > 1)
    )


def approx_distinct_trips(valid: DataFrame, rsd: float = 0.005, keys: list[str] | None = None) -> DataFrame:
    """Exact valid row count and a HyperLogLog++ estimate of distinct trip keys.

    A single aggregation with mergeable per-task sketches, far cheaper than the
    shuffle exact deduplication needs. NULL key values hash alike, so they
    compare equal as deduplication treats them.
    """
    keys = keys or TRIP_KEY
    return valid.agg(
        F.count(F.lit(1)).cast("long").alias("valid_rows"),
        F.approx_count_distinct(F.struct(*keys), rsd).cast("double").alias("distinct_trips_estimate"),
    )


# ---- the same results as SQL ---------------------------------------------------
# The same steps written as SQL over the tables ``trip_records`` and
# ``trip_records_legacy``, for checking the DataFrame code against another
# engine. Rounding and key text follow the DataFrame code exactly.

VALID_CONDITION_SQL = """
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND fare_amount > 0 AND fare_amount < 1000
    AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count > 0 AND passenger_count <= 6
    AND total_amount > 0
"""

def valid_trips_sql(raw_sql: str) -> str:
    """Rows of ``raw_sql`` that pass validation."""
    return f"SELECT * FROM ({raw_sql}) AS raw WHERE {VALID_CONDITION_SQL}"


VALID_TRIPS_SQL = valid_trips_sql(RAW_TRIPS_SQL)

# Rows that fail validation, with the first rule broken.
QUARANTINED_TRIPS_SQL = f"""
SELECT *, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
    WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
    WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'dropoff_not_after_pickup'
    WHEN fare_amount IS NULL OR fare_amount <= 0 OR fare_amount >= 1000 THEN 'fare_out_of_range'
    WHEN trip_distance IS NULL OR trip_distance <= 0 OR trip_distance >= 100 THEN 'distance_out_of_range'
    WHEN passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 6 THEN 'passengers_out_of_range'
    WHEN total_amount IS NULL OR total_amount <= 0 THEN 'total_not_positive'
  END AS reject_reason
FROM ({RAW_TRIPS_SQL}) AS raw
WHERE NOT coalesce({VALID_CONDITION_SQL}, false)
"""

# Rows failing each rule, a row counting under every rule it breaks.
REJECTION_REASONS_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
counts AS (
  SELECT
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS pickup_missing,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS dropoff_missing,
    count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
    count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 0 OR fare_amount >= 1000) AS fare_out_of_range,
    count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0 OR trip_distance >= 100) AS distance_out_of_range,
    count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 6) AS passengers_out_of_range,
    count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS total_not_positive,
    count(*) FILTER (WHERE NOT coalesce({VALID_CONDITION_SQL}, false)) AS any_rule
  FROM raw
)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows
FROM counts UNPIVOT (failing_rows FOR rule IN (
  pickup_missing, dropoff_missing, dropoff_not_after_pickup, fare_out_of_range,
  distance_out_of_range, passengers_out_of_range, total_not_positive, any_rule))
"""

_SURVIVOR_ORDER_SQL = ", ".join(f'"{c}" ASC NULLS LAST' for c in SURVIVOR_ORDER)
_TRIP_KEY_SQL = ", ".join(f'"{c}"' for c in TRIP_KEY)

def deduplicated_trips_sql(raw_sql: str) -> str:
    """One surviving valid row per trip key of ``raw_sql``."""
    return f"""
SELECT * EXCLUDE (_copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_TRIP_KEY_SQL} ORDER BY {_SURVIVOR_ORDER_SQL}) AS _copy
  FROM ({valid_trips_sql(raw_sql)}) AS valid
) WHERE _copy = 1
"""


DEDUPLICATED_TRIPS_SQL = deduplicated_trips_sql(RAW_TRIPS_SQL)

_NULL_TEXT = "'_dbt_utils_surrogate_key_null_'"


def _double_text_sql(c: str) -> str:
    return f"regexp_replace(CAST(CAST({c} AS DECIMAL(28,6)) AS VARCHAR), '\\.?0+$', '')"


TRIP_ID_SQL = (
    "md5(concat_ws('-', "
    + ", ".join(
        f"coalesce({e}, {_NULL_TEXT})"
        for e in [
            "strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')",
            "strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')",
            'CAST("PULocationID" AS VARCHAR)',
            'CAST("DOLocationID" AS VARCHAR)',
            _double_text_sql("passenger_count"),
            _double_text_sql("fare_amount"),
            _double_text_sql("trip_distance"),
            "'1'",
        ]
    )
    + "))"
)

def staged_trips_sql(raw_sql: str) -> str:
    """Staged trips of ``raw_sql``, without the run time column."""
    return f"""
SELECT
  {TRIP_ID_SQL} AS trip_id,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration_minutes,
  "PULocationID" AS pickup_location_id,
  "DOLocationID" AS dropoff_location_id,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, congestion_surcharge,
  "Airport_fee" AS airport_fee,
  total_amount,
  CASE WHEN fare_amount > 0 THEN (tip_amount / fare_amount) * 100 ELSE 0 END AS tip_percentage,
  payment_type,
  "VendorID" AS vendor_id,
  "RatecodeID" AS rate_code_id
FROM ({deduplicated_trips_sql(raw_sql)}) AS deduped
"""


STAGED_TRIPS_SQL = staged_trips_sql(RAW_TRIPS_SQL)

# Key columns and trip id of each staged trip.
TRIP_IDS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       passenger_count, fare_amount, trip_distance, trip_id
FROM ({STAGED_TRIPS_SQL}) AS staged
"""

_VERSION_COLUMNS_SQL = ", ".join(f'"{c}"' for c in RAW_COLUMNS if c != "source_file")

# Trip keys delivered more than once among valid rows, with distinct versions.
DUPLICATE_TRIPS_SQL = f"""
SELECT {_TRIP_KEY_SQL}, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (
  SELECT {_TRIP_KEY_SQL}, count(*) AS n
  FROM ({VALID_TRIPS_SQL}) AS valid
  GROUP BY {_VERSION_COLUMNS_SQL}
) GROUP BY {_TRIP_KEY_SQL}
HAVING sum(n) > 1
"""
