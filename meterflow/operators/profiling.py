"""First-look profiles of loaded raw trips.

Each profile is a single aggregation pass; the one-row results are what a
person reads after a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import file_month_start
from ..sources.trips import conformed_select
from .staging import RAW_TRIPS_SQL


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_rows"))


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, each shown at most as often as it occurs."""
    return df.limit(n)


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs in pickup time, dropoff time, passenger count and total amount, in one pass."""
    return df.agg(
        F.count_if(F.col("tpep_pickup_datetime").isNull()).cast("long").alias("pickup_nulls"),
        F.count_if(F.col("tpep_dropoff_datetime").isNull()).cast("long").alias("dropoff_nulls"),
        F.count_if(F.col("passenger_count").isNull()).cast("long").alias("passenger_nulls"),
        F.count_if(F.col("total_amount").isNull()).cast("long").alias("total_nulls"),
    )


def value_ranges(df: DataFrame) -> DataFrame:
    """Pickup span, smallest and largest total amount, and mean distance.

    The amount columns keep the names ``min_fare`` and ``max_fare`` that the
    load report has always used, although they measure ``total_amount``.
    """
    return df.agg(
        F.min("tpep_pickup_datetime").alias("earliest_pickup"),
        F.max("tpep_pickup_datetime").alias("latest_pickup"),
        F.min("total_amount").alias("min_fare"),
        F.max("total_amount").alias("max_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def load_audit(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each delivered file, and the raw total after loading them all.

    ``frames`` maps a table name to its rows as delivered; a file is one
    ``source_file`` value within one table. The total is a window over the
    per-file rows, one row per file.
    """
    parts = []
    for name, df in frames.items():
        parts.append(
            df.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(name).alias("source_table"),
                "source_file",
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("total_rows", F.sum("rows").over(Window.partitionBy()).cast("long")).orderBy(
        "source_table", "source_file"
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, pickups before or after the file's month, missing pickups, span.

    ``raw`` needs ``source_table`` and ``source_file`` columns; the month is the
    ``YYYY-MM`` in the file name. One grouped pass with conditional counts.
    """
    start = file_month_start("source_file")
    pickup = F.col("tpep_pickup_datetime")
    with_month = raw.select(
        "source_table",
        "source_file",
        pickup.alias("_pickup"),
        start.cast("timestamp_ntz").alias("_start"),
        F.add_months(start, 1).cast("timestamp_ntz").alias("_end"),
    )
    return (
        with_month.groupBy("source_table", "source_file")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col("_pickup") < F.col("_start")).cast("long").alias("before_month"),
            F.count_if(F.col("_pickup") >= F.col("_end")).cast("long").alias("after_month"),
            F.count_if(F.col("_pickup").isNull()).cast("long").alias("no_pickup"),
            F.min("_pickup").alias("earliest_pickup"),
            F.max("_pickup").alias("latest_pickup"),
        )
        .orderBy("source_table", "source_file")
    )


# The charges a total is made of.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
]


def charge_mismatch_report(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per delivered file: rows whose total differs from the sum of its charges.

    A missing charge counts as zero; rows without a total are not compared.
    Differences are taken in whole cents so the comparison is exact.
    ``mismatch_cents`` sums the absolute differences. One grouped pass.
    """
    parts = sum((F.coalesce(F.round(F.col(c) * 100), F.lit(0.0)) for c in CHARGE_COLUMNS), F.lit(0.0))
    diff = F.abs(F.round(F.col("total_amount") * 100) - parts)
    off = F.col("total_amount").isNotNull() & (diff > tolerance * 100)
    return (
        raw.groupBy("source_table", "source_file")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(off).cast("long").alias("mismatched_rows"),
            F.sum(F.when(off, diff).otherwise(0.0)).cast("long").alias("mismatch_cents"),
        )
        .orderBy("source_table", "source_file")
    )


def void_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows with a negative total (voided or refunded trips) and their amount."""
    void = F.col("total_amount") < 0
    return (
        raw.groupBy("source_table", "source_file")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(void).cast("long").alias("void_rows"),
            F.count_if(void & F.col("payment_type").isin(3, 4)).cast("long").alias("void_rows_no_charge_or_dispute"),
            (F.coalesce(F.sum(F.when(void, F.round(F.col("total_amount") * 100))), F.lit(0.0)) / 100.0).alias(
                "void_amount"
            ),
        )
        .orderBy("source_table", "source_file")
    )


# ---- the same results as SQL ---------------------------------------------------
# Profiles of the raw trips (legacy and current tables) written as SQL, for
# checking the DataFrame code against another engine.

ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_rows FROM ({RAW_TRIPS_SQL}) AS raw"

NULL_COUNTS_SQL = f"""
SELECT
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS pickup_nulls,
  CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS dropoff_nulls,
  CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS passenger_nulls,
  CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS total_nulls
FROM ({RAW_TRIPS_SQL}) AS raw
"""

VALUE_RANGES_SQL = f"""
SELECT min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup,
  min(total_amount) AS min_fare, max(total_amount) AS max_fare, avg(trip_distance) AS avg_distance
FROM ({RAW_TRIPS_SQL}) AS raw
"""

LOAD_AUDIT_SQL = """
WITH files AS (
  SELECT 'trip_records_legacy' AS source_table, source_file, CAST(count(*) AS BIGINT) AS rows,
    20 AS columns FROM trip_records_legacy GROUP BY source_file
  UNION ALL
  SELECT 'trip_records', source_file, CAST(count(*) AS BIGINT), 20 FROM trip_records GROUP BY source_file
)
SELECT source_table, source_file, rows, CAST(columns AS INTEGER) AS columns,
  CAST(sum(rows) OVER () AS BIGINT) AS total_rows
FROM files ORDER BY source_table, source_file
"""


def _late_arrival_select(table: str) -> str:
    month = "make_date(CAST(regexp_extract(source_file, '(\\d{4})[-_](\\d{2})', 1) AS INTEGER), " \
        "CAST(regexp_extract(source_file, '(\\d{4})[-_](\\d{2})', 2) AS INTEGER), 1)"
    return f"""
SELECT '{table}' AS source_table, source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime < CAST({month} AS TIMESTAMP)) AS BIGINT) AS before_month,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= CAST({month} + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT)
    AS after_month,
  CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS no_pickup,
  min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM {table} GROUP BY source_file
"""


LATE_ARRIVAL_SQL = (
    " UNION ALL ".join(_late_arrival_select(t) for t in ["trip_records", "trip_records_legacy", "trip_deliveries"])
)

_PARTS_SQL = " + ".join(f'coalesce(round("{c}" * 100), 0)' for c in CHARGE_COLUMNS)

# Rows of all three tables, which may hold files of the same name.
DELIVERED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, * FROM ({conformed_select(t)})" for t in ["trip_records", "trip_records_legacy", "trip_deliveries"]
)

CHARGE_MISMATCH_SQL = f"""
SELECT source_table, source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE total_amount IS NOT NULL AND abs(round(total_amount * 100) - ({_PARTS_SQL})) > 0.5)
    AS BIGINT) AS mismatched_rows,
  CAST(coalesce(sum(abs(round(total_amount * 100) - ({_PARTS_SQL})))
    FILTER (WHERE total_amount IS NOT NULL AND abs(round(total_amount * 100) - ({_PARTS_SQL})) > 0.5), 0) AS BIGINT)
    AS mismatch_cents
FROM ({DELIVERED_SQL}) AS raw GROUP BY ALL ORDER BY source_table, source_file
"""

VOID_REPORT_SQL = f"""
SELECT source_table, source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS void_rows,
  CAST(count(*) FILTER (WHERE total_amount < 0 AND payment_type IN (3, 4)) AS BIGINT) AS void_rows_no_charge_or_dispute,
  coalesce(sum(round(total_amount * 100)) FILTER (WHERE total_amount < 0), 0) / 100.0 AS void_amount
FROM ({DELIVERED_SQL}) AS raw GROUP BY ALL ORDER BY source_table, source_file
"""
