"""Incremental loads: resumable ingest, delivery merges and month refreshes.

All three keep tables in parts (a delivered file, a pickup day or a pickup
month) and replace whole parts through :mod:`meterflow.sources.versions`: new
rows go to a new folder, and one log entry then makes them current. A stop at
any moment leaves every part as it was before or as it is after, and running
the same step again gives the same table. Reads of a few periods open only
their folders.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.scalar import month_start
from ..operators import marts, staging
from ..schema import RAW_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA, TRIP_KEY
from ..sources import trips, versions

# Partition columns. Names must not start with "_" or ".", which readers skip as hidden.
LOAD_COLUMN = "load_file"
DAY_COLUMN = "pickup_day"
MONTH_COLUMN = "pickup_month_start"


# ---- resumable ingest -------------------------------------------------------------

def load_key(table: str, source_file: str) -> str:
    """Folder-safe name of one delivered file: its table and file name, different for different files."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda c: f"_{ord(c[0]):x}_", f"{table}/{source_file}")


def delivered_files(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> list[tuple[str, str]]:
    """The (table, source_file) pairs of the given tables, tables in order, files by name.

    Only the distinct file names reach the driver, one per delivered file.
    """
    out = []
    for t in tables:
        names = [r[0] for r in trips.read_table(spark, data_dir, t).select("source_file").distinct().collect()]
        out.extend((t, n) for n in sorted(names))
    return out


def resumable_ingest(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    root: str,
    limit_files: int | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Load every delivered file, but those whose load keys ``skip`` holds, into the raw table at ``root`` exactly once.

    Files not recorded as loaded are written as they are read, one after the
    other, and recorded together. After a stop, files without a record are loaded again and what
    the stopped run left of them is never read. ``limit_files`` stops after
    that many files, as a stop between loads would.
    """
    loaded = {*versions.parts(spark, root), *skip}
    waiting = [f for f in delivered_files(spark, data_dir, tables) if load_key(*f) not in loaded][:limit_files]
    files = {
        load_key(table, name): trips.conform(trips.read_table(spark, data_dir, table).where(F.col("source_file") == name))
        for table, name in waiting
    }
    versions.write_parts(files, root, LOAD_COLUMN)
    return read_loaded_raw(spark, root)


def read_loaded_raw(spark: SparkSession, root: str, keys: Collection[str] | None = None) -> DataFrame:
    """The raw table: rows of the files recorded as loaded, or of those among ``keys``."""
    keep = (lambda part: True) if keys is None else (lambda part: part in keys)
    return versions.read_parts(spark, root, LOAD_COLUMN, keep, trips.RAW_SCHEMA).select(*RAW_COLUMNS)


# ---- staged trips stored by pickup month ------------------------------------------

# Raw columns a stored staged table keeps beyond the staged ones, so that later
# deliveries can be merged with the full survivor order.
SURVIVOR_EXTRAS = ["store_and_fwd_flag", "source_file"]
STORED_SCHEMA = StructType([*STAGED_SCHEMA.fields, *[StructField(c, StringType()) for c in SURVIVOR_EXTRAS]])


# A task sorts about this many rows of one day at a time; busier days are cut into groups of trips.
ROWS_PER_GROUP = 250_000
GROUP_COLUMN = "trip_group"
PLACE = [DAY_COLUMN, GROUP_COLUMN]
# Trips are counted in so many cells a day. One with more than MOST_IN_CELL rows holds a trip delivered very often.
CELLS = 64
MOST_IN_CELL = 1_000_000


def deduplicate_by_day(rows: DataFrame, keys: Sequence[str] = TRIP_KEY, tie_break: Sequence[Column] = ()) -> DataFrame:
    """:func:`staging.deduplicate`, with each pickup day gathered in few tasks by the same shuffle.

    Adds the ``PLACE`` columns; windows over them and the trip key need no
    further shuffle, nor does storing the rows by day. ``keys`` include the
    trip key. Copies of a trip that was delivered very often are reduced
    before they move.
    """
    trip = F.xxhash64(*TRIP_KEY)
    placed = rows.withColumn(DAY_COLUMN, F.to_date("tpep_pickup_datetime"))
    cells = placed.groupBy(DAY_COLUMN, F.pmod(trip, F.lit(CELLS)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    days = cells.groupBy(DAY_COLUMN).agg(F.sum("n").alias("in_day"), F.max("n").alias("in_cell"))
    in_day, in_cell = days.agg(F.max("in_day"), F.max("in_cell")).first()
    if (in_cell or 0) > MOST_IN_CELL:
        placed = staging.deduplicate(placed, list(keys), tie_break)
    groups = 1 + (in_day or 0) // ROWS_PER_GROUP
    placed = placed.withColumn(GROUP_COLUMN, F.pmod(trip, F.lit(groups)).cast("int")).repartition(*PLACE)
    return staging.deduplicate(placed, [*PLACE, *keys], tie_break)


def stage_for_storage(raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Staged trips plus the columns later merges need to rank copies exactly, gathered by pickup day."""
    deduped = deduplicate_by_day(staging.filter_valid(raw.select(*RAW_COLUMNS)))
    return staging.standardize(deduped, loaded_at, [*SURVIVOR_EXTRAS, DAY_COLUMN])


def write_by_period(df: DataFrame, path: str, ts: str, unit: str = "day") -> None:
    """Store rows by the day or month of ``ts``, replacing only the periods present in ``df``."""
    column, value = (DAY_COLUMN, F.to_date(ts)) if unit == "day" else (MONTH_COLUMN, month_start(ts))
    versions.replace_parts(df.withColumn(column, value), path, column)


def write_staged(staged_plus: DataFrame, path: str) -> None:
    """Store the rows of :func:`stage_for_storage` in pickup-day partitions."""
    versions.replace_parts(staged_plus, path, DAY_COLUMN, gathered=True)


def read_staged(spark: SparkSession, path: str, months: Sequence[_dt.date] | None = None) -> DataFrame:
    """The stored staged trips: the 22 staged columns, extras and partition column dropped.

    With ``months``, only the day folders of those months are read.
    """
    wanted = None if months is None else {f"{m:%Y-%m}" for m in months}
    keep = lambda day: wanted is None or day[:7] in wanted
    return versions.read_parts(spark, path, DAY_COLUMN, keep, STORED_SCHEMA).select(*STAGED_COLUMNS)


def read_days(spark: SparkSession, path: str, days: Sequence[_dt.date]) -> DataFrame:
    """Stored rows of the given pickup days, with every stored column."""
    wanted = {d.isoformat() for d in days}
    return versions.read_parts(spark, path, DAY_COLUMN, wanted.__contains__, STORED_SCHEMA)


def merge_delivery(
    spark: SparkSession, staged_path: str, delivery: DataFrame, loaded_at: _dt.datetime | None = None
) -> list[_dt.date]:
    """Upsert a delivery's valid rows into the staged table at ``staged_path`` by trip key.

    Only the pickup days holding a valid delivered row are read and
    rewritten; a table that does not exist yet is created. Within those days,
    stored rows and delivered rows compete with staging's survivor order; a
    stored row wins a full tie, so merging the same delivery again changes
    nothing. Copies of one trip share its pickup time, so they always meet in
    the same day. Returns the days rewritten (one date per touched day, few
    per delivery).
    """
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    valid = staging.filter_valid(trips.conform(delivery))
    days = sorted(r[0] for r in valid.select(F.to_date("tpep_pickup_datetime")).distinct().collect())
    if not days:
        return []
    candidates = valid.withColumn("loaded_at", F.lit(stamp).cast("timestamp")).withColumn("_new", F.lit(2))
    if versions.parts(spark, staged_path):
        stored = staging.unstage(read_days(spark, staged_path, days), ["loaded_at"]).withColumn("_new", F.lit(1))
        candidates = stored.unionByName(candidates)
    deduped = deduplicate_by_day(candidates, tie_break=[F.col("_new").asc()])
    write_staged(staging.standardize(deduped, F.col("loaded_at"), [*SURVIVOR_EXTRAS, DAY_COLUMN]), staged_path)
    return days


def months_of(days: Sequence[_dt.date]) -> list[_dt.date]:
    """First days of the months that hold the given days."""
    return sorted({d.replace(day=1) for d in days})


# ---- daily summary stored by month ------------------------------------------------

def write_daily_by_month(staged: DataFrame, path: str) -> None:
    """Store the daily summary of ``staged`` partitioned by month, replacing only the months present.

    The daily summary groups by date, so a month's rows depend only on that
    month's staged trips: pass the staged trips of the months to rebuild
    (``read_staged(spark, path, months)``) and the other months stay as stored.
    """
    daily = marts.daily_trip_summary(staged, ordered=False)
    write_by_period(daily, path, "trip_date", "month")


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    empty = marts.daily_trip_summary(spark.createDataFrame([], STAGED_SCHEMA), ordered=False).schema
    return (
        versions.read_parts(spark, path, MONTH_COLUMN, empty=empty)
        .select(*marts.DAILY_SUMMARY_COLUMNS)
        .orderBy(F.col("trip_date").desc(), F.col("total_trips").desc(), F.col("pickup_location_id").asc_nulls_last())
    )
