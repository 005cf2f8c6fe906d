"""Structured Streaming over arriving trip files.

Each trip table is a Parquet file or a folder ``<table>.parquet`` that receives
more files over time. Tables keep their own schema (older ones carry other
integer widths), so each is read as its own file stream, conformed to the raw
schema and the streams are unioned. Progress (which files each micro-batch
took) lives in the query's checkpoint, so a restarted query resumes with the
files it has not finished.

Staging needs deduplication against everything staged so far, with a survivor
order that can replace an earlier copy; the marts that follow must then count
the survivor once. Streaming aggregations cannot retract a replaced copy, so
each micro-batch is applied with ``foreachBatch``: its valid rows are merged
into the stored staged table by trip key (only the pickup days they touch are
rewritten), and marts are rebuilt for those days only. The merge is
idempotent, so a micro-batch replayed after a failure changes nothing: the
stored tables end up exactly as a full batch staging of all files received.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import round2
from ..operators import marts, staging
from ..plans import incremental
from ..schema import LEGACY_SCHEMA, RAW_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA
from ..sources import trips, versions

BATCH_COLUMN = "batch_id"


def trip_file_stream(spark: SparkSession, folder: str, tables: Sequence[str], max_files: int | None = None) -> DataFrame:
    """One streaming DataFrame of raw trips from the named tables of ``folder``, with their ``source_table``.

    Every table is a source from the first run on, whether it has files yet or
    not, because a checkpoint fixes the number of sources. ``max_files`` caps
    files per micro-batch per table.
    """
    streams = []
    for t in tables:
        reader = spark.readStream.schema(LEGACY_SCHEMA if t == trips.LEGACY_TABLE else RAW_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The pattern stands for the table's own path; unlike a plain path it may match nothing yet.
        stored = reader.parquet(f"{folder.rstrip('/')}/{t}.parque[t]")
        streams.append(trips.conform(stored).withColumn("source_table", F.lit(t)))
    return functools.reduce(DataFrame.unionByName, streams)


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file present now in micro-batches, then stop (``availableNow``)."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- staging as files arrive -----------------------------------------------------------

def stream_stage_trips(spark: SparkSession, folder: str, tables: Sequence[str], root: str, max_files: int | None = None) -> DataFrame:
    """Keep ``root/staged`` equal to a full staging of every file received so far."""
    staged_path = f"{root}/staged"

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_delivery(batch.sparkSession, staged_path, batch)

    run_until_caught_up(trip_file_stream(spark, folder, tables, max_files), apply, f"{root}/checkpoint")
    return incremental.read_staged(spark, staged_path)


# ---- marts maintained as files arrive ------------------------------------------------------

def zone_revenue_windows(staged: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips and revenue per pickup zone in ``minutes``-long pickup windows aligned to the hour."""
    w = F.window("pickup_datetime", f"{minutes} minutes")
    return (
        staged.groupBy(w.alias("w"), "pickup_location_id")
        .agg(F.count(F.lit(1)).cast("long").alias("trips"), round2(F.sum("total_amount")).alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "pickup_location_id",
            "trips",
            "revenue",
        )
    )


def _stream_mart(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    root: str,
    build: Callable[[DataFrame], DataFrame],
    day_of: str,
    max_files: int | None,
) -> DataFrame:
    """Merge each micro-batch into staging, then rebuild ``build``'s rows for the days it touched.

    ``day_of`` names the mart column whose day decides its partition; a mart
    row must depend only on staged trips picked up on that day.
    """
    staged_path, mart_path = f"{root}/staged", f"{root}/mart"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        days = incremental.merge_delivery(s, staged_path, batch)
        if not days:
            return
        staged = incremental.read_days(s, staged_path, days)
        incremental.write_by_period(build(staged.select(*STAGED_COLUMNS)), mart_path, day_of, "day")

    run_until_caught_up(trip_file_stream(spark, folder, tables, max_files), apply, f"{root}/checkpoint")
    empty = build(spark.createDataFrame([], STAGED_SCHEMA)).schema
    return versions.read_parts(spark, mart_path, incremental.DAY_COLUMN, empty=empty).drop(incremental.DAY_COLUMN)


def stream_hourly_demand(spark: SparkSession, folder: str, tables: Sequence[str], root: str, max_files: int | None = None) -> DataFrame:
    """The hourly demand mart kept equal to the mart over everything received, late rows included."""
    out = _stream_mart(
        spark, folder, tables, root, lambda s: marts.hourly_demand(s, ordered=False), "trip_date", max_files
    )
    return out.select(*marts.HOURLY_DEMAND_COLUMNS)


def stream_zone_revenue_windows(
    spark: SparkSession, folder: str, tables: Sequence[str], root: str, max_files: int | None = None
) -> DataFrame:
    """Trips and revenue per zone and 15-minute pickup window, kept current as files arrive."""
    out = _stream_mart(spark, folder, tables, root, zone_revenue_windows, "window_start", max_files)
    return out.select("window_start", "window_end", "pickup_location_id", "trips", "revenue")


# ---- silent zones ---------------------------------------------------------------------------

def silences(zone_days: DataFrame, longest: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Gaps of more than ``longest`` between pickups of a zone, from the first and last pickup of each zone and day.

    A zone's last pickup opens a gap that hasn't ended if the newest pickup anywhere is that much later.
    """
    newest = zone_days.agg(F.max("last_pickup")).first()[0]
    following = F.lead("first_pickup").over(Window.partitionBy("pickup_location_id").orderBy("first_pickup"))
    gaps = zone_days.select("pickup_location_id", "last_pickup", following.alias("next_pickup"))
    until = F.coalesce("next_pickup", F.lit(str(newest) if newest else None).cast("timestamp_ntz"))
    return gaps.where(until - F.col("last_pickup") > F.lit(longest))


def stream_silent_zones(spark: SparkSession, folder: str, tables: Sequence[str], root: str, max_files: int | None = None) -> DataFrame:
    """Pickup zones without a trip for more than a day, and when trips resumed, over every file received so far.

    What is kept per zone and day is its first and last pickup. Trips that
    arrive late only widen those, so they shorten, split or end the silences
    they fall into, and a micro-batch that is replayed changes nothing.
    """
    path, day = f"{root}/zone_days", incremental.DAY_COLUMN
    kept = T.StructType.fromDDL("pickup_location_id int, first_pickup timestamp_ntz, last_pickup timestamp_ntz")

    def widest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pickup_location_id", F.to_date("first_pickup").alias(day)).agg(
            F.min("first_pickup").alias("first_pickup"), F.max("last_pickup").alias("last_pickup")
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        pickup = F.col("tpep_pickup_datetime")
        valid = staging.filter_valid(batch).where("PULocationID is not null")
        new = widest(valid.select(F.col("PULocationID").alias("pickup_location_id"), pickup.alias("first_pickup"), pickup.alias("last_pickup")))
        new = new.checkpoint()
        days = {str(r[0]) for r in new.select(day).distinct().collect()}
        known = versions.read_parts(batch.sparkSession, path, day, days.__contains__, kept)
        versions.replace_parts(widest(known.select(*kept.names).union(new.select(*kept.names))), path, day)

    run_until_caught_up(trip_file_stream(spark, folder, tables, max_files), apply, f"{root}/checkpoint")
    return silences(versions.read_parts(spark, path, day, empty=kept).select(*kept.names))


# ---- ingest monitor -----------------------------------------------------------------------

def stream_load_audit(spark: SparkSession, folder: str, tables: Sequence[str], root: str, max_files: int | None = None) -> DataFrame:
    """Rows and invalid rows per delivered file, as a streaming aggregation that survives restarts.

    The per-file counts live in the query's state store (one entry per file);
    each micro-batch rewrites the small result table in full, so a replayed
    batch leaves the same table.
    """
    counts = trip_file_stream(spark, folder, tables, max_files).groupBy("source_table", "source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(~staging.is_valid()).cast("long").alias("invalid_rows"),
    )
    out_path = f"{root}/audit"

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.replace(batch.coalesce(1), out_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versions.read(spark, out_path)


# ---- late rows --------------------------------------------------------------------------

def stream_late_trip_quarantine(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    root: str,
    allowed_lateness: _dt.timedelta = _dt.timedelta(days=1),
    max_files: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split arriving rows into on-time and late tables by lateness behind the newest pickup seen.

    A row is late when its pickup lies more than ``allowed_lateness`` before
    the newest pickup of all earlier micro-batches (as Spark's own watermark
    advances at batch ends). Rows without a pickup time cannot be late. Each
    batch stores its rows and its newest pickup as the part named by its id,
    so a replayed batch replaces its own output and sees the same earlier
    maximum.
    """

    marks_schema = "newest_pickup timestamp_ntz, batch_id int"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = versions.read_parts(
            s, f"{root}/newest", BATCH_COLUMN, lambda b: int(b) < batch_id, T.StructType.fromDDL(marks_schema)
        )
        newest_before = earlier.agg(F.max("newest_pickup")).first()[0]
        late_flag = F.lit(False)
        if newest_before is not None:
            limit = F.lit(str(newest_before - allowed_lateness)).cast("timestamp_ntz")
            late_flag = F.coalesce(F.col("tpep_pickup_datetime") < limit, F.lit(False))
        rows = batch.withColumn("_late", late_flag).withColumn(BATCH_COLUMN, F.lit(int(batch_id))).cache()
        versions.replace_parts(rows.where("_late").drop("_late"), f"{root}/late", BATCH_COLUMN)
        versions.replace_parts(rows.where("not _late").drop("_late"), f"{root}/on_time", BATCH_COLUMN)
        newest = rows.agg(F.max("tpep_pickup_datetime")).first()[0]
        versions.replace_parts(s.createDataFrame([(newest, int(batch_id))], marks_schema), f"{root}/newest", BATCH_COLUMN)
        rows.unpersist()

    run_until_caught_up(trip_file_stream(spark, folder, tables, max_files), apply, f"{root}/checkpoint")
    empty = T.StructType(
        [*RAW_SCHEMA.fields, T.StructField("source_table", T.StringType()), T.StructField(BATCH_COLUMN, T.IntegerType())]
    )
    on_time, late = (versions.read_parts(spark, f"{root}/{t}", BATCH_COLUMN, empty=empty) for t in ("on_time", "late"))
    return on_time, late


# ---- the same results as SQL ---------------------------------------------------

ALL_TABLES_STAGED_SQL = staging.staged_trips_sql(trips.ALL_RAW_TRIPS_SQL)

HOURLY_DEMAND_ALL_TABLES_SQL = marts.hourly_demand_sql(ALL_TABLES_STAGED_SQL)

ZONE_REVENUE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
  pickup_location_id, CAST(count(*) AS BIGINT) AS trips,
  CAST(ROUND(CAST(sum(total_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS revenue
FROM ({ALL_TABLES_STAGED_SQL}) AS staged
GROUP BY 1, 2, 3
"""

SILENT_ZONES_SQL = f"""
WITH staged AS ({ALL_TABLES_STAGED_SQL}),
gaps AS (
  SELECT pickup_location_id, pickup_datetime AS last_pickup,
    lead(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS next_pickup
  FROM staged WHERE pickup_location_id IS NOT NULL
)
SELECT * FROM gaps
WHERE coalesce(next_pickup, (SELECT max(last_pickup) FROM gaps)) - last_pickup > INTERVAL 24 HOURS
"""

LOAD_AUDIT_BY_FILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT coalesce({staging.VALID_CONDITION_SQL}, false)) AS BIGINT) AS invalid_rows
FROM ({trips.conformed_select(t)}) AS raw GROUP BY source_file"""
    for t in (trips.LEGACY_TABLE, trips.CURRENT_TABLE, trips.DELIVERY_TABLE)
)
