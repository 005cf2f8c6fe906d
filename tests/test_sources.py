"""Reading, conforming and storing trip files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow.operators import marts, profiling, staging
from meterflow.plans import jobs
from meterflow.schema import RAW_SCHEMA
from meterflow.sources import sinks, trips


def test_folder_scan_groups_files_by_schema(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="monthly-files-")
    legacy = trips.read_table(spark, sf0001, "trip_records_legacy")
    current = trips.read_table(spark, sf0001, "trip_records")
    for name, df in [("legacy", legacy), ("current", current)]:
        for f in [r[0] for r in df.select("source_file").distinct().collect()]:
            df.where(F.col("source_file") == f).drop("source_file").coalesce(1).write.parquet(
                os.path.join(folder, "parts", f)
            )
    # Flatten: one Parquet file per month directly in the scanned folder.
    for root, _, files in os.walk(os.path.join(folder, "parts")):
        for fn in files:
            if fn.endswith(".parquet"):
                os.link(os.path.join(root, fn), os.path.join(folder, os.path.basename(root)))
    out = trips.scan_trip_files(spark, folder)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]
    assert out.count() == legacy.count() + current.count()
    by_file = {r.source_file: r["count"] for r in out.groupBy("source_file").count().collect()}
    want = {r.source_file: r["count"] for r in legacy.unionByName(trips.conform(current), allowMissingColumns=True).groupBy("source_file").count().collect()}
    assert by_file == want


def test_month_report_flags_missing_month(spark, sf0001):
    raw = trips.read_raw_trips(spark, sf0001)
    rows = trips.month_report(spark, raw, [(2023, 12), (2024, 1), (2024, 4)]).collect()
    assert [(r.year, r.month, r.present) for r in rows] == [(2023, 12, True), (2024, 1, True), (2024, 4, False)]
    assert rows[2].rows == 0 and rows[2].file_name is None
    assert rows[1].rows == raw.where(F.col("source_file").contains("2024-01")).count()


def test_months_are_selected_in_the_scan(spark, sf0001):
    months = trips.select_months(trips.read_raw_trips(spark, sf0001), [(2023, 12), (2024, 1)])
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "In(source_file, [" in plan or "EqualTo(source_file," in plan
    assert {r.source_file[-15:-8] for r in months.select("source_file").distinct().collect()} == {"2023-12", "2024-01"}


def test_month_folders_read_only_their_month(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="by-month-"), "staged")
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001), dt.datetime(2024, 5, 1))
    sinks.write_by_month(staged, path)
    feb = sinks.read_month(spark, path, 2024, 2)
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(pickup_month#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    want = staged.where(
        (F.col("pickup_datetime") >= F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    )
    got = feb.drop("pickup_year", "pickup_month")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clustered_marts_answer_lookups(spark, sf0001):
    base = tempfile.mkdtemp(prefix="clustered-")
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001), dt.datetime(2024, 5, 1))
    daily = marts.daily_trip_summary(staged, ordered=False)
    sinks.write_clustered(daily, os.path.join(base, "daily"), ["trip_date", "pickup_location_id"], partitions=4)
    stored = spark.read.parquet(os.path.join(base, "daily"))
    lookup = stored.where(F.col("pickup_location_id") == 237)
    assert lookup.exceptAll(daily.where(F.col("pickup_location_id") == 237)).count() == 0
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_location_id), EqualTo(pickup_location_id,237)]" in plan


def test_clustered_lookups_skip_most_row_groups(spark):
    days = spark.range(40_000).select((F.col("id") % 200).cast("int").alias("day"), (F.col("id") / 200).cast("int").alias("zone_id"))
    path = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "daily")
    sinks.write_clustered(days, path, ["day", "zone_id"], partitions=64)
    assert spark.read.parquet(path).exceptAll(days).count() == 0
    for column in range(2):
        groups = [
            file.metadata.row_group(i).column(column).statistics
            for file in map(pq.ParquetFile, glob.glob(f"{path}/*.parquet"))
            for i in range(file.num_row_groups)
        ]
        assert len(groups) >= 60
        assert sum(g.min <= 137 <= g.max for g in groups) <= len(groups) // 4


def test_another_session_replaces_a_named_table(spark, sf0001):
    path = tempfile.mkdtemp(prefix="named-")
    for session, rows in ((spark, 5), (spark.newSession(), 3)):
        sinks.materialize_table(session.range(rows), "named_across_sessions", path)
        assert session.table("named_across_sessions").count() == rows
    other = spark.newSession()
    assert other.table("named_across_sessions").count() == 3
    sinks.materialize_table(other.range(2).selectExpr("id", "id AS twice"), "named_across_sessions", path)
    assert other.table("named_across_sessions").columns == ["id", "twice"]


def test_sample_rows_never_repeat_rows_more_than_input(spark, sf0001):
    table = trips.conform(trips.read_table(spark, sf0001, "trip_records"))
    sample = [tuple(r) for r in profiling.sample_rows(table).collect()]
    assert len(sample) == 5
    counts = Counter(tuple(r) for r in table.collect())
    for row, n in Counter(sample).items():
        assert counts[row] >= n


def test_describe_and_drift_reports(spark, sf0001):
    cols = jobs.describe_columns(spark, sf0001).collect()
    assert [c.column_name for c in cols][:3] == ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    assert all(c.is_nullable for c in cols) and len(cols) == 20
    drift = {r.column_name: r for r in jobs.schema_drift_report(spark, sf0001).collect()}
    assert drift["airport_fee"].names_differ and not drift["airport_fee"].types_differ
    assert drift["vendorid"].types_differ and drift["vendorid"].legacy_type == "bigint"
    assert not drift["fare_amount"].types_differ


def test_append_twice_and_named_table_overwrite(spark, sf0001):
    root = tempfile.mkdtemp(prefix="sinks-")
    df = trips.conform(trips.read_table(spark, sf0001, "trip_records"))
    sinks.append_raw(df, os.path.join(root, "raw"))
    sinks.append_raw(df, os.path.join(root, "raw"))
    assert spark.read.parquet(os.path.join(root, "raw")).count() == 2 * df.count()
    daily = marts.daily_trip_summary(staging.stage_trips(df), ordered=False)
    sinks.materialize_table(daily, "daily_summary_test", os.path.join(root, "daily"))
    table = sinks.materialize_table(daily, "daily_summary_test", os.path.join(root, "daily"))
    assert table.count() == daily.count()


def test_month_files_read_only_requested_and_report_missing(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="monthly-")
    legacy = trips.read_table(spark, sf0001, "trip_records_legacy")
    current = trips.read_table(spark, sf0001, "trip_records")
    # One file per month, one of them with the underscore spelling.
    for df, name, month in [
        (legacy, "yellow_tripdata_2023-12.parquet", "2023-12"),
        (current, "yellow_tripdata_2024_01.parquet", "2024-01"),
        (current, "yellow_tripdata_2024-02.parquet", "2024-02"),
    ]:
        df.where(F.col("source_file").contains(month)).coalesce(1).write.parquet(os.path.join(folder, name))
    out, missing = trips.scan_month_files(spark, folder, [(2023, 12), (2024, 1), (2024, 4)])
    assert missing == [(2024, 4)]
    assert out.count() == legacy.where(F.col("source_file").contains("2023-12")).count() + current.where(
        F.col("source_file").contains("2024-01")
    ).count()
    assert {r[0] for r in out.select("source_file").distinct().collect()} == {
        "yellow_tripdata_2023-12.parquet",
        "yellow_tripdata_2024-01.parquet",
    }
