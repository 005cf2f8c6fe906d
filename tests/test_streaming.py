"""Streaming over arriving files against batch runs over the same files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators import marts, staging
from meterflow.sources import trips
from meterflow.streaming import trips as streams

TABLES = ("trip_records_legacy", "trip_records", "trip_deliveries")


def land(spark, folder, landing, wave, tables=TABLES):
    """Add every second delivered file of each table to the landing folder."""
    for t in tables:
        df = trips.read_table(spark, folder, t)
        for n in sorted(r[0] for r in df.select("source_file").distinct().collect())[wave::2]:
            rows = df.where(F.col("source_file") == n).coalesce(1)
            rows.write.mode("append").parquet(os.path.join(landing, f"{t}.parquet"))


@pytest.fixture(scope="module")
def batch_staged(spark, sf0001):
    return staging.stage_trips(trips.read_raw_trips(spark, sf0001, TABLES)).drop("loaded_at").checkpoint()


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_staging_equals_batch_across_restart(spark, sf0001, batch_staged):
    root = tempfile.mkdtemp(prefix="stream-stage-")
    landing = os.path.join(root, "landing")
    # The first run sees no file at all of one table.
    land(spark, sf0001, landing, 1, TABLES[1:])
    streams.stream_stage_trips(spark, landing, TABLES, os.path.join(root, "out"), max_files=1)
    land(spark, sf0001, landing, 0)
    land(spark, sf0001, landing, 1, TABLES[:1])
    out = streams.stream_stage_trips(spark, landing, TABLES, os.path.join(root, "out"), max_files=1)
    _same(out.drop("loaded_at"), batch_staged)
    # A further run with nothing new changes nothing.
    again = streams.stream_stage_trips(spark, landing, TABLES, os.path.join(root, "out"), max_files=1)
    _same(again.drop("loaded_at"), batch_staged)


def test_stream_marts_and_audit_equal_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-marts-")
    landing = os.path.join(root, "landing")
    land(spark, sf0001, landing, 0)
    land(spark, sf0001, landing, 1)
    all_raw = trips.read_raw_trips(spark, sf0001, TABLES)
    staged = staging.stage_trips(all_raw)
    hourly = streams.stream_hourly_demand(spark, landing, TABLES, os.path.join(root, "h"))
    _same(hourly, marts.hourly_demand(staged, ordered=False))
    windows = streams.stream_zone_revenue_windows(spark, landing, TABLES, os.path.join(root, "w"))
    _same(windows, streams.zone_revenue_windows(staged))
    audit = streams.stream_load_audit(spark, landing, TABLES, os.path.join(root, "a"))
    want = trips.with_source_table(spark, sf0001, TABLES).groupBy("source_table", "source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(~staging.is_valid()).cast("long").alias("invalid_rows")
    )
    _same(audit.select(*want.columns), want)


def test_late_rows_are_split_by_newest_pickup(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(root, "landing")
    land(spark, sf0001, landing, 0)
    land(spark, sf0001, landing, 1)
    lateness = dt.timedelta(days=1)
    on_time, late = streams.stream_late_trip_quarantine(spark, landing, TABLES, os.path.join(root, "q"), lateness, max_files=1)
    total = trips.read_raw_trips(spark, sf0001, TABLES).count()
    assert on_time.count() + late.count() == total
    # Every late row is older than the newest pickup of an earlier batch by more than the lateness.
    newest = {}
    for r in on_time.unionByName(late).groupBy("batch_id").agg(F.max("tpep_pickup_datetime").alias("m")).collect():
        newest[r.batch_id] = r.m
    for r in late.groupBy("batch_id").agg(F.max("tpep_pickup_datetime").alias("m")).collect():
        before = max(v for k, v in newest.items() if k < r.batch_id and v is not None)
        assert r.m < before - lateness
    for r in on_time.where(F.col("batch_id") > 0).groupBy("batch_id").agg(F.min("tpep_pickup_datetime").alias("m")).collect():
        before = max(v for k, v in newest.items() if k < r.batch_id and v is not None)
        assert r.m is None or r.m >= before - lateness
