"""Resumable ingest, delivery merges and month refreshes against full rebuilds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from meterflow.operators import marts, staging
from meterflow.plans import incremental
from meterflow.sources import trips, versions

ALL = ("trip_records_legacy", "trip_records", "trip_deliveries")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="meterflow-inc-")


def test_resumable_ingest_loads_each_file_once_across_stops(spark, sf0001):
    root = os.path.join(_scratch(), "raw")
    incremental.resumable_ingest(spark, sf0001, ALL, root, limit_files=2)
    # A stop in the middle of the third file: some of its rows reached the
    # raw folder, but the file was never recorded as loaded.
    table, name = incremental.delivered_files(spark, sf0001, ALL)[2]
    partial = trips.conform(trips.read_table(spark, sf0001, table).where(F.col("source_file") == name)).limit(7)
    partial.write.parquet(f"{root}/rows/{versions.WRITE_COLUMN}=stopped/{incremental.LOAD_COLUMN}={incremental.load_key(table, name)}")
    assert incremental.read_loaded_raw(spark, root).count() == sum(
        trips.read_table(spark, sf0001, t).where(F.col("source_file").isin(
            [n for tt, n in incremental.delivered_files(spark, sf0001, ALL)[:2] if tt == t])).count()
        for t in ALL
    )
    incremental.resumable_ingest(spark, sf0001, ALL, root, limit_files=3)
    loaded = incremental.resumable_ingest(spark, sf0001, ALL, root)
    # Run once more: nothing left to load, nothing doubled.
    loaded = incremental.resumable_ingest(spark, sf0001, ALL, root)
    expected = trips.read_raw_trips(spark, sf0001, ALL)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0
    assert expected.exceptAll(loaded).count() == 0


def test_merge_equals_full_staging_and_is_idempotent(spark, sf001):
    root = _scratch()
    staged_path = f"{root}/staged"
    raw = trips.read_raw_trips(spark, sf001, ALL[:2])
    incremental.write_staged(incremental.stage_for_storage(raw), staged_path)
    delivery = trips.read_table(spark, sf001, "trip_deliveries")
    days = incremental.merge_delivery(spark, staged_path, delivery)
    assert days
    merged = incremental.read_staged(spark, staged_path).drop("loaded_at")
    full = staging.stage_trips(trips.read_raw_trips(spark, sf001, ALL)).drop("loaded_at")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0

    before = incremental.read_staged(spark, staged_path).checkpoint()
    incremental.merge_delivery(spark, staged_path, delivery)
    after = incremental.read_staged(spark, staged_path)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_month_refresh_equals_full_rebuild(spark, sf001):
    root = _scratch()
    staged_path, daily_path = f"{root}/staged", f"{root}/daily"
    raw = trips.read_raw_trips(spark, sf001, ALL[:2])
    incremental.write_staged(incremental.stage_for_storage(raw), staged_path)
    incremental.write_daily_by_month(incremental.read_staged(spark, staged_path), daily_path)
    before = versions.parts(spark, daily_path)
    days = incremental.merge_delivery(spark, staged_path, trips.read_table(spark, sf001, "trip_deliveries"))
    months = incremental.months_of(days)
    touched = incremental.read_staged(spark, staged_path, months)
    opened = {f.split(f"{incremental.DAY_COLUMN}=")[1][:7] for f in touched.inputFiles()}
    assert opened == {f"{m:%Y-%m}" for m in months}
    incremental.write_daily_by_month(touched, daily_path)
    got = incremental.read_daily(spark, daily_path)
    want = marts.daily_trip_summary(staging.stage_trips(trips.read_raw_trips(spark, sf001, ALL)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    after = versions.parts(spark, daily_path)
    kept = set(before) - {m.isoformat() for m in months}
    assert kept, "some months should lie outside the delivery"
    assert all(after[month] == before[month] for month in kept)


def test_staging_gathers_days_in_the_shuffle_that_finds_copies(spark, sf0001, monkeypatch):
    raw = trips.read_raw_trips(spark, sf0001, ALL)
    full = staging.stage_trips(raw).drop("loaded_at")
    # Small limits: every trip counts as delivered very often, and every day is cut into groups.
    monkeypatch.setattr(incremental, "MOST_IN_CELL", 0)
    monkeypatch.setattr(incremental, "ROWS_PER_GROUP", 20)
    staged = incremental.stage_for_storage(raw)
    assert sorted(staged.drop("loaded_at").select(full.columns).collect(), key=str) == sorted(full.collect(), key=str)
    monkeypatch.undo()
    plan = incremental.stage_for_storage(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(pickup_day" in plan
