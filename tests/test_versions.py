"""Stored tables that runs replace: by part, in whole, and after a stop."""

from __future__ import annotations

import tempfile

from meterflow.operators import marts
from meterflow.plans import warehouse
from meterflow.sources import trips, versions


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parts_are_replaced_alone_and_stopped_writes_stay_unread(spark):
    path = tempfile.mkdtemp(prefix="versions-")
    frame = lambda *r: spark.createDataFrame(r, "v int, day int")
    versions.replace_parts(frame((1, 1), (2, 2)), path, "day")
    versions.replace_parts(frame((3, 2), (4, 2)), path, "day")
    # A run that stopped after writing rows and before recording them.
    frame((9, 1)).write.partitionBy("day").parquet(f"{path}/rows/{versions.WRITE_COLUMN}=stopped")
    assert rows(versions.read_parts(spark, path, "day")) == [(1, 1), (3, 2), (4, 2)]
    assert rows(versions.read_parts(spark, path, "day", lambda p: p == "2")) == [(3, 2), (4, 2)]
    assert rows(versions.read_parts(spark, path, "day", lambda p: False)) == []
    versions.replace_parts(frame((1, 1)).where("v > 1"), path, "day")
    assert rows(versions.read_parts(spark, path, "day")) == [(1, 1), (3, 2), (4, 2)]


def test_whole_table_is_replaced(spark):
    path = tempfile.mkdtemp(prefix="versions-")
    versions.replace(spark.range(3), path)
    versions.replace(spark.range(5, 7), path)
    assert rows(versions.read(spark, path)) == [(5,), (6,)]


def test_store_is_extended_by_later_runs(spark, sf0001):
    store = tempfile.mkdtemp(prefix="warehouse-")
    monthly = (trips.LEGACY_TABLE, trips.CURRENT_TABLE)
    warehouse.refresh_warehouse(spark, sf0001, monthly, store)
    tables = (*monthly, trips.DELIVERY_TABLE)
    stored = warehouse.refresh_warehouse(spark.newSession(), sf0001, tables, store)
    assert stored[warehouse.RAW].count() == trips.read_raw_trips(spark, sf0001, tables).count()
    before = rows(stored["daily_trip_summary"].fillna(-1))
    assert before == rows(marts.daily_trip_summary(warehouse.read_warehouse(spark, store)[warehouse.STAGED]).fillna(-1))
    finished = versions.parts(spark, f"{store}/stage_trips")
    warehouse.refresh_warehouse(spark, sf0001, tables, store)
    assert versions.parts(spark, f"{store}/stage_trips") == finished


def test_parts_are_written_where_they_are_read(spark):
    path = tempfile.mkdtemp(prefix="versions-")
    versions.write_parts({"a": spark.range(2), "b": spark.range(5, 7)}, path, "file")
    versions.write_parts({"b": spark.range(9, 10)}, path, "file")
    assert rows(versions.read_parts(spark, path, "file").select("id")) == [(0,), (1,), (9,)]
