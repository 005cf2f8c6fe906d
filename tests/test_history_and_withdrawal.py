"""The trip history, withdrawn files and route summaries against full rebuilds from the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.operators import staging
from meterflow.plans import history, incremental, jobs, warehouse
from meterflow.schema import STAGED_COLUMNS
from meterflow.session import run_dir
from meterflow.sources import trips, versions

from .compare import assert_same_rows, rows_of_spark

VALUES = [c for c in STAGED_COLUMNS if c != "loaded_at"]


def staged_from(spark, folder, files):
    raw = trips.with_source_table(spark, folder, jobs.ALL_TABLES)
    wanted = F.struct("source_table", "source_file").isin([F.struct(F.lit(t), F.lit(n)) for t, n in files])
    return staging.stage_trips(raw.where(wanted)).select(VALUES)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_history_gives_the_trips_as_of_any_file(spark, folder, request):
    folder = request.getfixturevalue(folder)
    root = run_dir(spark, "history-test")
    found = history.extend_history(spark, folder, jobs.ALL_TABLES, root)
    files = incremental.delivered_files(spark, folder, jobs.ALL_TABLES)
    for n in (1, len(files) // 2, len(files) - 1, len(files)):
        then = history.as_of(found, n).select(VALUES)
        assert_same_rows(rows_of_spark(then), rows_of_spark(staged_from(spark, folder, files[:n])), context=f"file {n}")
    assert found.where("replaced_by_file is not null").count() > 0
    # Received again, under a new number or the old one, a file changes nothing.
    table, name = files[-1]
    for number in (len(files), len(files) + 1):
        history.add_file(spark, f"{root}/trips", trips.read_table(spark, folder, table).where(F.col("source_file") == name), number)
    assert_same_rows(rows_of_spark(history.read_history(spark, f"{root}/trips")), rows_of_spark(found))


def test_withdrawn_file_leaves_no_trace(spark, odd):
    store = run_dir(spark, "withdrawal-test")
    warehouse.refresh_warehouse(spark, odd, jobs.ALL_TABLES, store)
    gone = (trips.DELIVERY_TABLE, "yellow_tripdata_2024-04.parquet")
    files = [f for f in incremental.delivered_files(spark, odd, jobs.ALL_TABLES) if f != gone]
    expected = rows_of_spark(staged_from(spark, odd, files))
    for _ in range(2):
        stored = warehouse.withdraw_file(spark, store, *gone)
        assert_same_rows(rows_of_spark(stored[warehouse.STAGED].select(VALUES)), expected)
    assert stored["daily_trip_summary"].agg(F.sum("total_trips")).first()[0] == len(expected)
    raw = trips.with_source_table(spark, odd, jobs.ALL_TABLES)
    others = raw.where((F.col("source_table") != gone[0]) | (F.col("source_file") != gone[1]))
    assert stored[warehouse.RAW].count() == others.count()
    # A later refresh doesn't bring it back.
    again = warehouse.refresh_warehouse(spark, odd, jobs.ALL_TABLES, store)
    assert again[warehouse.STAGED].count() == len(expected)


def test_dropped_parts_can_return(spark):
    path = run_dir(spark, "parts-test")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string").withColumn("kept", F.col("part"))
    versions.replace_parts(rows, path, "part")
    versions.drop_parts(spark, path, ["a", "never there"])
    assert set(versions.parts(spark, path)) == {"b"}
    versions.replace_parts(rows.where("n = 1"), path, "part")
    assert versions.read_parts(spark, path, "part").count() == 2


def test_routes_of_any_span_of_months(spark, sf0001):
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001, jobs.ALL_TABLES))
    travelled = staged.where("pickup_location_id is not null and dropoff_location_id is not null")
    travelled = travelled.select(F.trunc("pickup_datetime", "month").alias("m"), "pickup_location_id", "dropoff_location_id").distinct()
    months = {}
    for m, a, b in travelled.collect():
        months.setdefault(m, set()).add((a, b))
    found = {(r.first_month, r.last_month): r.routes_estimate for r in jobs.routes_between_months(spark, sf0001).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        exact = len(set().union(*[routes for m, routes in months.items() if a <= m <= b]))
        assert abs(estimate - exact) <= 0.05 * exact
