"""Small hand-built inputs with known answers for staging, marts, reports and checks.

All trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from meterflow.operators import marts, profiling, quality, reports, staging
from meterflow.schema import RAW_COLUMNS, RAW_SCHEMA
from meterflow.sources import trips

BASE = dict(
    VendorID=2,
    tpep_pickup_datetime=dt.datetime(2024, 1, 7, 8, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 7, 8, 10, 30),
    passenger_count=1.0,
    trip_distance=2.5,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=0.5,
    total_amount=13.0,
    congestion_surcharge=0.0,
    Airport_fee=0.0,
    source_file="yellow_tripdata_2024-01.parquet",
)


def raw(spark, *changes):
    rows = [tuple({**BASE, **c}[k] for k in RAW_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def stage(spark, *changes):
    return staging.stage_trips(raw(spark, *changes), dt.datetime(2024, 5, 1))


def test_base_row_derivations(spark):
    r = stage(spark, {}).collect()[0]
    assert r.trip_duration_minutes == 10.5
    assert r.tip_percentage == 20.0
    h = marts.hourly_demand(stage(spark, {})).collect()[0]
    assert (h.hour_of_day, h.day_of_week) == (8, 0)


def test_trip_id_text(spark):
    text = "2024-01-07 08:00:00-2024-01-07 08:10:30-1-2-1-10-2.5-1"
    assert stage(spark, {}).collect()[0].trip_id == hashlib.md5(text.encode()).hexdigest()
    null_zone = "2024-01-07 08:00:00-2024-01-07 08:10:30-_dbt_utils_surrogate_key_null_-2-1-10-2.5-1"
    got = stage(spark, {"PULocationID": None}).collect()[0].trip_id
    assert got == hashlib.md5(null_zone.encode()).hexdigest()


@pytest.mark.parametrize(
    "change,kept",
    [
        ({"tpep_pickup_datetime": None}, False),
        ({"tpep_dropoff_datetime": None}, False),
        ({"tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 8, 0, 0)}, False),
        ({"tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 7, 0, 0)}, False),
        ({"fare_amount": 0.0}, False),
        ({"fare_amount": 1000.0}, False),
        ({"fare_amount": None}, False),
        ({"fare_amount": float("nan")}, False),
        ({"fare_amount": 0.01}, True),
        ({"fare_amount": 999.99}, True),
        ({"trip_distance": 0.0}, False),
        ({"trip_distance": 100.0}, False),
        ({"trip_distance": 99.99}, True),
        ({"passenger_count": 0.0}, False),
        ({"passenger_count": 7.0}, False),
        ({"passenger_count": None}, False),
        ({"passenger_count": 6.0}, True),
        ({"total_amount": 0.0}, False),
        ({"total_amount": float("nan")}, False),
        ({"tip_amount": -1.0, "PULocationID": None, "payment_type": 9}, True),
    ],
)
def test_validity_rules(spark, change, kept):
    df = trips.conform(raw(spark, change))
    assert staging.filter_valid(df).count() == (1 if kept else 0)
    assert staging.quarantine_invalid(df).count() == (0 if kept else 1)


def test_first_broken_rule_and_rule_counts(spark):
    df = trips.conform(
        raw(
            spark,
            {"tpep_pickup_datetime": None, "fare_amount": 0.0},
            {"fare_amount": 2000.0, "trip_distance": 0.0},
            {"passenger_count": 9.0},
            {},
        )
    )
    reasons = sorted(r.reject_reason for r in staging.quarantine_invalid(df).collect())
    assert reasons == ["fare_out_of_range", "passengers_out_of_range", "pickup_missing"]
    counts = {r.rule: r.failing_rows for r in staging.rejection_reasons(df).collect()}
    assert counts["fare_out_of_range"] == 2
    assert counts["distance_out_of_range"] == 1
    assert counts["any_rule"] == 3
    assert counts["dropoff_not_after_pickup"] == 0


def test_invalid_copy_never_displaces_valid_one(spark):
    rows = stage(spark, {}, {"total_amount": 0.0}).collect()
    assert len(rows) == 1 and rows[0].total_amount == 13.0


def test_conflicting_copy_keeps_lowest_total(spark):
    rows = stage(spark, {"tip_amount": 3.0, "total_amount": 14.0}, {}).collect()
    assert len(rows) == 1 and rows[0].total_amount == 13.0 and rows[0].tip_amount == 2.0


def test_survivor_order_goes_on_to_later_columns_with_nulls_last(spark):
    rows = stage(spark, {"payment_type": None}, {"payment_type": 2}, {"payment_type": 1, "VendorID": 6}).collect()
    assert len(rows) == 1 and rows[0].payment_type == 2 and rows[0].vendor_id == 2


def test_null_zone_copies_collapse_and_skip_routes(spark):
    staged = stage(spark, {"PULocationID": None}, {"PULocationID": None})
    rows = staged.collect()
    assert len(rows) == 1 and rows[0].trip_id is not None
    assert marts.top_routes(staged).count() == 0
    assert marts.daily_trip_summary(staged).collect()[0].pickup_location_id is None


def test_tip_percentage_null_and_negative(spark):
    r1 = stage(spark, {"tip_amount": None}).collect()[0]
    r2 = stage(spark, {"tip_amount": -1.0}).collect()[0]
    assert r1.tip_percentage is None
    assert r2.tip_percentage == -10.0


def test_duration_ignores_session_time_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = stage(
                spark,
                {
                    "tpep_pickup_datetime": dt.datetime(2024, 3, 10, 1, 50),
                    "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 3, 10),
                },
            ).collect()[0]
            assert r.trip_duration_minutes == 80.0
            h = marts.hourly_demand(
                stage(
                    spark,
                    {
                        "tpep_pickup_datetime": dt.datetime(2024, 3, 10, 1, 50),
                        "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 2, 20),
                    },
                )
            ).collect()
            assert (h[0].trip_date, h[0].hour_of_day, h[0].day_of_week) == (dt.date(2024, 3, 10), 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_trip_ids_and_durations_survive_the_skipped_hour(spark):
    """Clocks in New York skip 02:00 to 03:00 on 10 March 2024; trip times have no zone."""
    prev = spark.conf.get("spark.sql.session.timeZone")
    seen = set()
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            found = []
            for hour in (2, 3):
                times = {
                    "tpep_pickup_datetime": dt.datetime(2024, 3, 10, hour, 30),
                    "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 4, 10),
                }
                r = stage(spark, times).collect()[0]
                found.append((r.trip_id, r.trip_duration_minutes))
            seen.add(tuple(found))
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    ((early, late),) = seen
    assert early[0] != late[0] and (early[1], late[1]) == (100.0, 40.0)


def test_reports_keep_a_file_sent_again_apart(spark):
    row = {"source_file": "trips_2024-03.parquet", "total_amount": -5.0, "payment_type": 3}
    sent = spark.createDataFrame(
        [("trip_records", *row.values()), ("trip_deliveries", *row.values())],
        "source_table string, source_file string, total_amount double, payment_type long",
    ).withColumns({c: F.lit(-1.0) for c in profiling.CHARGE_COLUMNS})
    assert [(r.source_table, r.void_rows, r.void_amount) for r in profiling.void_report(sent).collect()] == [
        ("trip_deliveries", 1, -5.0), ("trip_records", 1, -5.0)
    ]
    off = 100 * abs(len(profiling.CHARGE_COLUMNS) - 5)
    assert [(r.mismatched_rows, r.mismatch_cents) for r in profiling.charge_mismatch_report(sent).collect()] == [(1, off)] * 2


def test_legacy_schema_is_conformed(spark):
    legacy = spark.createDataFrame(
        [(1, dt.datetime(2023, 10, 1, 9), dt.datetime(2023, 10, 1, 9, 5), 2, 1.5, 1, " N ", 10, 20, 1, 7.0, 0.0, 0.5,
          1.0, 0.0, 0.3, 9.3, 2.5, float("nan"), "yellow_tripdata_2023-10.parquet")],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, airport_fee double, source_file string",
    )
    out = trips.conform(legacy)
    assert out.schema == RAW_SCHEMA
    r = out.collect()[0]
    assert r.store_and_fwd_flag == " N " and r.passenger_count == 2.0 and r.Airport_fee is None


def test_zone_with_gaps_in_rankings(spark):
    days = [(1, 1, 100.0), (2, 2, 150.0), (5, 4, 150.0), (6, 2, 120.0)]
    changes = []
    for day, n, revenue in days:
        for i in range(n):
            changes.append(
                {
                    "tpep_pickup_datetime": dt.datetime(2024, 1, day, 9, i),
                    "tpep_dropoff_datetime": dt.datetime(2024, 1, day, 9, i, 30),
                    "total_amount": revenue / n,
                    "fare_amount": 10.0 + i,
                }
            )
    out = marts.location_rankings(stage(spark, *changes)).orderBy("trip_date").collect()
    assert [r.trips_7day_avg for r in out] == [1.0, 1.5, 2.33, 2.25]
    assert [r.prev_day_revenue for r in out] == [None, 100.0, 150.0, 150.0]
    assert [r.revenue_change for r in out] == [None, 50.0, 0.0, -30.0]
    assert [r.trend for r in out] == ["Stable", "Growth", "Stable", "Decline"]


def test_top_ten_cut_after_share(spark):
    changes = [{"PULocationID": z, "DOLocationID": 100, "total_amount": 50.0} for z in range(1, 12)]
    out = marts.location_rankings(stage(spark, *changes)).collect()
    assert len(out) == 10
    assert {r.pct_of_daily_revenue for r in out} == {9.09}
    assert [r.revenue_rank for r in sorted(out, key=lambda r: r.revenue_rank)] == list(range(1, 11))
    assert sorted(r.pickup_location_id for r in out) == list(range(1, 11))


def test_volume_rank_ties_leave_gaps(spark):
    changes = []
    for zone, n in [(1, 5), (2, 5), (3, 3)]:
        for i in range(n):
            changes.append({"PULocationID": zone, "tpep_pickup_datetime": dt.datetime(2024, 1, 7, 8, i)})
    out = {r.pickup_location_id: r.trip_volume_rank for r in marts.location_rankings(stage(spark, *changes)).collect()}
    assert out == {1: 1, 2: 1, 3: 3}


def test_distance_rank_is_dense_over_all_zone_days(spark):
    changes = [
        {"PULocationID": 1, "trip_distance": 5.0},
        {"PULocationID": 2, "trip_distance": 5.0},
        {"PULocationID": 3, "trip_distance": 3.0},
        {
            "PULocationID": 1,
            "trip_distance": 1.0,
            "tpep_pickup_datetime": dt.datetime(2024, 1, 8, 8),
            "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 20),
        },
    ]
    metrics = marts.zone_day_metrics(stage(spark, *changes))
    got = sorted((r.pickup_location_id, r.distance_rank) for r in marts.zone_day_windows(metrics).collect())
    assert got == [(1, 1), (1, 3), (2, 1), (3, 2)]


def test_unknown_payment_codes_stay_separate_then_merge(spark):
    changes = [{"payment_type": c, "fare_amount": 10.0 + i} for i, c in enumerate([0, 5, None])]
    pay = marts.payment_analysis(stage(spark, *changes))
    assert [r.payment_method for r in pay.collect()] == ["Unknown"] * 3
    mix = reports.payment_mix(pay).collect()
    assert len(mix) == 1 and mix[0].trip_count == 3 and mix[0].trip_share_pct == 100.0


def test_average_rounds_half_away_from_zero(spark):
    out = marts.daily_trip_summary(stage(spark, {"fare_amount": 1.0}, {"fare_amount": 1.01})).collect()
    assert out[0].avg_fare == 1.01


def test_same_zone_trip_in_daily_not_routes(spark):
    staged = stage(spark, {"PULocationID": 7, "DOLocationID": 7})
    assert marts.daily_trip_summary(staged).count() == 1
    assert marts.top_routes(staged).count() == 0


def test_key_metrics_means_are_unweighted(spark):
    daily = spark.createDataFrame(
        [Row(trip_date=dt.date(2024, 1, 2), pickup_location_id=1, total_trips=1, avg_fare=10.0, avg_distance=1.0, total_revenue=10.0),
         Row(trip_date=dt.date(2024, 1, 1), pickup_location_id=2, total_trips=3, avg_fare=20.0, avg_distance=3.0, total_revenue=60.0)]
    )
    r = reports.key_metrics(reports.latest_daily(daily)).collect()[0]
    assert (r.total_trips, r.total_revenue, r.avg_fare, r.avg_distance) == (4, 70.0, 15.0, 2.0)


def test_heatmap_ignores_missing_days(spark):
    changes = [{"tpep_pickup_datetime": dt.datetime(2024, 1, 8, 8, i), "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 30)} for i in range(4)]
    changes.append({"tpep_pickup_datetime": dt.datetime(2024, 1, 16, 9), "tpep_dropoff_datetime": dt.datetime(2024, 1, 16, 9, 30)})
    heat = reports.demand_heatmap(marts.hourly_demand(stage(spark, *changes))).collect()
    by_hour = {r.hour_of_day: r for r in heat}
    assert by_hour[8].Mon == 4.0 and by_hour[8].Sun is None
    assert len(heat[0]) == 8


def test_checks(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (100.0,), (101.0,), (None,)], "v double")
    assert quality.check_range(df, "v", 0, 100).count() == 2
    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r.value, r.occurrences) for r in quality.check_unique(keys, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(keys, "k").count() == 2


def test_loading_twice_doubles_raw_but_not_staging(spark):
    once = raw(spark, {}, {"fare_amount": 12.0})
    twice = once.unionByName(once)
    assert twice.count() == 4
    a = staging.stage_trips(once, dt.datetime(2024, 5, 1))
    b = staging.stage_trips(twice, dt.datetime(2024, 5, 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    staged = staging.stage_trips(trips.read_raw_trips(spark, sf0001), dt.datetime(2024, 5, 1))
    a = marts.daily_trip_summary(staged.repartition(1), ordered=False)
    b = marts.daily_trip_summary(staged.repartition(13, "trip_id"), ordered=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_route_label_arrow(spark):
    routes = spark.createDataFrame([(237, 186, 5)], "pickup_location_id int, dropoff_location_id int, trip_count long")
    assert reports.route_leaderboard(routes).collect()[0].route == "Zone 237 → Zone 186"


def test_value_ranges_use_totals(spark):
    df = trips.conform(raw(spark, {"total_amount": -5.0}, {"total_amount": 40.0, "trip_distance": 4.5}))
    from meterflow.operators import profiling

    r = profiling.value_ranges(df).collect()[0]
    assert (r.min_fare, r.max_fare) == (-5.0, 40.0)
    assert math.isclose(r.avg_distance, 3.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_trips_reconcile_with_staging(spark, folder):
    import os

    from .conftest import data_root

    staged = staging.stage_trips(trips.read_raw_trips(spark, os.path.join(data_root(), folder)), dt.datetime(2024, 5, 1))
    staged = staged.checkpoint()
    n = staged.count()
    assert marts.daily_trip_summary(staged, ordered=False).agg({"total_trips": "sum"}).first()[0] == n
    assert marts.hourly_demand(staged, ordered=False).agg({"trip_count": "sum"}).first()[0] == n
    assert marts.payment_analysis(staged, ordered=False).agg({"trip_count": "sum"}).first()[0] == n
    assert marts.monthly_zone_summary(staged).agg({"total_trips": "sum"}).first()[0] == n
    assert marts.zone_day_metrics(staged).agg({"daily_trips": "sum"}).first()[0] == n
    assert staged.select("trip_id").distinct().count() == n
