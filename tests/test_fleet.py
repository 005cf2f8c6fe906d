"""Fleet and revenue reports on a few trips worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from meterflow.operators import fleet
from meterflow.schema import RAW_COLUMNS, RAW_SCHEMA

STAGED = """pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int,
  passenger_count double, fare_amount double, trip_distance double, total_amount double"""


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 3, day, hour, minute)


def trips(spark):
    return spark.createDataFrame(
        [
            (at(8, 0), at(8, 30), 1, 2, 1.0, 10.0, 2.0, 12.005),
            (at(8, 30), at(9, 0), 2, 1, 1.0, 10.0, 2.0, 12.0),
            (at(8, 15), at(8, 45), None, 1, 1.0, 5.0, 1.0, 7.0),
            (at(22, 30), at(1, 30, 2), 1, None, 2.0, 50.0, 9.0, 60.0),
        ],
        STAGED,
    )


def test_fleet_in_use_spans_quiet_hours_and_midnight(spark):
    got = {(r.trip_date.day, r.hour_of_day): (r.peak_trips, r.avg_trips) for r in fleet.fleet_in_use(trips(spark)).collect()}
    assert got == {(1, 8): (2, 1.5), (1, 22): (1, 0.5), (1, 23): (1, 1.0), (2, 0): (1, 1.0), (2, 1): (1, 0.5)}


def test_zone_hour_balance_adds_up_since_midnight(spark):
    got = {(r[0], r[1].day, r[2]): tuple(r[3:]) for r in fleet.zone_hour_balance(trips(spark)).collect()}
    assert got == {
        (1, 1, 8): (1, 1, 0),
        (1, 1, 9): (0, 1, 1),
        (1, 1, 22): (1, 0, 0),
        (2, 1, 8): (1, 1, 0),
        (None, 1, 8): (1, 0, -1),
        (None, 2, 1): (0, 1, 1),
    }


def raw(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def record(pickup, dropoff, pu, do, fare, distance, total, file="a.parquet", passengers=1.0):
    values = (pickup, dropoff, pu, do, fare, distance, total, file, passengers)
    names = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount")
    return dict(zip((*names, "trip_distance", "total_amount", "source_file", "passenger_count"), values), VendorID=1)


def test_repeated_voids_take_a_trip_out_once(spark):
    void = record(at(8, 15), at(8, 45), None, 1, -5.0, 1.0, -7.0)
    other = record(at(8, 15), at(8, 45), None, 1, -6.0, 1.0, -7.0)
    got = {r[1]: tuple(r[2:]) for r in fleet.net_daily_revenue(trips(spark), raw(spark, void, void, other)).collect()}
    assert got == {1: (2, 0, 72.01, 72.01), 2: (1, 0, 12.0, 12.0), None: (1, 1, 7.0, 0.0)}


def test_unknown_zones_share_a_borough(spark):
    zones = spark.createDataFrame([(1, "Midholm"), (2, None)], "LocationID long, Borough string")
    got = {r.borough: (r.total_trips, r.total_revenue) for r in fleet.borough_daily_summary(trips(spark), zones).collect()}
    assert got == {"Midholm": (2, 72.01), "Unknown": (2, 19.0)}


def test_resent_file_is_compared_trip_by_trip(spark):
    def trip(hour, total, file="a.parquet"):
        return record(at(hour), at(hour, 9), 1, None, 5.0, 1.0, total, file)

    first = raw(spark, trip(1, 6.0), trip(1, 6.0), trip(2, 6.0), trip(3, None), trip(5, 6.0, "b.parquet"))
    later = raw(spark, trip(1, 6.0), trip(2, 6.0), trip(2, 5.0), trip(4, 8.0))
    got = {r.tpep_pickup_datetime.hour: tuple(r)[-3:] for r in fleet.redelivery_changes(first, later, ["a.parquet"]).collect()}
    assert got == {
        1: ("unchanged", 6.0, 6.0),
        2: ("restated", 6.0, 5.0),
        3: ("missing", None, None),
        4: ("added", None, 8.0),
    }


def test_resent_rows_are_dealt_out_once_by_trip(spark):
    first, later = (raw(spark, record(at(h), at(h, 9), 1, None, 5.0, 1.0, 6.0)) for h in (1, 2))
    plan = fleet.redelivery_changes(first, later, ["a.parquet"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
