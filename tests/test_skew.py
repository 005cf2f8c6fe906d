"""Hot keys: one trip delivered so often that it holds a third of all rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import marts, staging
from meterflow.schema import RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2024, 1, 7, 8, 0, 0)


def _rows(spark, n_other=4000, n_hot=2000):
    base = [2, T0, T0 + dt.timedelta(minutes=12), 1.0, 2.5, 1.0, "N", 237, 236, 1, 12.0, 0.0, 0.5, 2.0, 0.0, 1.0, 18.0, 2.5, 0.0, "f.parquet"]
    idx = {c: i for i, c in enumerate(RAW_COLUMNS)}

    def row(**kw):
        r = list(base)
        for k, v in kw.items():
            r[idx[k]] = v
        return tuple(r)

    rows = []
    # The hot trip: many copies, totals falling from 500.00 to 300.01; the
    # survivor is the single cheapest copy.
    for i in range(n_hot):
        rows.append(row(total_amount=500.0 - i * 0.1, tip_amount=float(i % 7)))
    rows.append(row(total_amount=300.01, tip_amount=9.0))
    for i in range(n_other):
        start = T0 + dt.timedelta(minutes=i + 1)
        rows.append(
            row(
                tpep_pickup_datetime=start,
                tpep_dropoff_datetime=start + dt.timedelta(minutes=9),
                PULocationID=1 + i % 50,
                fare_amount=5.0 + i % 13,
            )
        )
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(16)


def test_hot_key_dedup_keeps_cheapest_copy(spark):
    raw = _rows(spark)
    staged = staging.stage_trips(raw, dt.datetime(2024, 5, 1))
    assert staged.count() == 4001
    hot = staged.where((F.col("pickup_datetime") == T0) & (F.col("pickup_location_id") == 237)).collect()
    assert len(hot) == 1 and hot[0].total_amount == 300.01 and hot[0].tip_amount == 9.0
    daily = marts.daily_trip_summary(staged).where(F.col("pickup_location_id") == 237).collect()
    assert daily[0].total_trips == 1


def test_hot_key_versions_counted_across_tasks(spark):
    raw = _rows(spark)
    report = staging.duplicate_trip_report(staging.filter_valid(raw)).collect()
    assert len(report) == 1
    assert report[0].copies == 2001 and report[0].versions == 2001
