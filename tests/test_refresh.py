"""The refresh plan: stage once, store five marts, check them; dashboard extracts."""

from __future__ import annotations

import datetime as dt
import tempfile

from meterflow.operators import marts, reports, staging
from meterflow.plans import refresh
from meterflow.sources import trips, versions

STAMP = dt.datetime(2024, 5, 1)


def test_refresh_stores_the_marts_and_passes_its_checks(spark, sf0001):
    raw = trips.read_raw_trips(spark, sf0001)
    root = tempfile.mkdtemp(prefix="refresh-")
    done = refresh.refresh_all_marts(raw, root, STAMP)
    staged = staging.stage_trips(raw, STAMP)
    assert done.staged.exceptAll(staged).count() == 0 and staged.exceptAll(done.staged).count() == 0
    direct = refresh.build_marts(staged)
    for name in refresh.MART_NAMES:
        stored = versions.read(spark, done.mart_paths[name])
        assert stored.columns == direct[name].columns
        assert stored.exceptAll(direct[name]).count() == 0 and direct[name].exceptAll(stored).count() == 0
    report = done.report.collect()
    assert len(report) == 20 and all(r.failures == 0 for r in report)

    again = refresh.refresh_all_marts(raw, root, STAMP)
    assert [tuple(r) for r in again.report.collect()] == [tuple(r) for r in report]


def test_dashboard_extracts_match_the_frames(spark, sf0001):
    raw = trips.read_raw_trips(spark, sf0001)
    root = tempfile.mkdtemp(prefix="extracts-")
    done = refresh.refresh_all_marts(raw, f"{root}/marts", STAMP)
    frames = refresh.dashboard_frames(
        done.marts["daily_trip_summary"], done.marts["hourly_demand"], done.marts["payment_analysis"], done.marts["top_routes"]
    )
    index = {r.extract: r for r in refresh.write_dashboard_extracts(spark, frames, f"{root}/extracts").collect()}
    assert set(index) == set(frames)
    for name, df in frames.items():
        assert index[name].rows == df.count()
    daily = marts.daily_trip_summary(staging.stage_trips(raw, STAMP), ordered=False)
    want = reports.key_metrics(reports.latest_daily(daily)).collect()
    got = spark.read.parquet(index["key_metrics"].path).collect()
    assert got == want
