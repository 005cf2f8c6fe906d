"""Marts and staging steps against the same logic written as SQL in DuckDB."""

from __future__ import annotations

import pytest

from meterflow.operators import fleet, graph, marts, profiling, quality, reports, staging
from meterflow.plans import jobs
from meterflow.sources import trips

from .compare import assert_matches_sql

CASES = [
    ("filter_valid", jobs.filter_valid, staging.VALID_TRIPS_SQL, False),
    ("deduplicate_trips", jobs.deduplicate_trips, staging.DEDUPLICATED_TRIPS_SQL, False),
    ("surrogate_key", jobs.surrogate_key, staging.TRIP_IDS_SQL, False),
    ("rejection_reasons", jobs.rejection_reasons, staging.REJECTION_REASONS_SQL, False),
    ("duplicate_trip_report", jobs.duplicate_trip_report, staging.DUPLICATE_TRIPS_SQL, False),
    ("daily_trip_summary", jobs.daily_trip_summary, marts.DAILY_TRIP_SUMMARY_SQL, True),
    ("hourly_demand", jobs.hourly_demand, marts.HOURLY_DEMAND_SQL, True),
    ("payment_analysis", jobs.payment_analysis, marts.PAYMENT_ANALYSIS_SQL, True),
    ("top_routes", jobs.top_routes, marts.TOP_ROUTES_SQL, True),
    ("zone_day_metrics", jobs.zone_day_metrics, marts.ZONE_DAY_METRICS_SQL, False),
    ("zone_day_windows", jobs.zone_day_windows, marts.ZONE_DAY_WINDOWS_SQL, False),
    ("location_rankings", jobs.location_rankings, marts.LOCATION_RANKINGS_SQL, True),
    ("monthly_zone_summary", jobs.monthly_zone_summary, marts.MONTHLY_ZONE_SUMMARY_SQL, False),
    ("route_hour_profile", jobs.route_hour_profile, marts.ROUTE_HOUR_PROFILE_SQL, False),
    ("credit_card_tip_by_hour", jobs.credit_card_tip_by_hour, marts.CREDIT_CARD_TIP_BY_HOUR_SQL, True),
    ("fleet_in_use", jobs.fleet_in_use, fleet.FLEET_IN_USE_SQL, False),
    ("zone_hour_balance", jobs.zone_hour_balance, fleet.ZONE_HOUR_BALANCE_SQL, False),
    ("net_daily_revenue", jobs.net_daily_revenue, fleet.NET_DAILY_REVENUE_SQL, False),
    ("borough_daily_summary", jobs.borough_daily_summary, fleet.BOROUGH_DAILY_SUMMARY_SQL, False),
    ("redelivery_changes", jobs.redelivery_changes, fleet.REDELIVERY_CHANGES_SQL, False),
    ("taxi_turnaround", jobs.taxi_turnaround, fleet.TAXI_TURNAROUND_SQL, False),
    ("demand_totals", jobs.demand_totals, fleet.DEMAND_TOTALS_SQL, False),
    ("quarantine_invalid_trips", jobs.quarantine_invalid_trips, staging.QUARANTINED_TRIPS_SQL, False),
    ("ingest_trip_files", jobs.ingest_trip_files, trips.RAW_TRIPS_SQL, False),
    ("scan_trip_files", jobs.scan_trip_files, trips.ALL_RAW_TRIPS_SQL, False),
    ("append_raw", jobs.append_raw, trips.APPENDED_TWICE_SQL, False),
    ("scan_months", jobs.scan_months, trips.MONTH_REPORT_SQL, True),
    ("load_audit", jobs.load_audit, profiling.LOAD_AUDIT_SQL, True),
    ("row_count", jobs.row_count, profiling.ROW_COUNT_SQL, False),
    ("null_counts", jobs.null_counts, profiling.NULL_COUNTS_SQL, False),
    ("value_ranges", jobs.value_ranges, profiling.VALUE_RANGES_SQL, False),
    ("late_arrival_report", jobs.late_arrival_report, profiling.LATE_ARRIVAL_SQL, False),
    ("check_not_null", jobs.check_not_null, quality.NOT_NULL_PICKUP_FAILURES_SQL, False),
    ("check_unique", jobs.check_unique, quality.REPEATED_PICKUP_TIMES_SQL, False),
    ("check_range", jobs.check_range, quality.DISTANCE_OUT_OF_RANGE_SQL, False),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL, False),
    ("refresh_all_marts", jobs.refresh_all_marts, quality.QUALITY_REPORT_SQL, False),
    ("latest_daily", jobs.latest_daily, reports.LATEST_DAILY_SQL, True),
    ("key_metrics", jobs.key_metrics, reports.KEY_METRICS_SQL, False),
    ("daily_volume", jobs.daily_volume, reports.DAILY_VOLUME_SQL, True),
    ("demand_heatmap", jobs.demand_heatmap, reports.DEMAND_HEATMAP_SQL, True),
    ("payment_mix", jobs.payment_mix, reports.PAYMENT_MIX_SQL, True),
    ("tip_by_hour", jobs.tip_by_hour, reports.TIP_BY_HOUR_SQL, True),
    ("route_leaderboard", jobs.route_leaderboard, reports.ROUTE_LEADERBOARD_SQL, True),
    ("daily_summary_preview", jobs.daily_summary_preview, reports.DAILY_SUMMARY_PREVIEW_SQL, True),
    ("route_preview", jobs.route_preview, reports.ROUTE_PREVIEW_SQL, True),
    ("payment_preview", jobs.payment_preview, reports.PAYMENT_PREVIEW_SQL, True),
    ("materialize_mart", jobs.materialize_mart, marts.DAILY_TRIP_SUMMARY_SQL, False),
    ("clustered_lookup", jobs.clustered_lookup, marts.ZONE_237_DAILY_SQL, False),
    ("resumable_ingest", jobs.resumable_ingest, trips.ALL_RAW_TRIPS_SQL, False),
    ("refresh_month_partitions", jobs.refresh_month_partitions, marts.DAILY_TRIP_SUMMARY_ALL_TABLES_SQL, True),
    ("describe_columns", jobs.describe_columns, trips.TRIP_COLUMNS_SQL, True),
    ("schema_drift_report", jobs.schema_drift_report, trips.SCHEMA_DRIFT_SQL, False),
    ("route_graph_components", jobs.route_graph_components, graph.ROUTE_COMPONENTS_SQL, False),
    ("charge_mismatch_report", jobs.charge_mismatch_report, profiling.CHARGE_MISMATCH_SQL, True),
    ("void_report", jobs.void_report, profiling.VOID_REPORT_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), duck001, sql, ordered=ordered, context=name)


ODD_CASES = CASES[:20]


@pytest.mark.parametrize("name,job,sql,ordered", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql, ordered):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=ordered, context=name)
