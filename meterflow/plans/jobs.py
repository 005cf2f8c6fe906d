"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the trip tables as Parquet: ``trip_records`` (current
schema), ``trip_records_legacy`` (older files) and ``trip_deliveries`` (a later
delivery). Jobs that store tables write under the session's checkpoint folder
(see :mod:`meterflow.session`). No job brings trip rows to the driver; at most
per-file counts, file and day lists, and scalars that steer an iteration.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import estimates, fleet, graph, levels, marts, models, profiling, quality, reports, staging
from ..schema import STAGED_COLUMNS, STAGED_SCHEMA
from ..session import run_dir, store_dir
from ..sources import sinks, trips, versions
from ..streaming import trips as streams
from ..sources.trips import CURRENT_TABLE, DELIVERY_TABLE, LEGACY_TABLE
from . import history, incremental, refresh, route_counts, warehouse

ALL_TABLES = (LEGACY_TABLE, CURRENT_TABLE, DELIVERY_TABLE)

# Months the monthly loads cover: October 2023 to April 2024.
DEFAULT_MONTHS = trips.month_range((2023, 10), (2024, 4))

# Zone looked up in the stored daily summary by the lookup job.
LOOKUP_ZONE = 237


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.read_raw_trips(spark, data_dir, (LEGACY_TABLE, CURRENT_TABLE))


def _valid_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that pass validation.

    The rules are applied twice: on the stored columns, where they prune at
    the Parquet scan (every valid row passes them: a NaN fails each upper
    bound, and only a NaN total gets through), and exactly after conforming.
    """
    pruned = trips.read_raw_trips(spark, data_dir, (LEGACY_TABLE, CURRENT_TABLE), where=staging.valid_condition())
    return staging.filter_valid(pruned)


def _staged(spark: SparkSession, data_dir: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    return staging.standardize(staging.deduplicate(_valid_raw(spark, data_dir)), loaded_at).select(*STAGED_COLUMNS)


# ---- ingest ---------------------------------------------------------------

def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy and current monthly files into one raw table and return it.

    Prints rows and columns per file and the total after loading.
    """
    raw = _raw(spark, data_dir)
    path = run_dir(spark, "raw_trips")
    sinks.append_raw(raw, path)
    stored = spark.read.parquet(path)
    audit = profiling.load_audit(
        {LEGACY_TABLE: trips.read_table(spark, data_dir, LEGACY_TABLE), CURRENT_TABLE: trips.read_table(spark, data_dir, CURRENT_TABLE)}
    )
    for r in audit.collect():
        print(f"loaded {r['source_table']}/{r['source_file']}: {r['rows']} rows, {r['columns']} columns")
    print(f"raw table holds {stored.count()} rows")
    return stored


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip file of the folder read with its own schema and conformed."""
    return trips.scan_trip_files(spark, data_dir, "trip_*.parquet")


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and row count of each requested month's file; missing months reported."""
    raw = _raw(spark, data_dir)
    report = trips.month_report(spark, raw, DEFAULT_MONTHS)
    return report


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table from the first load, append the same file again, return the table."""
    df = trips.conform(trips.read_table(spark, data_dir, CURRENT_TABLE))
    path = run_dir(spark, "raw_append")
    sinks.append_raw(df, path)
    sinks.append_raw(df, path)
    return spark.read.parquet(path)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each delivered monthly file, and the raw total after loading them."""
    return profiling.load_audit(
        {LEGACY_TABLE: trips.read_table(spark, data_dir, LEGACY_TABLE), CURRENT_TABLE: trips.read_table(spark, data_dir, CURRENT_TABLE)}
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the current trip files with their Spark type and nullability, in file order."""
    return trips.describe_columns(spark, trips.read_table(spark, data_dir, CURRENT_TABLE))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the three trip tables side by side, flagging what loading must reconcile."""
    schemas = {
        "records": trips.read_table(spark, data_dir, CURRENT_TABLE).schema,
        "legacy": trips.read_table(spark, data_dir, LEGACY_TABLE).schema,
        "deliveries": trips.read_table(spark, data_dir, DELIVERY_TABLE).schema,
    }
    return trips.schema_drift(spark, schemas)


# ---- profiling --------------------------------------------------------------

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw rows loaded from the legacy and current files, repeats and invalid rows included."""
    return profiling.row_count(_raw(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five raw trip rows, for a first look at a delivery."""
    return profiling.sample_rows(trips.conform(trips.read_table(spark, data_dir, CURRENT_TABLE)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in pickup time, dropoff time, passenger count and total of the raw rows, in one pass."""
    return profiling.null_counts(_raw(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup span, smallest and largest total, and mean distance of the raw rows."""
    return profiling.value_ranges(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows picked up before or after the file's month, missing pickups, pickup span."""
    raw = trips.with_source_table(spark, data_dir, (CURRENT_TABLE, LEGACY_TABLE, DELIVERY_TABLE))
    return profiling.late_arrival_report(raw)


def charge_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, rows whose total differs from the sum of its charges by more than half a cent."""
    raw = trips.with_source_table(spark, data_dir, (CURRENT_TABLE, LEGACY_TABLE, DELIVERY_TABLE))
    return profiling.charge_mismatch_report(raw)


def void_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, voided or refunded rows (negative totals) and their amount."""
    raw = trips.with_source_table(spark, data_dir, (CURRENT_TABLE, LEGACY_TABLE, DELIVERY_TABLE))
    return profiling.void_report(raw)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each staging rule, to explain what cleaning removes."""
    return staging.rejection_reasons(_raw(spark, data_dir))


# ---- checks -------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-file rows without a pickup time (the check passes when none are returned)."""
    return quality.check_not_null(trips.read_table(spark, data_dir, CURRENT_TABLE), "tpep_pickup_datetime")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup times that occur in more than one current-file row, with their counts."""
    return quality.check_unique(trips.read_table(spark, data_dir, CURRENT_TABLE), "tpep_pickup_datetime")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-file rows whose distance lies outside 0 to 100 miles."""
    return quality.check_range(trips.read_table(spark, data_dir, CURRENT_TABLE), "trip_distance", 0, 100)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks over staged trips and three marts, staging stored once."""
    staged = sinks.materialize(_staged(spark, data_dir), run_dir(spark, "staged_trips"))
    rels = {
        "stage_trips": staged,
        "daily_trip_summary": marts.daily_trip_summary(staged, ordered=False),
        "hourly_demand": marts.hourly_demand(staged, ordered=False),
        "top_routes": marts.top_routes(staged),
    }
    return quality.quality_report(spark, rels)


# ---- staging ------------------------------------------------------------------

def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that pass the staging rules, unchanged."""
    return _valid_raw(spark, data_dir)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows with their first broken rule to their own table and return it."""
    rejected = staging.quarantine_invalid(_raw(spark, data_dir))
    return sinks.materialize(rejected, run_dir(spark, "quarantine"))


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving valid raw row per trip key."""
    return staging.deduplicate(_valid_raw(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw trips and store them; returns the stored staged table."""
    return sinks.materialize(_staged(spark, data_dir), run_dir(spark, "staged_trips"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns and trip id of every staged trip."""
    staged = _staged(spark, data_dir)
    return staged.select(
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "passenger_count",
        "fare_amount",
        "trip_distance",
        "trip_id",
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys delivered more than once among valid rows, with copies and distinct versions."""
    return staging.duplicate_trip_report(_valid_raw(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid row count and an estimate of the distinct trips they hold."""
    return staging.approx_distinct_trips(_valid_raw(spark, data_dir))


# ---- marts ----------------------------------------------------------------------

def _stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rebuild one mart, make it the stored version for this data folder, and return that."""
    mart = refresh.build_marts(_staged(spark, data_dir))[name]
    return versions.replace(mart, store_dir(spark, data_dir, name)).orderBy(*marts.published_order(name))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary mart: volume, distance, fares, tips, revenue, passengers and duration per date and pickup zone."""
    return _stored_mart(spark, data_dir, "daily_trip_summary")


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly demand mart: counts, fares, tips, distance, duration, passengers and revenue per date and hour."""
    return _stored_mart(spark, data_dir, "hourly_demand")


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment mart: trips, revenue and averages per date and payment code, labelled by method."""
    return _stored_mart(spark, data_dir, "payment_analysis")


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest routes between two different known zones, with distance, fare, tip, duration and total statistics."""
    return _stored_mart(spark, data_dir, "top_routes")


def zone_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded trips, revenue and mean distance per pickup zone and day."""
    return marts.zone_day_metrics(_staged(spark, data_dir))


def zone_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-days with ranks, share of day revenue, seven-row trip average and day-over-day change."""
    return marts.zone_day_windows(marts.zone_day_metrics(_staged(spark, data_dir)))


def location_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue pickup zones of each day with ranks, share, averages and a trend label."""
    return _stored_mart(spark, data_dir, "location_rankings")


def monthly_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup month and pickup zone."""
    return marts.monthly_zone_summary(_staged(spark, data_dir))


def route_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and mean fare per route and pickup hour."""
    return marts.route_hour_profile(_staged(spark, data_dir))


def credit_card_tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-weighted mean tip percentage of card trips per pickup hour."""
    return marts.credit_card_tip_by_hour(_staged(spark, data_dir))


# ---- fleet and revenue reports ------------------------------------------------------

def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis carrying passengers at once in each hour, at the peak and on average, to size the fleet."""
    return fleet.fleet_in_use(_staged(spark, data_dir))


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis leaving and arriving per zone and hour, to see where they pile up or run short."""
    return fleet.zone_hour_balance(_staged(spark, data_dir))


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per pickup zone with and without voided trips."""
    voids = trips.read_raw_trips(spark, data_dir, (LEGACY_TABLE, CURRENT_TABLE), where=F.col("total_amount") < 0)
    return fleet.net_daily_revenue(_staged(spark, data_dir), voids)


def borough_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue per pickup borough."""
    return fleet.borough_daily_summary(_staged(spark, data_dir), trips.read_table(spark, data_dir, "taxi_zones"))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What monthly files that were sent again add, omit or restate, trip by trip."""
    names = [{n for _, n in incremental.delivered_files(spark, data_dir, [t])} for t in (CURRENT_TABLE, DELIVERY_TABLE)]
    first, later = (trips.conform(trips.read_table(spark, data_dir, t)) for t in (CURRENT_TABLE, DELIVERY_TABLE))
    return fleet.redelivery_changes(first, later, sorted(names[0] & names[1]))


def taxi_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a dropoff the next trip begins in the same zone, per zone and hour of day."""
    return fleet.taxi_turnaround(_stored_staged(spark, data_dir))


def demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by borough, month and payment method, with every subtotal."""
    return fleet.demand_totals(_staged(spark, data_dir), trips.read_table(spark, data_dir, "taxi_zones"))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates at which a pickup zone's daily revenue moved to a lasting new level."""
    return levels.revenue_level_shifts(_staged(spark, data_dir))


# ---- dashboard frames -------------------------------------------------------------

def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_trip_summary(_staged(spark, data_dir), ordered=False)


def latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 newest daily summary rows the dashboard reads."""
    return reports.latest_daily(_daily(spark, data_dir))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over the newest 1,000 daily summary rows."""
    return reports.key_metrics(reports.latest_daily(_daily(spark, data_dir)))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per date over the newest 1,000 daily summary rows."""
    return reports.daily_volume(reports.latest_daily(_daily(spark, data_dir)))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per hour of day and weekday over the hourly mart, as a 24 by 7 grid."""
    return reports.demand_heatmap(marts.hourly_demand(_staged(spark, data_dir), ordered=False))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and share of trips per payment method."""
    return reports.payment_mix(marts.payment_analysis(_staged(spark, data_dir), ordered=False))


def tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean tip percentage per hour of day over the hourly mart."""
    return reports.tip_by_hour(marts.hourly_demand(_staged(spark, data_dir), ordered=False))


def route_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest routes with a readable label."""
    return reports.route_leaderboard(marts.top_routes(_staged(spark, data_dir)))


def daily_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 rows of the dashboard's daily summary."""
    return reports.daily_summary_preview(reports.latest_daily(_daily(spark, data_dir)))


def route_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 50 rows of the route mart."""
    return reports.route_preview(marts.top_routes(_staged(spark, data_dir)))


def payment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 rows of the payment mart in dashboard order."""
    return reports.payment_preview(marts.payment_analysis(_staged(spark, data_dir), ordered=False))


# ---- stored marts -------------------------------------------------------------------

def materialize_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary as a table whose name lasts, then again; the second run replaces the first.

    The name is fixed by the data folder, so later runs and other sessions replace and read the same table.
    """
    path = store_dir(spark, data_dir, "daily_trip_summary_table")
    name = f"daily_trip_summary_{path.split('/')[-2]}"
    for session in (spark, spark.newSession()):
        sinks.materialize_table(_daily(session, data_dir), name, path)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def clustered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store three marts clustered by their lookup columns; look up one zone's daily rows."""
    staged = sinks.materialize(_staged(spark, data_dir), run_dir(spark, "staged_trips"))
    base = run_dir(spark, "clustered_marts")
    sinks.write_clustered(marts.daily_trip_summary(staged, ordered=False), f"{base}/daily_trip_summary", ["trip_date", "pickup_location_id"])
    sinks.write_clustered(marts.hourly_demand(staged, ordered=False), f"{base}/hourly_demand", ["trip_date", "hour_of_day"])
    sinks.write_clustered(marts.top_routes(staged), f"{base}/top_routes", ["pickup_location_id", "dropoff_location_id"])
    return spark.read.parquet(f"{base}/daily_trip_summary").where(F.col("pickup_location_id") == LOOKUP_ZONE)


def write_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged trips in month folders and read back February 2024 alone."""
    path = run_dir(spark, "staged_by_month")
    sinks.write_by_month(_staged(spark, data_dir), path)
    return sinks.read_month(spark, path, 2024, 2, STAGED_SCHEMA)


# ---- refreshes -------------------------------------------------------------------

def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage once, rebuild the five marts, and return the declared checks' report."""
    done = refresh.refresh_all_marts(_raw(spark, data_dir), store_dir(spark, data_dir, "refresh"))
    return done.report


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts, then store every dashboard frame; one row per frame."""
    root = run_dir(spark, "dashboard")
    done = refresh.refresh_all_marts(_raw(spark, data_dir), f"{root}/marts")
    frames = refresh.dashboard_frames(
        done.marts["daily_trip_summary"],
        done.marts["hourly_demand"],
        done.marts["payment_analysis"],
        done.marts["top_routes"],
    )
    return refresh.write_dashboard_extracts(spark, frames, f"{root}/extracts")


# ---- incremental loads ------------------------------------------------------------

def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy, current and delivery files into a lasting raw table, each file exactly once.

    A run continues where an earlier one stopped, in this process or another.
    """
    return incremental.resumable_ingest(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "raw_trips"))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new store from the monthly files, extend it with the later delivery in another session, count its tables."""
    store, counts = run_dir(spark, "warehouse"), []
    for session, tables in ((spark, (LEGACY_TABLE, CURRENT_TABLE)), (spark.newSession(), ALL_TABLES)):
        stored = warehouse.refresh_warehouse(session, data_dir, tables, store)
        counts.append({name: df.count() for name, df in stored.items()})
    rows = [(name, rows, counts[1][name]) for name, rows in counts[0].items()]
    return spark.createDataFrame(rows, "relation string, rows_first_run bigint, rows_second_run bigint")


def withdraw_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new store from all deliveries, take the March file that was sent again back out, return the staged trips."""
    store = run_dir(spark, "warehouse")
    warehouse.refresh_warehouse(spark, data_dir, ALL_TABLES, store)
    return warehouse.withdraw_file(spark, store, DELIVERY_TABLE, "yellow_tripdata_2024-03.parquet")[warehouse.STAGED]


def staged_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each staged trip with the delivered files between which it held, kept from run to run."""
    return history.extend_history(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "trip_history"))


def _stored_staging(spark: SparkSession, data_dir: str, root: str) -> str:
    path = f"{root}/staged"
    incremental.write_staged(incremental.stage_for_storage(_raw(spark, data_dir)), path)
    return path


def merge_trip_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the monthly files, upsert the later delivery by trip key, return the stored table."""
    root = run_dir(spark, "merge")
    staged = _stored_staging(spark, data_dir, root)
    delivery = trips.read_table(spark, data_dir, DELIVERY_TABLE)
    incremental.merge_delivery(spark, staged, delivery)
    return incremental.read_staged(spark, staged)


def refresh_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored daily summary only for the months a merged delivery touched."""
    root = run_dir(spark, "month_refresh")
    staged = _stored_staging(spark, data_dir, root)
    daily = f"{root}/daily_trip_summary"
    incremental.write_daily_by_month(incremental.read_staged(spark, staged), daily)
    delivery = trips.read_table(spark, data_dir, DELIVERY_TABLE)
    days = incremental.merge_delivery(spark, staged, delivery)
    touched = incremental.read_staged(spark, staged, incremental.months_of(days))
    incremental.write_daily_by_month(touched, daily)
    return incremental.read_daily(spark, daily)


def routes_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes in every span of months, from daily summaries that a later delivery renews in part."""
    root = run_dir(spark, "route_counts")
    staged, summaries = _stored_staging(spark, data_dir, root), f"{root}/summaries"
    route_counts.write_day_summaries(incremental.read_staged(spark, staged), summaries)
    days = incremental.merge_delivery(spark, staged, trips.read_table(spark, data_dir, DELIVERY_TABLE))
    route_counts.renew_day_summaries(spark, staged, summaries, days)
    return route_counts.routes_between_months(spark, summaries)


# ---- streams --------------------------------------------------------------------------
# The trip tables are streamed where they lie. Progress and results are kept per
# data folder, so a later run takes only the files that have arrived since.

def stream_stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips of all files received so far, extended by those that arrived since the last run."""
    return streams.stream_stage_trips(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "stream_staged"))


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly demand mart, kept current as trip files arrive."""
    return streams.stream_hourly_demand(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "stream_hourly"))


def stream_zone_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and quarter of an hour, kept current as trip files arrive."""
    return streams.stream_zone_revenue_windows(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "stream_windows"))


def stream_silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones where no trip began for more than a day, and when trips resumed, kept current as trip files arrive."""
    return streams.stream_silent_zones(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "stream_silence"))


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and invalid rows per delivered file, each file counted once over all runs."""
    return streams.stream_load_audit(spark, data_dir, ALL_TABLES, store_dir(spark, data_dir, "stream_audit"))


# ---- estimates ------------------------------------------------------------------------

def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs travelled per pickup date."""
    return estimates.approx_distinct_routes_per_day(_staged(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile fare per pickup zone."""
    return estimates.approx_fare_quantiles(_staged(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest routes with estimated counts from bounded per-partition summaries."""
    return estimates.approx_top_routes(_staged(spark, data_dir))


# ---- graphs ---------------------------------------------------------------------------

def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip flow graph, weighted by trip counts."""
    return graph.zone_flow_rank(_staged(spark, data_dir))


def route_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of zones joined by regularly travelled routes."""
    return graph.route_graph_components(_staged(spark, data_dir))


def fastest_zone_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel time between any two zones, directly and by chaining the usual times of travelled routes."""
    return graph.fastest_zone_times(_staged(spark, data_dir))


# ---- models ---------------------------------------------------------------------------

# Trips picked up in March 2024 are scored; earlier trips train the models.
SCORE_FROM = _dt.date(2024, 3, 1)
SCORE_UNTIL = _dt.date(2024, 4, 1)

# The first day after the delivered months.
FORECAST_DATE = _dt.date(2024, 4, 1)


def _stored_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.materialize(_staged(spark, data_dir), run_dir(spark, "staged_trips"))


def fare_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare predictions for March 2024 trips from a model trained on earlier months."""
    return models.fare_amount_model(_stored_staged(spark, data_dir), SCORE_FROM, SCORE_UNTIL)


def tip_percentage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip percentage predictions for March 2024 card trips from a model trained on earlier months."""
    return models.tip_percentage_model(_stored_staged(spark, data_dir), SCORE_FROM, SCORE_UNTIL)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by their normalized hourly demand profile."""
    return models.zone_demand_clusters(_staged(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour on the day after the delivered months, from recent and same-weekday demand."""
    return models.hourly_demand_forecast(_stored_staged(spark, data_dir), FORECAST_DATE)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scores of how unusual each trip's fare, distance and duration are for its route and hour."""
    needed = _staged(spark, data_dir).select(*models.ANOMALY_INPUT)
    return models.trip_anomaly_scores(versions.replace(needed, run_dir(spark, "staged_trips")))
