"""Multi-step refreshes: staging once, rebuilding marts, and dashboard extracts.

Staged trips are written once and every mart reads the stored copy, so the
deduplication shuffle runs once per refresh instead of once per mart, and the
lineage of each mart starts at a stored table. A lost executor then costs at
most a recomputation from that table, never a rerun of the whole refresh.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import marts, quality, reports, staging
from ..sources import sinks, versions

MART_NAMES = ["daily_trip_summary", "hourly_demand", "payment_analysis", "top_routes", "location_rankings"]


@dataclass
class Refreshed:
    """Paths and scans of one refresh."""

    staged_path: str
    mart_paths: dict[str, str]
    staged: DataFrame
    marts: dict[str, DataFrame]
    report: DataFrame


def write_concurrently(
    tables: dict[str, DataFrame], threads: int = 5, write: Callable[[DataFrame, str], DataFrame] = versions.replace
) -> dict[str, DataFrame]:
    """Rebuild several independent tables, each from its own DataFrame, as concurrent Spark jobs.

    Jobs submitted from separate threads share the cluster: while one waits on
    a shuffle, another's tasks fill the free cores. Returns a scan per path.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
        futures = {path: pool.submit(write, df, path) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}


def build_marts(staged: DataFrame) -> dict[str, DataFrame]:
    """The five marts over one staged table. Files keep no order, so readers sort them by ``marts.published_order``."""
    return {
        "daily_trip_summary": marts.daily_trip_summary(staged, ordered=False),
        "hourly_demand": marts.hourly_demand(staged, ordered=False),
        "payment_analysis": marts.payment_analysis(staged, ordered=False),
        "top_routes": marts.top_routes(staged),
        "location_rankings": marts.location_rankings(staged),
    }


def refresh_all_marts(raw: DataFrame, root: str, loaded_at: _dt.datetime | None = None) -> Refreshed:
    """Stage ``raw`` once under ``root``, rebuild the five marts there and check them.

    Each mart replaces its previous version at ``root/<mart>`` (read it with
    :func:`meterflow.sources.versions.read`). Returns the stored tables and the quality report over them.
    """
    spark = raw.sparkSession
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    staged_path = f"{root}/stage_trips"
    staged = versions.replace(staging.stage_trips(raw, stamp), staged_path)
    paths = {name: f"{root}/{name}" for name in MART_NAMES}
    stored = write_concurrently({paths[name]: df for name, df in build_marts(staged).items()})
    stored = {name: stored[paths[name]] for name in MART_NAMES}
    report = quality.quality_report(
        spark,
        {
            "stage_trips": staged,
            "daily_trip_summary": stored["daily_trip_summary"],
            "hourly_demand": stored["hourly_demand"],
            "top_routes": stored["top_routes"],
        },
    )
    return Refreshed(staged_path, paths, staged, stored, report)


def dashboard_frames(daily: DataFrame, hourly: DataFrame, payments: DataFrame, routes: DataFrame) -> dict[str, DataFrame]:
    """Every small frame the dashboard shows, from the four stored marts."""
    latest = reports.latest_daily(daily)
    return {
        "key_metrics": reports.key_metrics(latest),
        "daily_volume": reports.daily_volume(latest),
        "demand_heatmap": reports.demand_heatmap(hourly),
        "payment_mix": reports.payment_mix(payments),
        "route_leaderboard": reports.route_leaderboard(routes),
        "tip_by_hour": reports.tip_by_hour(hourly),
        "daily_summary_preview": reports.daily_summary_preview(latest),
        "route_preview": reports.route_preview(routes),
        "payment_preview": reports.payment_preview(payments),
    }


def write_dashboard_extracts(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each dashboard frame under ``root`` and return one row per frame with its rows and path.

    Every frame is bounded by a limit or by the hour, weekday, date or label
    domain, so each is written as a single file.
    """
    paths = {name: f"{root}/{name}" for name in frames}
    stored = write_concurrently({paths[n]: df.coalesce(1) for n, df in frames.items()}, write=sinks.materialize)
    rows = [(name, stored[paths[name]].count(), paths[name]) for name in frames]
    return spark.createDataFrame(rows, "extract string, rows bigint, path string")

