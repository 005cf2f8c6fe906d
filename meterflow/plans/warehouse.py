"""One lasting store of raw trips, staged trips and the five marts, extended by every run.

A run loads the delivered files the store doesn't have, merges them into the
staged trips, rebuilds the marts and only then records the files as finished.
Each step replaces what it wrote before, so a run that stopped anywhere is
completed by the next one.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import versions
from ..operators import staging
from . import incremental, refresh

RAW, STAGED, FINISHED, WITHDRAWN = "raw_taxi_trips", "stage_trips", "finished_files", "withdrawn_files"


def refresh_warehouse(spark: SparkSession, data_dir: str, tables: Sequence[str], store: str) -> dict[str, DataFrame]:
    """Bring the store at ``store`` up to date with the delivered files of ``tables``; its tables by name."""
    withdrawn = versions.parts(spark, f"{store}/{WITHDRAWN}")
    incremental.resumable_ingest(spark, data_dir, tables, f"{store}/{RAW}", skip=withdrawn)
    finished = versions.parts(spark, f"{store}/{FINISHED}")
    new = set(versions.parts(spark, f"{store}/{RAW}")) - set(finished)
    if new:
        incremental.merge_delivery(
            spark, f"{store}/{STAGED}", incremental.read_loaded_raw(spark, f"{store}/{RAW}", new)
        )
    if new or not versions.parts(spark, f"{store}/{refresh.MART_NAMES[-1]}"):
        _rebuild_marts(spark, store)
    if new:
        _list_files(spark, f"{store}/{FINISHED}", new)
    return read_warehouse(spark, store)


def _rebuild_marts(spark: SparkSession, store: str) -> None:
    staged = incremental.read_staged(spark, f"{store}/{STAGED}")
    refresh.write_concurrently({f"{store}/{name}": df for name, df in refresh.build_marts(staged).items()})


def _list_files(spark: SparkSession, path: str, keys: Collection[str]) -> None:
    files = spark.createDataFrame([(key, key) for key in sorted(keys)], f"load_key string, {incremental.LOAD_COLUMN} string")
    versions.replace_parts(files, path, incremental.LOAD_COLUMN)


def withdraw_file(spark: SparkSession, store: str, table: str, source_file: str) -> dict[str, DataFrame]:
    """Take a delivered file out of the store at ``store``, as if it had never come; the store's tables by name.

    Only the pickup days that the file has valid trips of are staged again,
    from the raw rows of all other files. Days left without trips disappear.
    The file leaves the raw trips last, so a run that stopped is completed by
    the next one, and it is remembered, so that later refreshes pass it over.
    """
    raw, staged, key = f"{store}/{RAW}", f"{store}/{STAGED}", incremental.load_key(table, source_file)
    files = set(versions.parts(spark, raw))
    if key in files:
        _list_files(spark, f"{store}/{WITHDRAWN}", [key])
        day = F.to_date("tpep_pickup_datetime")
        valid = staging.filter_valid(incremental.read_loaded_raw(spark, raw, {key}))
        days = [r[0] for r in valid.select(day).distinct().collect()]
        left = incremental.read_loaded_raw(spark, raw, files - {key}).where(day.isin(days))
        kept = {str(r[0]) for r in staging.filter_valid(left).select(day).distinct().collect()}
        incremental.write_staged(incremental.stage_for_storage(left), staged)
        versions.drop_parts(spark, staged, {str(d) for d in days} - kept)
        _rebuild_marts(spark, store)
        versions.drop_parts(spark, f"{store}/{FINISHED}", [key])
        versions.drop_parts(spark, raw, [key])
    return read_warehouse(spark, store)


def read_warehouse(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The seven tables of a store as they are now."""
    return {
        RAW: incremental.read_loaded_raw(spark, f"{store}/{RAW}"),
        STAGED: incremental.read_staged(spark, f"{store}/{STAGED}"),
        **{name: versions.read(spark, f"{store}/{name}") for name in refresh.MART_NAMES},
    }
