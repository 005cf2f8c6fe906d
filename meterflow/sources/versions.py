"""Stored tables that later runs replace, in whole or part by part, without removing a file.

A write puts its rows into a new folder under ``<path>/rows`` and then records
in ``<path>/log`` which parts of the table (days, months, delivered files, or
the whole) that folder now holds. Readers take each part from the newest folder
recorded for it. A run that stops before its log entry therefore leaves the
table as it was, whatever it had written, and running it again is safe. Folders
that no part refers to any more stay until the owner of the store removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .trips import parquet_exists

LOG_SCHEMA = "part string, folder string, version long"
WHOLE = "all"
# Recorded as the folder of parts that the table no longer has.
NOWHERE = ""
# Folder level that tells the writes apart; readers drop it.
WRITE_COLUMN = "stored_by"
# Packs digests such as trip ids, which the default leaves at full length.
COMPRESSION = "zstd"


def parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each part of the table now: one short entry per day, month or file."""
    if not parquet_exists(spark, f"{path}/log"):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    newest = log.groupBy("part").agg(F.max_by("folder", F.struct("version", "folder")).alias("folder"))
    return {r["part"]: r["folder"] for r in newest.collect() if r["folder"] != NOWHERE}


def _record(spark: SparkSession, path: str, folder: str, written: DataFrame) -> None:
    log, last = f"{path}/log", None
    if parquet_exists(spark, log):
        last = spark.read.schema(LOG_SCHEMA).parquet(log).agg(F.max("version")).first()[0]
    entry = written.select(F.col("part").cast("string"), F.lit(folder).alias("folder"))
    entry.withColumn("version", F.lit((last or 0) + 1).cast("long")).coalesce(1).write.mode("append").parquet(log)


def _new_folder() -> str:
    return f"{WRITE_COLUMN}=w{uuid.uuid4().hex}"


def replace(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the content of the table at ``path`` and return a scan of what was stored."""
    spark, folder = df.sparkSession, _new_folder()
    df.write.parquet(f"{path}/rows/{folder}", compression=COMPRESSION)
    _record(spark, path, folder, spark.createDataFrame([(WHOLE,)], "part string"))
    return spark.read.parquet(f"{path}/rows/{folder}")


def replace_parts(df: DataFrame, path: str, column: str, gathered: bool = False) -> None:
    """Replace the parts of the table at ``path`` that ``df`` has rows of; the others stay as stored.

    ``column`` names each row's part; its values must be plain in a folder name
    (dates, numbers, escaped names) and not NULL. The ``rebalance`` hint lets
    adaptive execution cut a large part into several files and merge small ones,
    so no part is written by a single task. Rows that are ``gathered``, each
    part in a few tasks, are written where they are, without that shuffle.
    """
    spark, folder = df.sparkSession, _new_folder()
    target = f"{path}/rows/{folder}"
    placed = df if gathered else df.hint("rebalance", column)
    placed.write.partitionBy(column).parquet(target, compression=COMPRESSION)
    if parquet_exists(spark, target):
        _record(spark, path, folder, spark.read.parquet(target).select(F.col(column).alias("part")).distinct())


def write_parts(frames: Mapping[str, DataFrame], path: str, column: str) -> None:
    """Replace parts of the table at ``path``, each by all rows of its own DataFrame, without a shuffle; recorded together.

    For few parts that can be read apart from each other, such as delivered files.
    """
    folder = _new_folder()
    for part, df in frames.items():
        df.write.parquet(f"{path}/rows/{folder}/{column}={part}", compression=COMPRESSION)
    if frames:
        spark = next(iter(frames.values())).sparkSession
        _record(spark, path, folder, spark.createDataFrame([(part,) for part in frames], "part string"))


def drop_parts(spark: SparkSession, path: str, names: Collection[str]) -> None:
    """Take parts out of the table at ``path``. Their rows stay on disk but are no longer read."""
    gone = [(name,) for name in sorted(set(names) & set(parts(spark, path)))]
    if gone:
        _record(spark, path, NOWHERE, spark.createDataFrame(gone, "part string"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The newest content of a table stored by :func:`replace`."""
    return spark.read.parquet(f"{path}/rows/{parts(spark, path)[WHOLE]}")


def read_parts(
    spark: SparkSession,
    path: str,
    column: str,
    keep: Callable[[str], bool] = lambda part: True,
    empty: T.StructType | None = None,
) -> DataFrame:
    """The parts of a table that ``keep`` accepts by name; the folders of others are not even listed.

    Without such parts the result has no rows: with the stored columns, or
    those of ``empty`` when nothing was ever stored.
    """
    current = parts(spark, path)
    if not current and empty is not None:
        return spark.createDataFrame([], empty)
    rows = f"{path}/rows"
    chosen = {p: f for p, f in current.items() if keep(p)}
    folders = [f"{rows}/{f}/{column}={p}" for p, f in sorted((chosen or current).items())]
    found = spark.read.option("basePath", rows).parquet(*folders).drop(WRITE_COLUMN)
    return found if chosen else found.where(F.lit(False))
