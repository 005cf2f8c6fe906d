"""Writing raw trips and marts, and reading them back.

Writes go through Spark's file committers, so a failed task or a lost executor
never leaves partial output visible: a table is either the previous version or
the new one. Paths are always passed in by the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from . import trips


def append_raw(df: DataFrame, path: str) -> None:
    """Append rows to the raw table at ``path``, creating it on first use.

    Nothing is deduplicated: loading the same rows twice stores them twice.
    """
    df.write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with at least one file exists at ``path``."""
    return trips.parquet_exists(spark, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Rebuild the table at ``path`` in full from ``df`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Make ``df`` the content of the catalogue table ``name``, which keeps its name from run to run.

    The rows go to a new folder below ``path``, and only then does the table
    point there: readers find the earlier version or this one, whole. Earlier
    folders stay until the owner of the store removes them.
    """
    spark, path = df.sparkSession, f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


CURVE_BITS = 5  # each clustering column is cut into 2 ** CURVE_BITS ranges


def place_on_curve(df: DataFrame, columns: Sequence[str]) -> Column:
    """The place of a row on a curve through the ranges of all ``columns``: their range numbers with interleaved bits.

    Ranges hold about equally many rows each. NULL lies in the first range.
    """
    cuts = [i / 2**CURVE_BITS for i in range(1, 2**CURVE_BITS)]
    bounds = df.agg(*[F.percentile_approx(c, cuts).alias(c) for c in columns])
    bounds = bounds.select(*[F.transform(c, lambda b: b.cast("string")).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        kind = df.schema[c].dataType
        below = F.array(*[F.lit(b).cast(kind) for b in bounds[c] or []]).cast(f"array<{kind.simpleString()}>")
        value = F.col(c)
        number = F.size(F.filter(below, lambda b: b < value)).cast("long")
        for bit in range(CURVE_BITS):
            place += F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + i)
    return place


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], partitions: int | None = None) -> None:
    """Store ``df`` so that a lookup on any of ``columns``, alone or together, reads few files.

    Files follow a space-filling curve, so each covers a narrow range of every
    column, not only of the first. Parquet min/max statistics then let a lookup
    skip most of them: the file-based counterpart of an index per column.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    df = df.checkpoint()
    placed = df.withColumn("_place", place_on_curve(df, columns))
    placed.repartitionByRange(int(n), "_place").sortWithinPartitions(*columns).drop("_place").write.mode("overwrite").parquet(path)


def add_pickup_month(staged: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    return staged.withColumn("pickup_year", F.year(ts)).withColumn("pickup_month", F.month(ts))


def write_by_month(staged: DataFrame, path: str, ts: str = "pickup_datetime") -> None:
    """Store rows in one folder per pickup year and month (``pickup_year=/pickup_month=``).

    The ``rebalance`` hint groups rows by month so each task writes few
    folders, while adaptive execution splits a large month over several
    tasks and files.
    """
    add_pickup_month(staged, ts).hint("rebalance", "pickup_year", "pickup_month").write.mode("overwrite").partitionBy(
        "pickup_year", "pickup_month"
    ).parquet(path)


def read_month(spark: SparkSession, path: str, year: int, month: int, schema: StructType | None = None) -> DataFrame:
    """Rows of one pickup month; partition pruning lists only that month's folder.

    ``schema`` is that of the stored rows; a table that may be empty needs it.
    """
    periods = [StructField(name, IntegerType()) for name in ("pickup_year", "pickup_month")]
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, *periods]))
    return reader.parquet(path).where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append rows to a database table in batches, creating the table when absent."""
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    df.write.mode("append").jdbc(url, table, properties=opts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given.

    Zone-less timestamps are read back as ``timestamp_ntz``.
    """
    opts = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=partitions,
            properties=opts,
        )
    return spark.read.jdbc(url, table, properties=opts)
