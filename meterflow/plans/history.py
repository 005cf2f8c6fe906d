"""The history of staged trips: every version of a trip with the files between which it held.

Each arriving file is compared only with the stored trips of the pickup days it
touches. A version that a better copy displaces is closed, not overwritten, so
the staged trips as of any earlier file can be read at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators import staging
from ..schema import RAW_COLUMNS, RAW_SCHEMA, STAGED_COLUMNS, TRIP_KEY
from ..sources import trips, versions
from .incremental import DAY_COLUMN, LOAD_COLUMN, PLACE, SURVIVOR_EXTRAS, deduplicate_by_day, delivered_files, load_key

FILE_NUMBERS = ["first_file", "replaced_by_file"]
STORED = StructType([*RAW_SCHEMA.fields, *[StructField(c, IntegerType()) for c in FILE_NUMBERS]])


def add_file(spark: SparkSession, path: str, arriving: DataFrame, number: int) -> None:
    """Extend the history at ``path`` by the raw rows of the file that arrived as ``number``.

    A copy of a trip displaces the current one if staging would prefer it. It
    is a new version only if a staged column differs. Adding a file again
    changes nothing, so a stopped run can repeat it.
    """
    valid = staging.filter_valid(trips.conform(arriving))
    days = [str(r[0]) for r in valid.select(F.to_date("tpep_pickup_datetime")).distinct().collect()]
    if not days:
        return
    stored = versions.read_parts(spark, path, DAY_COLUMN, set(days).__contains__, STORED).select(*STORED.names)
    new = valid.withColumns({"first_file": F.lit(number), "replaced_by_file": F.lit(None).cast("int")})
    # Of each version and of the new copies one row remains; versions replaced earlier stay as they are.
    versions_and_best = deduplicate_by_day(stored.unionByName(new), [*TRIP_KEY, *FILE_NUMBERS])
    versions_and_best = versions_and_best.withColumn("closed", F.col("replaced_by_file").isNotNull())
    trip = Window.partitionBy(*PLACE, *TRIP_KEY, "closed")
    staged_values = F.struct(*[c for c in RAW_COLUMNS if c not in SURVIVOR_EXTRAS])
    current = versions_and_best.withColumns({
        "wins": F.row_number().over(trip.orderBy(*staging.survivor_order(), "first_file")) == 1,
        "since": F.min("first_file").over(trip),
        "same": F.min(staged_values).over(trip).eqNullSafe(F.max(staged_values).over(trip)),
    })
    kept = current.where(F.col("closed") | F.col("wins") | (~F.col("same") & (F.col("first_file") < number))).withColumns({
        "first_file": F.when(~F.col("closed") & F.col("same"), F.col("since")).otherwise(F.col("first_file")),
        "replaced_by_file": F.when(F.col("closed"), F.col("replaced_by_file")).when(~F.col("wins"), number),
    })
    versions.replace_parts(kept.select(*STORED.names, DAY_COLUMN), path, DAY_COLUMN, gathered=True)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The staged columns of every version but ``loaded_at``, with the numbers of its first file and of the one that replaced it."""
    stored = versions.read_parts(spark, path, DAY_COLUMN, empty=STORED)
    return staging.standardize(stored, None, FILE_NUMBERS).select(*[c for c in STAGED_COLUMNS if c != "loaded_at"], *FILE_NUMBERS)


def as_of(history: DataFrame, number: int) -> DataFrame:
    """The trips that were staged once the file ``number`` had arrived."""
    replaced = F.col("replaced_by_file")
    return history.where((F.col("first_file") <= number) & (replaced.isNull() | (replaced > number))).drop(*FILE_NUMBERS)


def extend_history(spark: SparkSession, data_dir: str, tables: Sequence[str], root: str) -> DataFrame:
    """Add the files of ``tables`` that the history at ``root`` doesn't have yet, one by one, and return it.

    A file's number is recorded after its rows, so a run that stopped carries on with that file.
    """
    received = set(versions.parts(spark, f"{root}/files"))
    for table, name in delivered_files(spark, data_dir, tables):
        key = load_key(table, name)
        if key in received:
            continue
        number = len(received) + 1
        add_file(spark, f"{root}/trips", trips.read_table(spark, data_dir, table).where(F.col("source_file") == name), number)
        file = spark.createDataFrame([(number, key)], f"number int, {LOAD_COLUMN} string")
        versions.replace_parts(file, f"{root}/files", LOAD_COLUMN)
        received.add(key)
    return read_history(spark, f"{root}/trips")
