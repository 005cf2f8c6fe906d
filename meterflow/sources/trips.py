"""Reading trip files and conforming them to one raw schema.

Monthly trip files drift over the years: ids and codes switch between int and
bigint, passenger counts and rate codes between bigint and double, and one
column changes the case of its name. Parquet readers cannot merge such schemas,
so each file group is read with its own schema and cast by name to
:data:`meterflow.schema.RAW_SCHEMA`; the groups are then appended with
``unionByName``. This is a map-only step: no shuffle, nothing on the driver.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import file_year_month
from ..schema import RAW_FIELDS, RAW_SCHEMA

# The names of the trip tables a data folder holds, in delivery order.
CURRENT_TABLE = "trip_records"
LEGACY_TABLE = "trip_records_legacy"
DELIVERY_TABLE = "trip_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, source_file: str | None = None) -> DataFrame:
    """Cast a trip DataFrame to the raw schema, matching names without case.

    Values are not otherwise changed: text keeps its case and white space and
    NULL stays NULL. A NaN in a double column becomes NULL, as a database load
    would store it. Columns the input lacks are NULL. When the input has no
    ``source_file`` column, the file each row was read from is used, or the
    given ``source_file`` name.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in RAW_FIELDS:
        src = by_lower.get(name.lower())
        if src is None:
            if name == "source_file":
                value = F.lit(source_file) if source_file is not None else F.col("_metadata.file_name")
                cols.append(value.cast("string").alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(dtype, T.DoubleType):
            c = c.cast("double")
            c = F.nanvl(c, F.lit(None).cast("double"))
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def raw_trips(*frames: DataFrame) -> DataFrame:
    """Append several trip DataFrames into one raw table of the raw schema."""
    conformed = [conform(f) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out


def read_raw_trips(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (LEGACY_TABLE, CURRENT_TABLE),
    where: Column | None = None,
) -> DataFrame:
    """All rows of the named trip tables, conformed and appended in order.

    ``where`` is applied to each table as stored, before conforming, so its
    plain column comparisons reach the Parquet scans as pushed filters. It
    must only name columns every table has under the same name.
    """
    frames = [read_table(spark, data_dir, t) for t in tables]
    if where is not None:
        frames = [f.where(where) for f in frames]
    return raw_trips(*frames)


def with_source_table(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """Raw rows of several tables with a ``source_table`` column naming each row's table."""
    frames = [conform(read_table(spark, data_dir, t)).withColumn("source_table", F.lit(t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stored_columns(path: str) -> str | None:
    """Names and types of a Parquet file's columns, or None where its file system is unknown to Arrow."""
    uri = quote(re.sub(r"^file:/+", "file:///", path), safe=":/")
    try:
        filesystem, name = FileSystem.from_uri(uri)
    except pa.ArrowInvalid:
        return None
    return ", ".join(f"{field.name} {field.type}" for field in pq.read_schema(name, filesystem=filesystem))


def read_files(files: DataFrame) -> DataFrame:
    """Raw trips of the Parquet files that ``files`` (path) lists, whatever schema each has.

    Tasks read the files' footers, so many files cost the driver no more than
    their names. Files with one schema are read together and conformed. Rows
    keep the name of their file when the files carry no ``source_file`` column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_stored_columns(path) for path in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], ["path", "columns"])

    spark = files.sparkSession
    groups = files.mapInArrow(run, "path string, columns string").groupBy("columns").agg(F.sort_array(F.collect_set("path")))
    frames = []
    for columns, paths in sorted(groups.collect(), key=lambda group: group[1]):
        # Footers that tasks can't reach are read here, one by one.
        frames += [conform(spark.read.parquet(*some)) for some in ([paths] if columns is not None else [[p] for p in paths])]
    return functools.reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], RAW_SCHEMA)


def _listed(spark: SparkSession, *paths: str) -> DataFrame:
    """``path`` of every Parquet file at or below ``paths``, which may have wildcards. Only the listing is read, not the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.load(list(paths)).select("path")


def scan_trip_files(spark: SparkSession, directory: str, pattern: str = "*.parquet") -> DataFrame:
    """Read every Parquet file of ``directory`` that matches ``pattern`` as raw trips; a folder counts as its files."""
    try:
        return read_files(_listed(spark, f"{directory.rstrip('/')}/{pattern}"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW_SCHEMA)


def select_months(raw: DataFrame, months: Iterable[tuple[int, int]], file_col: str = "source_file") -> DataFrame:
    """Keep the rows delivered in the files of the requested (year, month) pairs.

    The month is the one in the file's name, not the pickup time, so late rows
    stay with the file that delivered them. The names of the delivered files
    are listed first (one per file, from that column alone); the rows are then
    filtered by exact names, which the Parquet scan uses to skip other months.
    """
    wanted = {(int(y), int(m)) for y, m in months}
    year, month = file_year_month(file_col)
    files = raw.select(file_col).distinct().select(file_col, year.alias("year"), month.alias("month")).collect()
    return raw.where(F.col(file_col).isin([r[file_col] for r in files if (r.year, r.month) in wanted]))


def month_report(spark: SparkSession, raw: DataFrame, months: Iterable[tuple[int, int]], file_col: str = "source_file") -> DataFrame:
    """One row per requested month: its file, whether present, and its row count.

    A month with no file is reported with ``present = false`` and 0 rows
    instead of failing the run. Rows are counted as delivered.
    """
    wanted = sorted({(int(y), int(m)) for y, m in months})
    year, month = file_year_month(file_col)
    counts = (
        select_months(raw, wanted, file_col)
        .groupBy(year.alias("year"), month.alias("month"), F.col(file_col).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    requested = spark.createDataFrame(wanted, "year int, month int")
    return (
        requested.join(counts, ["year", "month"], "left")
        .select(
            "year",
            "month",
            "file_name",
            F.col("file_name").isNotNull().alias("present"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
        .orderBy("year", "month", "file_name")
    )


def scan_month_files(
    spark: SparkSession,
    directory: str,
    months: Iterable[tuple[int, int]],
    prefix: str = "yellow_tripdata_",
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Raw trips of the requested months from a folder of monthly files, and the months missing.

    A month's file is ``<prefix>YYYY-MM.parquet`` or ``<prefix>YYYY_MM.parquet``.
    Only the files of present months are listed to the reader, so the other
    months are never opened; a missing month is returned, not raised.
    """
    found: list[str] = []
    missing: list[tuple[int, int]] = []
    for y, m in sorted({(int(y), int(m)) for y, m in months}):
        names = [f"{prefix}{y:04d}{sep}{m:02d}.parquet" for sep in ("-", "_")]
        hits = [f"{directory.rstrip('/')}/{n}" for n in names if parquet_exists(spark, f"{directory.rstrip('/')}/{n}")]
        if hits:
            found.extend(hits)
        else:
            missing.append((y, m))
    return (read_files(_listed(spark, *found)) if found else spark.createDataFrame([], RAW_SCHEMA)), missing


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet file, or a folder with at least one, exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def month_range(start: tuple[int, int], end: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from start to end inclusive."""
    (y, m), out = start, []
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def describe_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name, Spark type and nullability of each column, in column order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "ordinal_position int, column_name string, data_type string, is_nullable boolean"
    )


def schema_drift(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """Compare column names and types of several schemas, names compared without case.

    ``schemas`` maps a label (used as ``<label>_type``) to a schema. Each row
    flags whether the tables spell the name differently and whether the types
    of the tables that have the column differ.
    """
    labels = list(schemas)
    names: dict[str, dict[str, tuple[str, str]]] = {}
    order: list[str] = []
    for label in labels:
        for f in schemas[label].fields:
            low = f.name.lower()
            if low not in names:
                names[low] = {}
                order.append(low)
            names[low][label] = (f.name, f.dataType.simpleString())
    rows = []
    for low in order:
        present = names[low]
        spellings = {v[0] for v in present.values()}
        types = {v[1] for v in present.values()}
        rows.append(
            (low, *[present.get(label, (None, None))[1] for label in labels], len(spellings) > 1, len(types) > 1)
        )
    cols = ", ".join(f"{label}_type string" for label in labels)
    return spark.createDataFrame(rows, f"column_name string, {cols}, names_differ boolean, types_differ boolean")


# ---- the same results as SQL ---------------------------------------------------
# Conforming written as SQL over the tables of a data folder, for checking the
# DataFrame code against another engine. Doubles pass through NaN-to-NULL.

def conformed_select(table: str) -> str:
    parts = []
    for name, dtype in RAW_FIELDS:
        sql_type = {
            "int": "INTEGER",
            "bigint": "BIGINT",
            "double": "DOUBLE",
            "string": "VARCHAR",
            "timestamp_ntz": "TIMESTAMP",
        }[dtype.simpleString()]
        expr = f'CAST("{name}" AS {sql_type})'
        if sql_type == "DOUBLE":
            expr = f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"
        parts.append(f'{expr} AS "{name}"')
    return f"SELECT {', '.join(parts)} FROM {table}"


# All raw rows of the legacy and current tables in the current schema.
RAW_TRIPS_SQL = f"{conformed_select('trip_records_legacy')} UNION ALL {conformed_select('trip_records')}"


# All raw rows of the three tables, including the later delivery.
ALL_RAW_TRIPS_SQL = f"{RAW_TRIPS_SQL} UNION ALL {conformed_select('trip_deliveries')}"

# All raw rows appended twice: the current table loaded two times.
APPENDED_TWICE_SQL = f"{conformed_select('trip_records')} UNION ALL {conformed_select('trip_records')}"

# Presence and rows of the files of October 2023 to April 2024.
MONTH_REPORT_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
files AS (
  SELECT CAST(regexp_extract(source_file, '(\\d{{4}})[-_](\\d{{2}})', 1) AS INTEGER) AS year,
         CAST(regexp_extract(source_file, '(\\d{{4}})[-_](\\d{{2}})', 2) AS INTEGER) AS month,
         source_file AS file_name, CAST(count(*) AS BIGINT) AS rows
  FROM raw WHERE regexp_matches(source_file, '\\d{{4}}[-_]\\d{{2}}') GROUP BY 1, 2, 3
),
wanted AS (
  SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM range(DATE '2023-10-01', DATE '2024-05-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT w.year, w.month, f.file_name, f.file_name IS NOT NULL AS present, coalesce(f.rows, 0) AS rows
FROM wanted w LEFT JOIN files f ON w.year = f.year AND w.month = f.month
ORDER BY 1, 2, 3
"""

# Spark's short type names for the SQL types the trip tables use.
_SPARK_TYPE_SQL = """CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  ELSE lower(data_type) END"""

# Columns of the current trip table with type and nullability, in file order.
TRIP_COLUMNS_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name,
  {_SPARK_TYPE_SQL} AS data_type, is_nullable = 'YES' AS is_nullable
FROM information_schema.columns WHERE table_name = 'trip_records'
ORDER BY ordinal_position
"""

# Column names (compared without case) and types across the three trip tables.
SCHEMA_DRIFT_SQL = f"""
WITH cols AS (
  SELECT table_name, column_name, {_SPARK_TYPE_SQL} AS t
  FROM information_schema.columns
  WHERE table_name IN ('trip_records', 'trip_records_legacy', 'trip_deliveries')
)
SELECT lower(column_name) AS column_name,
  max(t) FILTER (WHERE table_name = 'trip_records') AS records_type,
  max(t) FILTER (WHERE table_name = 'trip_records_legacy') AS legacy_type,
  max(t) FILTER (WHERE table_name = 'trip_deliveries') AS deliveries_type,
  count(DISTINCT column_name) > 1 AS names_differ,
  count(DISTINCT t) > 1 AS types_differ
FROM cols GROUP BY lower(column_name)
"""
