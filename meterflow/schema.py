"""Column layouts shared by every job.

Raw trips keep the names and types of the current monthly trip files. Older
files differ in integer widths and in the case of one name; the sources module
conforms them to :data:`RAW_SCHEMA` before anything else touches them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 raw columns in file order, with the type each is conformed to.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Files of 2023 store these columns as bigint.
LEGACY_LONGS = {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID"}
LEGACY_SCHEMA = T.StructType([T.StructField(n, T.LongType() if n in LEGACY_LONGS else t, True) for n, t in RAW_FIELDS])

# Seven raw columns that together identify one trip. No column is a key on its own.
TRIP_KEY = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "fare_amount",
    "trip_distance",
]

# The same seven columns after staging renames them.
STAGED_KEY = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "fare_amount",
    "trip_distance",
]

# Survivor order among copies of one trip: these columns ascending, NULLs last.
SURVIVOR_ORDER = [
    "total_amount",
    "tip_amount",
    "VendorID",
    "RatecodeID",
    "store_and_fwd_flag",
    "payment_type",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "source_file",
]

STAGED_COLUMNS = [
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "tip_percentage",
    "payment_type",
    "vendor_id",
    "rate_code_id",
    "loaded_at",
]

_STAGED_TYPES = {
    **dict.fromkeys(["pickup_datetime", "dropoff_datetime"], T.TimestampNTZType()),
    **dict.fromkeys(["pickup_location_id", "dropoff_location_id", "vendor_id"], T.IntegerType()),
    "trip_id": T.StringType(),
    "payment_type": T.LongType(),
    "loaded_at": T.TimestampType(),
}
STAGED_SCHEMA = T.StructType([T.StructField(c, _STAGED_TYPES.get(c, T.DoubleType()), True) for c in STAGED_COLUMNS])
