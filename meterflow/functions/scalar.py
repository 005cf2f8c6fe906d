"""Column expressions used by staging, marts and reports.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none of it calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL key value inside the trip id, kept identical to the
# established trip ids so ids stay stable across systems.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Payment codes and their labels; any other code, or NULL, is "Unknown".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"

# Weekday names indexed by day_of_week, 0 = Sunday.
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round to two decimals, halves away from zero, as a double.

    The value passes through ``decimal(28,8)`` first, so a mean such as 1.005,
    which a double stores as 1.00499999..., rounds to 1.01 as its exact value
    does, and the result does not depend on floating-point summation order.
    """
    return F.round(_col(c).cast("decimal(28,8)"), 2).cast("double")


def cents(c: Column | str) -> Column:
    """A dollar amount as whole cents (bigint), for exact money sums."""
    return F.round(_col(c) * 100).cast("long")


def exact_money_sum(c: Column | str) -> Column:
    """Sum of dollar amounts computed in whole cents, returned as a double.

    Summing integers makes the total independent of row order, which matters
    where the sum decides a rank or the sign of a change.
    """
    return (F.sum(cents(c)) / F.lit(100.0)).cast("double")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Wall-clock minutes between two zone-less timestamps, with fractions."""
    passed = _col(end) - _col(start)
    part = lambda unit: F.extract(F.lit(unit), passed)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return (minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")) / F.lit(60_000_000.0)


def tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare; 0 when the fare is not positive.

    A NULL tip gives NULL.
    """
    tip, fare = _col(tip), _col(fare)
    return F.when(fare > 0, (tip / fare) * 100).otherwise(F.lit(0.0))


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, still without time zone."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday with 0 = Sunday through 6 = Saturday."""
    return F.dayofweek(_col(ts)) - 1


def payment_label(code: Column | str) -> Column:
    code = _col(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(code == k, label) if expr is None else expr.when(code == k, label)
    return expr.otherwise(UNKNOWN_PAYMENT)


def trend_label(change: Column | str) -> Column:
    """'Growth' for a positive change, 'Decline' for a negative one, else 'Stable'."""
    change = _col(change)
    return F.when(change > 0, "Growth").when(change < 0, "Decline").otherwise("Stable")


def route_label(pickup: Column | str, dropoff: Column | str) -> Column:
    """Readable route name such as ``Zone 237 → Zone 186``."""
    return F.concat(
        F.lit("Zone "), _col(pickup).cast("string"), F.lit(" → Zone "), _col(dropoff).cast("string")
    )


def day_name(dow: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(dow) + 1)


def key_text_of_double(c: Column | str) -> Column:
    """A double as text with at most six decimals and no trailing zeros or point."""
    return F.regexp_replace(_col(c).cast("decimal(28,6)").cast("string"), r"\.?0+$", "")


def key_text_of_timestamp(c: Column | str) -> Column:
    """A zone-less timestamp as ``2024-03-10 02:30:00``, whatever the session's time zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL written as a sentinel."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_KEY_TEXT)) for p in parts]))


def trip_id(
    pickup: Column | str = "pickup_datetime",
    dropoff: Column | str = "dropoff_datetime",
    pickup_zone: Column | str = "pickup_location_id",
    dropoff_zone: Column | str = "dropoff_location_id",
    passengers: Column | str = "passenger_count",
    fare: Column | str = "fare_amount",
    distance: Column | str = "trip_distance",
) -> Column:
    """Stable trip id: digest of the seven key values and the copy number 1.

    Times are written ``YYYY-MM-DD HH:MM:SS``, integers in decimal and doubles
    with at most six decimals, so equal keys always give the same id.
    """
    return surrogate_key(
        key_text_of_timestamp(pickup),
        key_text_of_timestamp(dropoff),
        _col(pickup_zone).cast("string"),
        _col(dropoff_zone).cast("string"),
        key_text_of_double(passengers),
        key_text_of_double(fare),
        key_text_of_double(distance),
        F.lit("1"),
    )


def file_year_month(name: Column | str) -> tuple[Column, Column]:
    """Year and month in a monthly file name such as ``..._2024-02.parquet``.

    ``YYYY_MM`` spellings count the same. Names without a month give NULLs.
    """
    name = _col(name)
    pattern = r"(\d{4})[-_](\d{2})"
    year = F.regexp_extract(name, pattern, 1)
    month = F.regexp_extract(name, pattern, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )


def file_month_start(name: Column | str) -> Column:
    """First day of the month a monthly file name carries, as a date."""
    year, month = file_year_month(name)
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
