"""Lasting changes in the level of daily series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import cents, trip_date

SHIFTS = "pickup_location_id int, shift_date date, avg_before double, avg_after double"


def level_shifts(values: Sequence[int], shortest: int = 28) -> Iterator[tuple[int, Fraction, Fraction]]:
    """Where a series moves to a new level: the later part's first position, and the means before and after.

    The best cut leaves the least squared error around the means of its two
    parts, each of at least ``shortest`` values; of equally good ones the
    earliest. It is a shift if that is less than half the error without a cut.
    Both parts are then searched alike. Running sums of whole numbers make
    every comparison exact, so a steady series has no shift.
    """
    sums = [0, *accumulate(values)]
    squares = [0, *accumulate(v * v for v in values)]
    parts = [(0, len(values))]
    while parts:
        a, b = parts.pop()
        # The error of a run is its sum of squares less this.
        explained = lambda i, j: Fraction((sums[j] - sums[i]) ** 2, j - i)
        cuts = range(a + shortest, b - shortest + 1)
        if not cuts:
            continue
        cut = max(cuts, key=lambda i: explained(a, i) + explained(i, b))
        total = squares[b] - squares[a]
        if 2 * (total - explained(a, cut) - explained(cut, b)) < total - explained(a, b):
            yield cut, Fraction(sums[cut] - sums[a], cut - a), Fraction(sums[b] - sums[cut], b - cut)
            parts += [(a, cut), (cut, b)]


def revenue_level_shifts(staged: DataFrame) -> DataFrame:
    """Dates at which a pickup zone's daily revenue moved to a lasting new level, and the means on both sides.

    Trips are added up per zone and date first; one task then needs one zone's
    dates. Dates without trips are skipped, and a missing zone has its own series.
    """

    def run(key: tuple[int | None], series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        days: list[dt.date] = series["day"].tolist()
        zone = None if pd.isna(key[0]) else int(key[0])
        rows = [(zone, days[i], float(x / 100), float(y / 100)) for i, x, y in level_shifts(series["revenue"].tolist())]
        found = pd.DataFrame(rows, columns=["pickup_location_id", "shift_date", "avg_before", "avg_after"])
        return found.astype({"pickup_location_id": "Int32"})

    daily = staged.groupBy("pickup_location_id", trip_date("pickup_datetime").alias("day")).agg(F.sum(cents("total_amount")).alias("revenue"))
    return daily.groupBy("pickup_location_id").applyInPandas(run, SHIFTS)
