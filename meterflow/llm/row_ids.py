"""Telling rows apart whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a ``doc_id`` that names one row each, and the column that holds their own id.

    Ids that are missing or repeated give way to row numbers, which are stored, so that they stay the same.
    """
    own = unused(docs, "given_id")
    named = docs.withColumn(own, F.col("doc_id"))
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return named, own
    return stored(named.withColumn("doc_id", F.monotonically_increasing_id())), own
