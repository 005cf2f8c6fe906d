"""Cutting lineage through the session's shared checkpoint folder, and clearing what is no longer read there."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import run_dir

P = ParamSpec("P")

# Folders that the running ``tidied`` function has made so far.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, **options: object) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared checkpoint folder, and read back.

    Later stages read the files, so neither a lost executor nor a second use
    of the result computes it again. ``options`` go to the Parquet writer.
    """
    path = run_dir(df.sparkSession, "llm")
    df.write.options(**options).parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tidied(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Store what ``function`` returns, then remove every other table that it stored on the way."""

    @wraps(function)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer, own = _made.get(), []
        token = _made.set(own)
        try:
            result = stored(function(*args, **kwargs))
        finally:
            _made.reset(token)
        *steps, kept = own
        for path in steps:
            _remove(result.sparkSession, path)
        if outer is not None:
            outer.append(kept)
        return result

    return run
