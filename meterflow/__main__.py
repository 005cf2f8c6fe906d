"""Run one job from the command line.

    python -m meterflow daily_trip_summary /data/trips
    python -m meterflow refresh_all_marts /data/trips --output /shared/reports/checks

The session comes from ``SparkSession.builder.getOrCreate()``, so the master
and settings are those of the environment (``spark-defaults.conf``, or a
script run by ``spark-submit`` that calls :func:`main`). Without ``--output``
the first rows are shown; with it the result is written as Parquet to a new
folder (an existing folder is left alone and the run fails). ``--list`` names
every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs
from .sources import sinks


def available_jobs() -> dict:
    """Public functions of :mod:`meterflow.plans.jobs` that take (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="meterflow", description="Run one taxi trip job over a data folder.")
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result to this new folder as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = SparkSession.builder.appName(f"meterflow {args.job}").getOrCreate()
    if args.output and sinks.exists(spark, args.output):
        parser.error(f"{args.output} already holds a table; choose a new folder")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
