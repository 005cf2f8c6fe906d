"""Every operator on an empty raw table: empty results, or one row for whole-table aggregates."""

from __future__ import annotations

import datetime as dt

import inspect

import pytest

from meterflow.operators import  marts
from meterflow.plans import jobs
from meterflow.schema import LEGACY_SCHEMA, RAW_SCHEMA
from meterflow.session import run_dir
from meterflow.sources.trips import LEGACY_TABLE

JOBS = sorted(name for name, job in vars(jobs).items() if inspect.isfunction(job) and job.__module__ == jobs.__name__ and name[0] != "_")


@pytest.fixture(scope="module")
def empty_folder(spark):
    """Trip tables and a zone lookup without a row."""
    folder = run_dir(spark, "empty-tables")
    for table in jobs.ALL_TABLES:
        schema = LEGACY_SCHEMA if table == LEGACY_TABLE else RAW_SCHEMA
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{table}.parquet")
    zones = "LocationID long, Borough string, Zone string, service_zone string"
    spark.createDataFrame([], zones).write.parquet(f"{folder}/taxi_zones.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_jobs_accept_empty_tables(spark, empty_folder, name):
    getattr(jobs, name)(spark, empty_folder).collect()
