"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from meterflow.plans import jobs, refresh


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def marts(spark, sf0001):
    """The marts as they are computed, before they are stored."""
    return refresh.build_marts(jobs._staged(spark, sf0001))


def test_marts_need_no_python_evaluation(marts):
    for mart in marts.values():
        assert "Python" not in plan_of(mart) and "Pandas" not in plan_of(mart)


@pytest.mark.parametrize(
    "job",
    [
        jobs.duplicate_trip_report,
        jobs.key_metrics,
        jobs.demand_heatmap,
        jobs.surrogate_key,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for op in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert op not in plan


def test_deduplication_limits_copies_before_the_shuffle(spark, sf0001):
    plan = jobs.deduplicate_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan and "Final" in plan


def test_rankings_have_no_single_partition_exchange(marts):
    df = marts["location_rankings"]
    df.collect()
    assert "SinglePartition" not in plan_of(df)


def test_top_routes_use_take_ordered(marts):
    plan = marts["top_routes"]._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_marts_aggregate_partially_before_shuffle(marts):
    plan = marts["daily_trip_summary"]._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan and "partial_avg" in plan


def test_validity_rules_reach_the_scan(marts):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        marts["daily_trip_summary"].explain(mode="formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters:")]
    assert len(pushed) == 2
    for p in pushed:
        for f in ["IsNotNull(tpep_pickup_datetime)", "GreaterThan(fare_amount,0.0)", "LessThan(trip_distance,100.0)"]:
            assert f in p, p
