"""Plan shape: everything stays in the JVM, and nothing gathers a station or the input in one task."""

from __future__ import annotations

import re

import pytest

from stationclimate import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "current_monthly_records", "decade_trends", "classify_sunshine", "network_sunny_vs_cloudy",
    "hottest_months", "network_hottest_months", "month_revisions", "station_freshness",
    "rejected_lines", "check_constraints", "station_climate_summary",
])
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_current_records_has_no_window_and_hash_aggregates_raw_lines(spark, sf001):
    plan = _plan(reports.current_monthly_records(spark, sf001))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = reports.observations_wide(spark, sf001).where("year = 1990").select("observation_id", "tmax_c")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,1990)" in plan
    assert "ReadSchema: struct<metric_id:bigint,tmax_c:double>" in plan


def test_revisions_shuffle_each_record_once(spark, sf001):
    plan = _plan(reports.month_revisions(spark, sf001))
    assert plan.count("Exchange hashpartitioning(station") == plan.count("Exchange") == 1


def test_history_keeps_the_records_of_a_file_together(spark, sf001):
    plan = _plan(reports.record_history(spark, sf001))
    dealt = re.findall(r"Exchange hashpartitioning\((station#\d+, \w+)", plan)
    assert [keys.split(", ")[1] for keys in dealt] == ["decade"]
