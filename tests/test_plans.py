"""Physical plans: filters reach the scan, columns are pruned, the interval join has two
equi-keys, and no operator runs Python per row."""

from __future__ import annotations

import inspect

import pytest

from pitchlens import jobs


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    """Plan strings shorten long scan metadata by default; show it whole here."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and "run_dir(" not in inspect.getsource(fn) and "tables_dir" in inspect.signature(fn).parameters
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_match_lookup_pushes_filters(spark, sf_dir):
    plan = _plan(jobs.match_slice(spark, sf_dir))
    assert "EqualTo(match_id,match-100000)" in plan
    assert "GreaterThanOrEqual(game_minute,44)" in plan and "LessThanOrEqual(game_minute,46)" in plan


def test_trailing_window_pushes_time_bounds(spark, sf_dir):
    plan = _plan(jobs.request_rate(spark, sf_dir))
    assert "GreaterThan(timestamp," in plan and "LessThanOrEqual(timestamp," in plan


def test_columns_are_pruned(spark, sf_dir):
    plan = _plan(jobs.match_totals(spark, sf_dir))
    assert "ReadSchema: struct<match_id:string,event_type:string,timestamp:timestamp>" in plan
    plan = _plan(jobs.peak_engagement(spark, sf_dir))
    assert "ReadSchema: struct<match_id:string,user_id:string,game_minute:int>" in plan


def test_interval_join_uses_match_and_time_keys(spark, sf_dir):
    df = jobs.game_event_impact(spark, sf_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.split("\n") if "BroadcastHashJoin" in line or "SortMergeJoin" in line
             or "ShuffledHashJoin" in line]
    inner = [j for j in joins if "Inner" in j]
    assert inner, plan
    keys = inner[0].split("[", 1)[1]
    assert "match_id" in keys and "_slot" in keys


@pytest.mark.parametrize("report", [jobs.engagement_metrics, jobs.match_report])
def test_nested_reports_scan_engagements_once(spark, sf_dir, report):
    plan = report(spark, sf_dir)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "engagement_events" in line]
    assert len(scans) == 1 and plan.count("Expand") == 1
