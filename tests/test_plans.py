"""Shape of the physical plans: one scan per export, no Python, filters at the scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from cartcast.plans import features
from cartcast.plans.features import user_features, user_features_at
from cartcast.sources.actions import load_action_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fused_features_scan_each_export_once(spark, sf_small):
    log = load_action_log(spark, sf_small)
    plan = _plan(user_features(log, datetime(2016, 4, 11)))
    assert plan.count("FileScan parquet") == 3
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Expand" not in plan


def test_time_window_reaches_the_scan(spark, sf_small):
    log = load_action_log(spark, sf_small)
    plan = _plan(user_features(log, datetime(2016, 4, 11)))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<user_id:" in plan


def test_aggregations_of_many_cutoffs_are_compiled(spark, golden_log):
    cutoffs = [datetime(2016, 4, 11) - timedelta(days=5 * i) for i in range(4)]
    feats = user_features_at(golden_log, cutoffs)
    feats.collect()
    final = _plan(feats).split("== Initial Plan ==")[0]
    aggregates = [line for line in final.splitlines() if " HashAggregate(" in line]
    assert aggregates and all("*(" in line for line in aggregates)


def test_tasks_follow_the_size_of_the_log(spark, golden_log, monkeypatch):
    monkeypatch.setattr(features, "EVENTS_PER_TASK", 2)
    plan = _plan(user_features(golden_log, datetime(2016, 4, 11)))
    assert ", 6), REPARTITION_BY_NUM" in plan  # for the 12 events before the cutoff


def test_events_are_dealt_before_they_are_counted(spark, golden_log, monkeypatch):
    """Counts made while reading, or in the session's own partitions, would take memory that grows with the log."""
    monkeypatch.setattr(features, "EVENTS_PER_TASK", 4)
    cutoffs = [datetime(2016, 4, 11), datetime(2016, 4, 6)]
    plan = _plan(user_features_at(golden_log, cutoffs)).split("== Initial Plan ==")[0]
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(exchanges) == 2 and all("REPARTITION_BY_NUM" in line for line in exchanges)
    assert ", 3), REPARTITION_BY_NUM" in exchanges[1]  # for 12 events; the last line is the first step
    assert "HashAggregate" not in plan[plan.index(exchanges[1]):]
