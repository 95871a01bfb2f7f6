"""Visits at the edges of the gap and of the slots that actions are summed by. Actions are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from cartcast.operators.journeys import user_sessions
from tests.conftest import LOG_SCHEMA

START = datetime(2016, 3, 31, 23, 10)


def test_only_a_gap_longer_than_half_an_hour_ends_a_visit(spark):
    minutes = [0, 19, 49, 79.5, 110, 139, 139]
    log = spark.createDataFrame([(1, i % 2 or None, START + timedelta(minutes=m), 2, 8) for i, m in enumerate(minutes)], LOG_SCHEMA)
    found = sorted((r.session_start, r.session_end, r.actions, r.items, r.carts) for r in user_sessions(log).collect())
    times = [START + timedelta(minutes=m) for m in minutes]
    assert found == [(times[0], times[2], 3, 1, 3), (times[3], times[3], 1, 1, 1), (times[4], times[6], 3, 1, 3)]


def test_single_actions_are_never_put_in_order(golden_log):
    plan = user_sessions(golden_log)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("slot#" in line for line in windows)
