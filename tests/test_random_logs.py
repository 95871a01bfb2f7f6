"""The fused plan against the window-by-window SQL on generated logs.

Logs are made up for the tests: a few users and items, events at or near every
window edge, repeated rows, NULL items and other categories.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartcast.plans import datasets as ds
from cartcast.plans.oracle_sql import wide_model_table
from tests.compare import norm

T = datetime(2016, 4, 11)
# Offsets from the cutoff at and around the window edges, in seconds.
EDGES = sorted(
    {d * 86400 + e for d in (-31, -30, -21, -5, -2, -1, 0, 4, 5) for e in (-1, 0, 1)}
    | {-h * 3600 + e for h in (4, 8, 16, 24) for e in (-1, 0, 1)}
)
LOG_SCHEMA = "user_id bigint, sku_id bigint, time timestamp_ntz, type int, cate int"

event = st.tuples(
    st.integers(1, 4),
    st.sampled_from([None, 1, 2, 3]),
    st.one_of(st.sampled_from(EDGES), st.integers(-75 * 86400, 6 * 86400)),
    st.integers(1, 6),
    st.sampled_from([8, 8, 8, 5]),
)


def _rows(events, repeats):
    rows = [(u, s, T + timedelta(seconds=off), t, c) for u, s, off, t, c in events]
    return rows + [rows[i % len(rows)] for i in repeats] if rows else rows


def _duck(rows, profiles):
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=["user_id", "sku_id", "time", "type", "cate"]).astype(
        {"user_id": "int64", "sku_id": "Int64", "type": "int32", "cate": "int32"}
    )
    empty = frame.iloc[0:0]
    con.register("a03", frame)
    con.register("a_empty", empty)
    con.execute("CREATE VIEW actions_2016_03 AS SELECT * FROM a03")
    con.execute("CREATE VIEW actions_2016_02 AS SELECT * FROM a_empty")
    con.execute("CREATE VIEW actions_2016_04 AS SELECT * FROM a_empty")
    users = pd.DataFrame(profiles, columns=["user_id", "age", "sex", "user_lv_cd"]).astype(
        {"user_id": "int64", "sex": "Int32", "user_lv_cd": "int32"}
    )
    con.register("u", users)
    con.execute("CREATE VIEW users AS SELECT * FROM u")
    return con


PROFILES = [(1, "26-35岁", 0, 5), (2, None, None, 1), (3, "36-45", 1, 2)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=40), repeats=st.lists(st.integers(0, 39), max_size=5))
def test_fused_plan_matches_sql(spark, events, repeats):
    rows = _rows(events, repeats)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    profiles = spark.createDataFrame(PROFILES, "user_id bigint, age string, sex int, user_lv_cd int")
    got = ds.model_table(log, profiles, T)
    con = _duck(rows, PROFILES)
    rel = con.sql(wide_model_table("2016-04-11", True))
    assert got.columns == rel.columns
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    have = sorted((tuple(norm(x) for x in r) for r in got.collect()), key=repr)
    assert have == want
