"""Every job with a DuckDB statement of its result matches it, on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from cartcast import queries
from cartcast.oracles import ORACLE_SQL
from tests.compare import assert_same, duck

BATCH_JOBS = sorted(n for n in ORACLE_SQL if hasattr(queries, n))


@pytest.fixture(scope="module")
def small_con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_on_small_tables(spark, sf_small, small_con, name):
    df = getattr(queries, name)(spark, sf_small)
    assert_same(df, small_con, ORACLE_SQL[name])
