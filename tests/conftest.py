"""Shared fixtures: a local Spark session, the test-data folders and golden inputs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cartcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# A small action log with one case per edge: window starts and ends, NULL versus
# zero, ratios, repeats, out-of-scope purchases and buyers outside the
# population (columns user_id, sku_id, time, type, cate).  Made up for the tests.
GOLDEN_ROWS = """\
1,10,2016-01-31 23:59:59,1,8
1,10,2016-02-01 00:00:00,1,8
1,10,2016-04-06 00:00:00,2,8
1,10,2016-04-08 12:00:00,4,8
1,11,2016-04-10 08:00:00,1,8
1,11,2016-04-10 20:00:00,6,8
1,11,2016-04-10 20:00:00,6,8
1,90,2016-04-10 23:30:00,4,5
1,10,2016-04-11 00:00:00,4,8
2,10,2016-04-09 10:15:00,3,8
2,10,2016-04-10 23:59:59,5,8
2,10,2016-04-16 00:00:00,4,8
3,12,2016-03-12 00:00:00,4,8
3,90,2016-04-12 09:00:00,4,5
4,12,2016-03-11 23:59:59,1,8
4,12,2016-04-13 10:00:00,4,8
4,12,2016-04-14 10:00:00,4,8
5,90,2016-04-10 12:00:00,1,5"""

GOLDEN_CUTOFF = datetime(2016, 4, 11)

LOG_SCHEMA = "user_id bigint, sku_id bigint, time timestamp_ntz, type int, cate int"


def parse_rows(text: str) -> list[tuple]:
    out = []
    for line in text.strip().splitlines():
        u, s, t, ty, c = line.split(",")
        out.append((int(u), int(s) if s else None, datetime.fromisoformat(t), int(ty), int(c)))
    return out


@pytest.fixture(scope="session")
def golden_log(spark):
    return spark.createDataFrame(parse_rows(GOLDEN_ROWS), LOG_SCHEMA)


@pytest.fixture(scope="session")
def golden_profiles(spark):
    # Profiles of the golden users; user 3 has none.  Made up for the tests.
    rows = [(1, "26-35岁", 0, 5), (2, None, None, 1), (4, "-1", 2, 3), (5, "56岁以上", 1, 2)]
    return spark.createDataFrame(rows, "user_id bigint, age string, sex int, user_lv_cd int")
