"""Reading, validating and writing: exports, profiles, snapshots and submissions."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartcast.sources.actions import (
    SchemaMismatchError,
    export_paths,
    ingest_action_log,
    read_action_export,
    read_action_exports,
)
from cartcast.sources.profiles import ProfileKeyError, ingest_user_profiles
from cartcast.sources.snapshots import read_snapshot, replace_window, write_snapshot


def test_ingest_accounts_for_every_row(spark, sf_small, scratch_dir):
    paths = export_paths(sf_small)
    log = ingest_action_log(spark, paths, os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "q"))
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "q"))
    total = sum(spark.read.parquet(p).count() for p in paths.values())
    assert log.count() + quarantine.count() == total
    assert quarantine.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()).count() == 0
    assert set(r[0] for r in quarantine.select("source").distinct().collect()) <= set(paths)
    assert log.where(F.to_date("time") != F.col("event_date")).count() == 0
    assert dict(log.dtypes)["user_id"] == "bigint"


def test_float_ids_map_to_the_same_integer(spark, scratch_dir):
    # Made-up export rows in the February layout (float ids).
    path = os.path.join(scratch_dir, "feb.parquet")
    spark.createDataFrame(
        [(200123.0, 5, datetime(2016, 2, 1, 8), 1, 8), (200124.5, 5, datetime(2016, 2, 1, 9), 1, 8),
         (None, 6, datetime(2016, 2, 1, 9), 1, 8)],
        "user_id double, sku_id bigint, time timestamp_ntz, type int, cate int",
    ).write.parquet(path)
    rows = read_action_export(spark, path, "feb").orderBy("time", "sku_id").collect()
    assert [(r["user_id"], r["invalid_user_id"]) for r in rows] == [(200123, False), (None, True), (None, False)]


def test_columns_bind_by_name_and_bad_schemas_fail(spark, scratch_dir):
    reordered = os.path.join(scratch_dir, "apr.parquet")
    spark.createDataFrame(
        [(7, datetime(2016, 4, 1), 9, 8, 2)], "user_id bigint, time timestamp_ntz, sku_id bigint, cate int, type int"
    ).write.parquet(reordered)
    r = read_action_exports(spark, {"apr": reordered}).first()
    assert (r["user_id"], r["sku_id"], r["cate"], r["type"]) == (7, 9, 8, 2)
    missing = os.path.join(scratch_dir, "missing.parquet")
    spark.createDataFrame([(7, datetime(2016, 4, 1), 9)], "user_id bigint, time timestamp_ntz, sku_id bigint").write.parquet(missing)
    with pytest.raises(SchemaMismatchError):
        read_action_export(spark, missing, "missing")
    wrong = os.path.join(scratch_dir, "wrong.parquet")
    spark.createDataFrame(
        [(7, "x", datetime(2016, 4, 1), 1, 8)], "user_id bigint, sku_id string, time timestamp_ntz, type int, cate int"
    ).write.parquet(wrong)
    with pytest.raises(SchemaMismatchError):
        read_action_export(spark, wrong, "wrong")


def test_csv_export_reads_by_header(spark, scratch_dir):
    # A made-up CSV export whose header order differs from the schema, with a float id.
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write("time,user_id,sku_id,type,cate\n2016-03-01 10:00:00,200001.0,17,4,8\n")
    r = read_action_export(spark, path, "csv", fmt="csv").first()
    assert (r["user_id"], r["sku_id"], r["type"], r["cate"]) == (200001, 17, 4, 8)


def test_profile_key_is_checked_before_writing(spark, scratch_dir):
    # Made-up profiles with a repeated key.
    src = os.path.join(scratch_dir, "users.parquet")
    spark.createDataFrame([(1, "-1", 0, 1), (1, "-1", 0, 1)], "user_id bigint, age string, sex int, user_lv_cd int").write.parquet(src)
    out = os.path.join(scratch_dir, "profiles")
    with pytest.raises(ProfileKeyError):
        ingest_user_profiles(spark, src, out)
    assert not os.path.exists(out)


def test_snapshot_rewrite_replaces_only_its_window(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    a = spark.createDataFrame([(1, "2016-04-04"), (2, "2016-04-04")], "user_id bigint, w string")
    b = spark.createDataFrame([(3, "2016-04-09")], "user_id bigint, w string")
    write_snapshot(a, path, "w")
    write_snapshot(b, path, "w")
    write_snapshot(b, path, "w")
    rows = sorted((r["user_id"], str(r["w"])) for r in read_snapshot(spark, path).collect())
    assert rows == [(1, "2016-04-04"), (2, "2016-04-04"), (3, "2016-04-09")]
    assert [r["user_id"] for r in read_snapshot(spark, path, w="2016-04-09").collect()] == [3]


def test_a_window_can_be_replaced_by_an_empty_one(spark, scratch_dir):
    path, windows = os.path.join(scratch_dir, "snap"), ("2016-04-04 00:00:00", "2016-04-09 00:00:00")
    rows = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    for window in windows:
        replace_window(rows, path, "w", window)
    replace_window(rows.where("user_id > 2"), path, "w", windows[0])
    left = read_snapshot(spark, path, "user_id bigint, w timestamp_ntz").collect()
    assert sorted((r["user_id"], str(r["w"])) for r in left) == [(1, windows[1]), (2, windows[1])]


def test_gbk_profile_csv(spark, scratch_dir):
    # Made-up GBK-encoded profile export, as the original CSV export is encoded.
    path = os.path.join(scratch_dir, "users.csv")
    with open(path, "wb") as fh:
        fh.write("user_id,age,sex,user_lv_cd\n200001,26-35岁,0,5\n200002,-1,,1\n".encode("gbk"))
    from cartcast.sources.profiles import read_profiles

    before = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        rows = sorted(tuple(r) for r in read_profiles(spark, path, fmt="csv").collect())
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", before)
    assert rows == [(200001, "26-35岁", 0, 5), (200002, "-1", None, 1)]


def test_scoped_log_round_trip(spark, sf_small, scratch_dir):
    from cartcast.sources.actions import load_action_log, materialize_scope

    log = load_action_log(spark, sf_small)
    stored = materialize_scope(log, os.path.join(scratch_dir, "scope"))
    assert stored.columns == ["user_id", "sku_id", "time", "type", "event_date"]
    assert stored.count() == log.where("cate = 8").count()
    pruned = stored.where("event_date >= DATE'2016-04-10'")
    assert "PartitionFilters: [isnotnull(event_date" in pruned._jdf.queryExecution().executedPlan().toString()
