"""The propensity model: weights, probabilities and lift on a planted signal."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartcast.config import Config, ModelParams, feature_type, model_feature_names
from cartcast.plans import datasets as ds
from cartcast.plans.jobs import backtest
from cartcast.plans.model import SingleClassError, class_weights, score_users, train_propensity_model

TRAIN_AT = datetime(2016, 4, 4)
SCORE_AT = datetime(2016, 4, 9)


def planted_log(spark, users: int = 2000):
    """Made-up log: every user browses; a hashed tenth per cutoff adds to cart in the
    two days before it and buys in the five days after it."""
    base = spark.range(1, users + 1).withColumnRenamed("id", "user_id")
    browse = base.select(
        "user_id",
        (F.col("user_id") % 50).alias("sku_id"),
        (F.lit("2016-03-20 00:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(hours=(F.abs(F.hash("user_id")) % 400).cast("int"))).alias("time"),
        F.lit(1).alias("type"),
        F.lit(8).alias("cate"),
    )
    parts = [browse]
    for salt, cutoff in ((1, "2016-04-04"), (2, "2016-04-09")):
        chosen = base.where(F.abs(F.hash("user_id", F.lit(salt))) % 10 == 0)
        for k, offset in enumerate((-40, -30, -20)):
            parts.append(chosen.select(
                "user_id", F.lit(k).cast("bigint").alias("sku_id"),
                (F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(offset))).alias("time"),
                F.lit(2).alias("type"), F.lit(8).alias("cate")))
        parts.append(chosen.select(
            "user_id", F.lit(0).cast("bigint").alias("sku_id"),
            (F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(30))).alias("time"),
            F.lit(4).alias("type"), F.lit(8).alias("cate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.fixture(scope="module")
def planted(spark):
    log = planted_log(spark).cache()
    profiles = spark.createDataFrame([(1, "-1", 0, 1)], "user_id bigint, age string, sex int, user_lv_cd int")
    cfg = Config(class_ratio=1.0)
    train = ds.model_table(log, profiles, TRAIN_AT, cfg).cache()
    score = ds.model_table(log, profiles, SCORE_AT, cfg, labelled=False).cache()
    yield log, train, score, cfg
    for df in (log, train, score):
        df.unpersist()


def test_probabilities_are_one_per_user_in_range(planted):
    _, train, score, cfg = planted
    model = train_propensity_model(train, ModelParams(max_depth=3, min_child_weight=1.0, max_iter=10), cfg)
    probs = score_users(model, score)
    assert probs.count() == score.count() == probs.select("user_id").distinct().count()
    assert probs.where((F.col("prob") < 0) | (F.col("prob") > 1) | F.col("prob").isNull()).count() == 0


def test_backtest_lifts_the_planted_buyers(planted):
    log, train, score, cfg = planted
    row = backtest(train, score, log, SCORE_AT, 200, ModelParams(max_depth=3, min_child_weight=1.0, max_iter=10), cfg).first()
    assert row["predicted"] == 200
    assert row["precision"] >= 0.8
    assert row["f11"] == pytest.approx(
        6 * row["precision"] * row["recall"] / (5 * row["recall"] + row["precision"])
    )


def test_single_class_is_rejected(spark):
    train = spark.createDataFrame([(1, 0), (2, 0)], "user_id bigint, label int")
    with pytest.raises(SingleClassError):
        class_weights(train)


def test_fits_agree_on_reordered_rows(spark, scratch_dir):
    """Made-up features: small numbers, some of them missing or infinite; the label follows two of them."""
    columns = []
    for i, name in enumerate(model_feature_names()):
        number, kind = f"nullif(pmod(xxhash64(user_id, {i}), 40), 0)", feature_type(name)
        value = f"if({number} = 1, double('inf'), {number} / 4)" if kind == "double" else number
        columns.append(f"CAST({value} AS {kind}) AS `{name}`")
    label = "CAST(pmod(xxhash64(user_id, 0), 40) + pmod(xxhash64(user_id, 7), 40) > 60 AS INT) AS label"
    spark.range(20_000).toDF("user_id").selectExpr("user_id", *columns, label).write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    rows.repartition(7, F.xxhash64("user_id")).sortWithinPartitions(F.desc("user_id")).write.parquet(f"{scratch_dir}/reordered")
    trees = []
    for folder in ("rows", "reordered"):
        model = train_propensity_model(spark.read.parquet(f"{scratch_dir}/{folder}"), ModelParams(max_iter=3)).stages[-1]
        assert model.totalNumNodes > 3
        trees.append(model.toDebugString.split("\n", 1)[1])  # the first line names the fit
    assert trees[0] == trees[1]
