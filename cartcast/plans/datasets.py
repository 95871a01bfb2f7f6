"""Populations, labels, truth, the profile block and the training and scoring tables.

A model table has one row per population user (an in-scope event in the 30
days before the cutoff) and the 206 model features in a fixed order; the
training table adds the label.  Tables are wide DataFrames keyed by user_id;
`named_features` and `feature_arrays` give the two array forms.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, feature_type, model_feature_names
from cartcast.functions.encoding import age_code, one_hot
from cartcast.operators.slices import slice_scope
from cartcast.plans.features import Blocks, user_features_at
from cartcast.sources.snapshots import read_snapshot, workspace_dir, write_snapshot


def population(log: DataFrame, cutoff: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct users with an in-scope event in the `population_days` before the cutoff."""
    start = cutoff - timedelta(days=cfg.population_days)
    return slice_scope(log, start, cutoff, cfg).select("user_id").distinct()


def purchase_labels(log: DataFrame, cutoff: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct in-scope buyers in `[cutoff, cutoff + horizon)`, labelled 1."""
    end = cutoff + timedelta(days=cfg.horizon_days)
    return purchase_truth(log, cutoff, end, cfg).distinct().withColumn("label", F.lit(1))


def purchase_truth(log: DataFrame, start: datetime, end: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """One row per in-scope purchase in `[start, end)`, not deduplicated."""
    scoped = slice_scope(log, start, end, cfg)
    return scoped.where(F.col("type") == F.lit(cfg.purchase_type)).select("user_id")


def population_coverage(log: DataFrame, first: datetime, last: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """For every midnight from `first` to `last`, how many of the horizon's buyers the population holds.

    That share bounds the recall of any selection from the population. Events are reduced to
    one row per user and day before each day is dealt to the cutoffs whose windows hold it.
    """
    events = slice_scope(log, first - timedelta(days=cfg.population_days), last + timedelta(days=cfg.horizon_days), cfg)
    days = events.groupBy("user_id", F.to_date("time").alias("day")).agg(F.max(F.col("type") == cfg.purchase_type).alias("bought"))
    offsets = F.sequence(F.when(F.col("bought"), 1 - cfg.horizon_days).otherwise(1), F.lit(cfg.population_days))
    dealt = days.select("user_id", "day", "bought", F.explode(offsets).alias("later"))
    users = dealt.groupBy(F.date_add("day", F.col("later")).alias("cutoff"), "user_id").agg(
        F.max(F.col("later") > 0).alias("active"), F.max(F.col("later") <= 0).alias("buys")
    )
    counts = users.groupBy("cutoff").agg(
        F.count_if("active").alias("population"), F.count_if("buys").alias("buyers"), F.count_if(F.col("active") & F.col("buys")).alias("covered_buyers")
    )
    cutoffs = log.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first.date()), F.col("id").cast("int")).alias("cutoff"))
    found = cutoffs.join(counts, "cutoff", "left").fillna(0)
    ceiling = F.when(F.col("buyers") > 0, F.col("covered_buyers") / F.col("buyers")).otherwise(0.0)
    return found.withColumn("recall_ceiling", ceiling)


def attach_labels(pop: DataFrame, labels: DataFrame) -> DataFrame:
    """Population users labelled 1 if they buy in the horizon, else 0; outside buyers are dropped."""
    return pop.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("label", F.lit(0)).cast("int").alias("label")
    )


def recode_age(profiles: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each profile's ordinal age code by exact text; anything else is NULL."""
    return profiles.select("user_id", age_code("age", cfg).alias("age_code"))


def profile_features(profiles: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One-hot age code, sex and level per profile; every declared value gets a column."""
    return profiles.select(
        "user_id",
        *one_hot(age_code("age", cfg), range(len(cfg.age_bands)), "age"),
        *one_hot("sex", cfg.sex_values, "sex"),
        *one_hot("user_lv_cd", cfg.level_values, "user_lv_cd"),
    )


def model_tables(
    log: DataFrame, profiles: DataFrame, cutoffs: Mapping[datetime, bool], cfg: Config = DEFAULT
) -> DataFrame:
    """Model tables of several cutoffs from one scan: `user_id`, `cutoff`, the features in order, `label`.

    `cutoffs` maps each cutoff to whether it is labelled (a training cutoff);
    the label is NULL at the others.  All behavioural blocks come from the
    fused aggregation; the profile block is a left join by user, so a user
    without a profile has NULL profile indicators.
    """
    times = list(cutoffs)
    flags = [bool(cutoffs[t]) for t in times]
    feats = user_features_at(log, times, cfg, Blocks(label=any(flags)), flags).where("in_population")
    joined = feats.join(profile_features(profiles, cfg), "user_id", "left")
    label = "label" if any(flags) else "CAST(NULL AS INT) AS label"
    return joined.selectExpr("user_id", "cutoff", *[f"`{c}`" for c in model_feature_names(cfg)], label)


def model_table(
    log: DataFrame, profiles: DataFrame, cutoff: datetime, cfg: Config = DEFAULT, labelled: bool = True
) -> DataFrame:
    """Population users of one cutoff with the model features in order (and the label when `labelled`)."""
    table = model_tables(log, profiles, {cutoff: labelled}, cfg).drop("cutoff")
    return table if labelled else table.drop("label")


def named_features(table: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The table with its features as an ordered array of (name, value) pairs."""
    pairs = ", ".join(
        f"named_struct('name', '{n}', 'value', CAST(`{n}` AS DOUBLE))" for n in model_feature_names(cfg)
    )
    rest = ["label"] if "label" in table.columns else []
    return table.selectExpr("user_id", f"array({pairs}) AS features", *rest)


def feature_history(log: DataFrame, profiles: DataFrame, cutoffs: Sequence[datetime], cfg: Config = DEFAULT) -> DataFrame:
    """The labelled table of every cutoff: cutoff, user_id, features as (name, value) pairs, label.

    One scan of the log serves all cutoffs. Events at or after a cutoff change none of its
    features; with cutoffs `horizon_days` apart each purchase labels one of them.
    """
    tables = model_tables(log, profiles, dict.fromkeys(cutoffs, True), cfg)
    pairs = ", ".join(f"named_struct('name', '{n}', 'value', CAST(`{n}` AS DOUBLE))" for n in model_feature_names(cfg))
    return tables.selectExpr("cutoff", "user_id", f"array({pairs}) AS features", "label")


def feature_arrays(table: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The features as one array of doubles, in model order; NULL becomes NaN, +Infinity stays."""
    values = ", ".join(f"coalesce(CAST(`{n}` AS DOUBLE), double('NaN'))" for n in model_feature_names(cfg))
    rest = ["label"] if "label" in table.columns else []
    return table.selectExpr("user_id", *rest, f"array({values}) AS features")


def table_store(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Folder of a stored model table under the shared workspace, per input folder."""
    key = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.abspath(data_dir)).strip("_")
    return workspace_dir(spark, "cartcast", key, kind)


def model_table_schema(cfg: Config = DEFAULT) -> str:
    """Schema of the model-table store, partition columns last; reading with it skips inference."""
    cols = ["user_id bigint"] + [f"`{n}` {feature_type(n)}" for n in model_feature_names(cfg)]
    return ", ".join(cols + ["label int", "role string", "cutoff date"])


def store_model_tables(spark: SparkSession, tables: DataFrame, path: str) -> None:
    """Store model tables by role (training or scoring) and cutoff, replacing only those partitions.

    One write stores every cutoff of `tables`.  Readers load a cutoff back
    with `load_model_table`, which cuts the lineage of the feature plan: training
    then reads a table instead of recomputing the features on every pass.
    """
    role = F.when(F.col("label").isNotNull(), F.lit("training")).otherwise(F.lit("scoring"))
    write_snapshot(tables.withColumn("role", role), path, ["role", "cutoff"])


def load_model_table(spark: SparkSession, path: str, cutoff: datetime, labelled: bool, cfg: Config = DEFAULT) -> DataFrame:
    """A stored model table of one cutoff; training tables keep their label."""
    role = "training" if labelled else "scoring"
    df = read_snapshot(spark, path, model_table_schema(cfg), role=role, cutoff=cutoff.date())
    cols = ["user_id", *model_feature_names(cfg)] + (["label"] if labelled else [])
    return df.select(*[F.col(c) for c in cols])


def store_model_table(spark: SparkSession, table: DataFrame, path: str, cutoff: datetime) -> DataFrame:
    """Store one cutoff's model table (built by `model_table`) and reload it."""
    labelled = "label" in table.columns
    full = table.withColumn("cutoff", F.lit(cutoff.date()))
    if not labelled:
        full = full.withColumn("label", F.lit(None).cast("int"))
    store_model_tables(spark, full, path)
    return load_model_table(spark, path, cutoff, labelled)


def feature_profile(tables: dict[str, DataFrame], cfg: Config = DEFAULT) -> DataFrame:
    """Per table and feature: rows, non-NULL values, infinite values, mean, minimum and maximum.

    Comparing the training and scoring tables feature by feature shows drift
    and broken features before a model is applied.  The wide tables are
    unpivoted to (feature, value) and aggregated; each task combines its rows
    first, so the shuffle carries one partial row per feature and task.
    """
    names = model_feature_names(cfg)
    parts = []
    for label, table in tables.items():
        long = table.select(
            "user_id", *[F.col(n).cast("double").alias(n) for n in names]
        ).unpivot("user_id", names, "feature", "value")
        parts.append(long.withColumn("table", F.lit(label)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    finite = F.when(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))), F.col("value"))
    order = {n: i for i, n in enumerate(names)}
    position = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(order[n]))])
    return rows.groupBy("table", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.count_if(F.abs("value") == F.lit(float("inf"))).alias("infinite"),
        F.avg(finite).alias("mean"),
        F.min(finite).alias("min"),
        F.max(finite).alias("max"),
    ).withColumn("position", position[F.col("feature")].cast("int"))
