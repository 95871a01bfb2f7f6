"""The program's jobs: stored model tables, the backtest, the forecast and the run report.

The forecast trains at one cutoff (labels from the five days after it) and
scores the population at the next cutoff, where labels are still unknown.  The
backtest does the same one step earlier, where the five days after the scoring
cutoff are known, and measures the selection with F11.  In both, training
labels end exactly at the scoring cutoff, so no label comes from the predicted
period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, ModelParams, model_feature_names
from cartcast.functions.time import in_window
from cartcast.operators.selection import f11_score, submission_rows, top_k_users
from cartcast.operators.slices import slice_scope
from cartcast.plans.datasets import load_model_table, model_tables, purchase_truth, store_model_tables
from cartcast.plans.features import Blocks, user_features
from cartcast.plans.model import class_totals, recent_cart_scores, score_users, train_propensity_model
from cartcast.sources.submission import write_submission


def stored_model_tables(
    spark: SparkSession,
    log: DataFrame,
    profiles: DataFrame,
    train_cutoff: datetime,
    score_cutoff: datetime,
    store: str,
    cfg: Config = DEFAULT,
) -> tuple[DataFrame, DataFrame]:
    """Build the training table of one cutoff and the scoring table of the next in one
    scan and one write, and return both as stored."""
    tables = model_tables(log, profiles, {train_cutoff: True, score_cutoff: False}, cfg)
    store_model_tables(spark, tables, store)
    return (
        load_model_table(spark, store, train_cutoff, True, cfg),
        load_model_table(spark, store, score_cutoff, False, cfg),
    )


def checkpointed_model_tables(
    log: DataFrame,
    profiles: DataFrame,
    train_cutoff: datetime,
    score_cutoff: datetime,
    cfg: Config = DEFAULT,
) -> tuple[DataFrame, DataFrame]:
    """The training and scoring tables of a run from one scan, cut from their lineage
    with a reliable checkpoint (under `spark.checkpoint.dir`) instead of a stored table."""
    tables = model_tables(log, profiles, {train_cutoff: True, score_cutoff: False}, cfg).checkpoint(eager=True)
    names = [F.col(c) for c in model_feature_names(cfg)]
    train = tables.where(F.col("cutoff") == F.lit(train_cutoff.date())).select("user_id", *names, "label")
    score = tables.where(F.col("cutoff") == F.lit(score_cutoff.date())).select("user_id", *names)
    return train, score


def fit_and_score(
    train: DataFrame, score: DataFrame, params: ModelParams, cfg: Config = DEFAULT
) -> tuple[PipelineModel, DataFrame]:
    model = train_propensity_model(train, params, cfg)
    return model, score_users(model, score)


def backtest(
    train: DataFrame,
    score: DataFrame,
    log: DataFrame,
    score_cutoff: datetime,
    k: int,
    params: ModelParams,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Train, score, keep the top k and measure F11 against the horizon's real buyers.

    Returns one row: hits, predicted, actual, precision, recall and f11.
    Nothing is written.
    """
    _, scores = fit_and_score(train, score, params, cfg)
    selected = top_k_users(scores, k)
    truth = purchase_truth(log, score_cutoff, score_cutoff + timedelta(days=cfg.horizon_days), cfg)
    return f11_score(selected, truth)


def compare_with_baseline(
    train: DataFrame,
    score: DataFrame,
    log: DataFrame,
    score_cutoff: datetime,
    k: int,
    params: ModelParams,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """The backtest of the model and of the recent-cart baseline, one row per method.

    A model that does not beat the baseline's F11 at the same k is not worth
    deploying; both selections are measured against the same buyers.
    """
    truth = purchase_truth(log, score_cutoff, score_cutoff + timedelta(days=cfg.horizon_days), cfg)
    _, scores = fit_and_score(train, score, params, cfg)
    model_row = f11_score(top_k_users(scores, k), truth).withColumn("method", F.lit("model"))
    baseline = recent_cart_scores(log, score_cutoff, cfg)
    baseline_row = f11_score(top_k_users(baseline, k), truth).withColumn("method", F.lit("recent_cart_baseline"))
    cols = ["method", "hits", "predicted", "actual", "precision", "recall", "f11"]
    return model_row.select(*cols).unionByName(baseline_row.select(*cols))


def rolling_backtest(
    log: DataFrame,
    profiles: DataFrame,
    train_cutoffs: list[datetime],
    k: int,
    params: ModelParams,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """The backtest repeated at several training cutoffs, each scored `horizon_days` later.

    All training and scoring tables come from one scan of the log and one
    checkpoint.  One row per training cutoff: the cutoffs, a status, and the
    F11 row; a cutoff whose training table holds a single class cannot be
    trained and gets status `single class` with NULL metrics.
    """
    pairs = [(t, t + timedelta(days=cfg.horizon_days)) for t in train_cutoffs]
    cutoffs: dict[datetime, bool] = {}
    for t, s in pairs:
        cutoffs.setdefault(s, False)
        cutoffs[t] = True
    tables = model_tables(log, profiles, cutoffs, cfg).checkpoint(eager=True)
    names = [F.col(c) for c in model_feature_names(cfg)]
    metrics = "hits bigint, predicted bigint, actual bigint, precision double, recall double, f11 double"
    rows = []
    for t, s in pairs:
        train = tables.where(F.col("cutoff") == F.lit(t.date())).select("user_id", *names, "label")
        score = tables.where(F.col("cutoff") == F.lit(s.date())).select("user_id", *names)
        neg, pos = class_totals(train)
        if neg == 0 or pos == 0:
            row = tables.sparkSession.createDataFrame([(None,) * 6], metrics).withColumn("status", F.lit("single class"))
        else:
            row = backtest(train, score, log, s, k, params, cfg).withColumn("status", F.lit("ok"))
        rows.append(row.select(
            F.lit(t.date()).alias("train_cutoff"), F.lit(s.date()).alias("score_cutoff"), "status",
            "hits", "predicted", "actual", "precision", "recall", "f11",
        ))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def forecast(
    train: DataFrame,
    score: DataFrame,
    k: int,
    params: ModelParams,
    cfg: Config = DEFAULT,
    submission_path: str | None = None,
) -> DataFrame:
    """Train, score and submit the k likeliest buyers as (user_id, sku_id = -1).

    When `submission_path` is given the selection is written there as CSV, and
    the written file is returned.
    """
    _, scores = fit_and_score(train, score, params, cfg)
    rows = submission_rows(top_k_users(scores, k))
    if submission_path is None:
        return rows
    write_submission(rows, submission_path)
    spark = rows.sparkSession
    return spark.read.schema("user_id bigint, sku_id bigint").option("header", True).csv(submission_path)


def stage_counts(
    log: DataFrame, train_cutoff: datetime, score_cutoff: datetime, k: int, cfg: Config = DEFAULT
) -> DataFrame:
    """One-row report of a forecast run's sizes.

    label_purchase_events counts in-scope purchase rows in the label horizon
    (repeats included), label_buyers the distinct users among them;
    training_population and scoring_population count the populations at the two
    cutoffs, and submission_rows is the smaller of k and the scoring population.
    One scan and a per-user aggregation followed by a global sum.
    """
    lo = min(train_cutoff, score_cutoff) - timedelta(days=cfg.population_days)
    horizon_end = train_cutoff + timedelta(days=cfg.horizon_days)
    hi = max(horizon_end, score_cutoff)

    def between(a: datetime, b: datetime):
        return in_window("time", a, b)

    is_buy = F.col("type") == F.lit(cfg.purchase_type)
    per_user = slice_scope(log, lo, hi, cfg).groupBy("user_id").agg(
        F.count_if(is_buy & between(train_cutoff, horizon_end)).alias("buys"),
        F.max(between(train_cutoff - timedelta(days=cfg.population_days), train_cutoff)).alias("in_train"),
        F.max(between(score_cutoff - timedelta(days=cfg.population_days), score_cutoff)).alias("in_score"),
    )
    totals = per_user.agg(
        F.sum("buys").alias("label_purchase_events"),
        F.count_if(F.col("buys") > 0).alias("label_buyers"),
        F.count_if("in_train").alias("training_population"),
        F.count_if("in_score").alias("scoring_population"),
    )
    return totals.select(
        F.coalesce("label_purchase_events", F.lit(0)).cast("bigint").alias("label_purchase_events"),
        "label_buyers",
        "training_population",
        "scoring_population",
        F.least(F.lit(k).cast("bigint"), F.col("scoring_population")).alias("submission_rows"),
    )


def five_day_slice(log: DataFrame, cutoff: datetime, cfg: Config = DEFAULT, days: int = 5) -> DataFrame:
    """Population users with their last-`days` in-scope activity block and their label."""
    one = Config(
        **{**cfg.__dict__, "day_windows": (1, days), "detailed_day_windows": (), "hour_windows": ()}
    )
    feats = user_features(log, cutoff, one, Blocks(hour_windows=False, lifetime=False, all_category=False, label=True))
    p = f"{days}_day_user_"
    cols = [f"{p}action_{t}" for t in cfg.action_types] + [f"{p}active_days", f"{p}buy_days"]
    return feats.where(F.col("in_population")).select("user_id", *cols, "label")
