"""Class weighting, the boosted-tree propensity model and scoring.

The learner is MLlib's GBTClassifier, trained distributed over the stored
training table.  It does not accept NaN or infinite values, so the model's first
stage maps them to sentinels: a missing recency (`*_last`) or an infinite ratio
becomes a large finite value (never bought is "longer ago" than any real
recency), and any other missing feature becomes -1 (features are never
negative).  The sentinels are part of the fitted PipelineModel, so a saved
model scores raw tables on its own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, ModelParams, model_feature_names
from cartcast.functions.time import ts
from cartcast.operators.slices import slice_scope

LARGE = 1.0e6
MISSING = -1.0
VECTOR_COL = "feature_vector"


class SingleClassError(ValueError):
    """Training data holds only one class, so class weights are undefined."""


def class_counts(train: DataFrame) -> DataFrame:
    """Training rows per label value."""
    return train.groupBy(F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def class_totals(train: DataFrame) -> tuple[int, int]:
    """(negatives, positives) of a training table; reads one aggregated row."""
    row = train.agg(
        F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")
    ).first()
    return row["neg"], row["pos"]


def positive_weight(neg: int, pos: int, class_ratio: float) -> float:
    """Weight of a positive row: negatives / class_ratio / positives.

    Positives then weigh 1 / class_ratio of the negatives in total.
    """
    if pos == 0 or neg == 0:
        raise SingleClassError(f"training data needs both classes; got {neg} negatives and {pos} positives")
    return neg / class_ratio / pos


def class_weights(train: DataFrame, cfg: Config = DEFAULT, totals: tuple[int, int] | None = None) -> DataFrame:
    """The training rows with `weight`: 1.0 for negatives, N / ratio / P for positives."""
    neg, pos = totals if totals is not None else class_totals(train)
    w = positive_weight(neg, pos, cfg.class_ratio)
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(w)).otherwise(F.lit(1.0)))


def _q(name: str) -> str:
    return f"`{name}`"


def filled_names(cfg: Config = DEFAULT) -> list[str]:
    """Names of the sentinel-filled copies of the model features, in model order."""
    return [f"filled_{i}" for i in range(len(model_feature_names(cfg)))]


def sentinel_fill(cfg: Config = DEFAULT) -> SQLTransformer:
    """The stage that adds finite copies of the features: NULL, NaN and +Infinity become sentinels.

    One function over an array fills them all; an expression for each feature would be more
    code than Java allows in one method.
    """
    names = model_feature_names(cfg)
    values = ", ".join(f"CAST({_q(n)} AS DOUBLE)" for n in names)
    missing = ", ".join(f"double({LARGE if n.endswith('_last') else MISSING})" for n in names)
    fill = f"(v, missing) -> CASE WHEN v IS NULL OR isnan(v) THEN missing WHEN v = double('inf') THEN double({LARGE}) ELSE v END"
    copies = ", ".join(f"filled[{i}] AS {out}" for i, out in enumerate(filled_names(cfg)))
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (filled), {copies} FROM (SELECT *, zip_with(array({values}), array({missing}), {fill}) AS filled FROM __THIS__)"
    )


#: Training rows that one task of a fit holds, and the least number of tasks.
ROWS_PER_FIT_TASK, LEAST_FIT_TASKS = 20_000, 8


def fit_partitions(rows: int) -> int:
    """Into how many tasks a fit deals its rows: small tables need few, large ones use the whole cluster.

    The number decides which rows MLlib samples for its split points, so it depends on the
    table alone, not on the machines.
    """
    return max(LEAST_FIT_TASKS, -(-rows // ROWS_PER_FIT_TASK))


def min_instances(min_child_weight: float) -> int:
    """MLlib's minimum rows per leaf for a minimum child weight (a sum of Hessians).

    A logistic Hessian is at most 1/4, so a leaf needs at least 4x the weight in
    rows, whatever the size of the table.
    """
    return max(1, int(round(4 * min_child_weight)))


def propensity_estimator(params: ModelParams, cfg: Config = DEFAULT) -> Pipeline:
    gbt = GBTClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        weightCol="weight",
        maxDepth=params.max_depth,
        minInstancesPerNode=min_instances(params.min_child_weight),
        maxIter=params.max_iter,
        stepSize=params.step_size,
        seed=params.seed,
        # Executors keep each row's current node instead of receiving the trees;
        # the model is the same and deeper trees train faster.
        cacheNodeIds=True,
        **params.extra,
    )
    assembler = VectorAssembler(inputCols=filled_names(cfg), outputCol=VECTOR_COL)
    return Pipeline(stages=[sentinel_fill(cfg), assembler, gbt])


def train_propensity_model(train: DataFrame, params: ModelParams, cfg: Config = DEFAULT) -> PipelineModel:
    """Fit the class-weighted boosted-tree classifier on a training table.

    The rows are dealt out and sorted by user first: MLlib draws a sample of them to
    choose split points, so only a fixed order gives the same model for the same table.
    """
    neg, pos = class_totals(train)
    weighted = class_weights(train, cfg, (neg, pos)).withColumn("label", F.col("label").cast("double"))
    return propensity_estimator(params, cfg).fit(weighted.repartition(fit_partitions(neg + pos), "user_id").sortWithinPartitions("user_id"))


def score_users(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Purchase probability per row of a scoring table."""
    scored = model.transform(table)
    return scored.select("user_id", vector_to_array("probability")[1].alias("prob"))


def feature_importances(model: PipelineModel, cfg: Config = DEFAULT) -> list[tuple[str, float]]:
    gbt = model.stages[-1]
    values = gbt.featureImportances.toArray().tolist()
    return list(zip(model_feature_names(cfg), values))


def recent_cart_scores(log: DataFrame, cutoff: datetime, cfg: Config = DEFAULT, cart_type: int = 2,
                       recent_days: int = 5) -> DataFrame:
    """A model-free baseline score for the population at a cutoff.

    With c a user's in-scope add-to-cart events in the last `recent_days`,
    prob = c / (c + 1): users who fill carts lately rank first.  It gives the
    selection and evaluation jobs a reference ranking to compare models with.
    """
    start = cutoff - timedelta(days=cfg.population_days)
    recent = F.col("time") >= ts(cutoff - timedelta(days=recent_days))
    counts = slice_scope(log, start, cutoff, cfg).groupBy("user_id").agg(
        F.count_if(recent & (F.col("type") == F.lit(cart_type))).alias("c")
    )
    c = F.col("c").cast("double")
    return counts.select("user_id", (c / (c + 1.0)).alias("prob"))
