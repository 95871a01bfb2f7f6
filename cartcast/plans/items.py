"""Which item each likely buyer will buy: a model of user-item pairs.

The candidates at a cutoff are the pairs of a user and an in-scope item that the user
touched in the 30 days before it. A pair's features come from three levels (the pair, its
user and its item), each aggregated from the pairs below it, so the log is scanned once a
cutoff and no user's events meet in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, ModelParams
from cartcast.functions.time import ts
from cartcast.operators.slices import slice_scope
from cartcast.plans.model import class_totals, class_weights, fit_partitions

RECENT_DAYS = (1, 3, 7)
CART, UNCART = 2, 3


def pair_features(cfg: Config = DEFAULT) -> list[str]:
    own = [*(f"type_{t}" for t in cfg.action_types), *(f"last_{d}_days" for d in RECENT_DAYS), "left_in_cart", "hours_since", "hours_known"]
    return [*own, "user_actions", "user_items", "user_share", "hours_since_newest", "item_users", "item_carts", "item_purchases"]


def candidate_pairs(log: DataFrame, cutoff: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """Every candidate with its features, none of which knows anything from `cutoff` on: user_id, sku_id, last_time, `pair_features`."""
    end = ts(cutoff)

    def hours(column: str):
        return F.expr(f"timestampdiff(SECOND, {column}, TIMESTAMP_NTZ'{cutoff}')") / 3600

    events = slice_scope(log, cutoff - timedelta(days=cfg.population_days), cutoff, cfg).where("sku_id IS NOT NULL")
    pairs = events.groupBy("user_id", "sku_id").agg(
        *(F.count_if(F.col("type") == t).alias(f"type_{t}") for t in cfg.action_types),
        *(F.count_if(F.col("time") >= end - F.expr(f"INTERVAL {d} DAYS")).alias(f"last_{d}_days") for d in RECENT_DAYS),
        F.count("*").alias("actions"), F.max("time").alias("last_time"), F.min("time").alias("first_time"),
    )
    users = pairs.groupBy("user_id").agg(F.sum("actions").alias("user_actions"), F.count("*").alias("user_items"), F.max("last_time").alias("newest"))
    items = pairs.groupBy("sku_id").agg(F.count("*").alias("item_users"), F.sum(f"type_{CART}").alias("item_carts"), F.sum(f"type_{cfg.purchase_type}").alias("item_purchases"))
    known = pairs.join(users, "user_id").join(items, "sku_id").withColumns({
        "left_in_cart": F.col(f"type_{CART}") - F.col(f"type_{UNCART}") - F.col(f"type_{cfg.purchase_type}"),
        "hours_since": hours("last_time"), "hours_known": hours("first_time"),
        "hours_since_newest": hours("last_time") - hours("newest"), "user_share": F.col("actions") / F.col("user_actions"),
    })
    return known.select("user_id", "sku_id", "last_time", *(F.col(c).cast("double").alias(c) for c in pair_features(cfg)))


def bought_pairs(log: DataFrame, start: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct user-item pairs with an in-scope purchase in the horizon from `start` on."""
    events = slice_scope(log, start, start + timedelta(days=cfg.horizon_days), cfg)
    return events.where((F.col("type") == cfg.purchase_type) & F.col("sku_id").isNotNull()).select("user_id", "sku_id").distinct()


def score_pairs(log: DataFrame, train_cutoff: datetime, score_cutoff: datetime, params: ModelParams, cfg: Config = DEFAULT) -> DataFrame:
    """Every candidate at `score_cutoff` with the probability that its user buys it: user_id, sku_id, last_time, prob.

    The model learns from the candidates at `train_cutoff`, labelled by the purchases of the
    horizon after it; it raises SingleClassError if all labels are alike. Rows are dealt and
    sorted by their key before the fit, so the same log gives the same model.
    """
    bought = bought_pairs(log, train_cutoff, cfg).withColumn("bought", F.lit(1.0))
    labelled = candidate_pairs(log, train_cutoff, cfg).join(bought, ["user_id", "sku_id"], "left").withColumn("label", F.coalesce("bought", F.lit(0.0))).drop("bought")
    train = labelled.checkpoint()
    vectors = VectorAssembler(inputCols=pair_features(cfg), outputCol="features")
    totals = class_totals(train)
    ordered = class_weights(train, cfg, totals).repartition(fit_partitions(sum(totals)), "user_id", "sku_id").sortWithinPartitions("user_id", "sku_id")
    learner = GBTClassifier(weightCol="weight", maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size, seed=params.seed)
    model = learner.fit(vectors.transform(ordered))
    scored = model.transform(vectors.transform(candidate_pairs(log, score_cutoff, cfg)))
    return scored.select("user_id", "sku_id", "last_time", vector_to_array("probability")[1].alias("prob"))


def best_items(selected: DataFrame, pairs: DataFrame, by: str = "prob") -> DataFrame:
    """Each selected user's candidate with the largest `by`, ties to the smaller item: user_id, sku_id, `by`.

    A user without candidates gets the item -1 and NULL.
    """
    users = selected.select("user_id").distinct()
    largest = pairs.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.max(by).alias(by))
    best = pairs.select("user_id", "sku_id", by).join(largest, ["user_id", by]).groupBy("user_id", by).agg(F.min("sku_id").alias("sku_id"))
    return users.join(best, "user_id", "left").select("user_id", F.coalesce("sku_id", F.lit(-1)).cast("long").alias("sku_id"), by)


def f12_score(log: DataFrame, selected: DataFrame, pairs: DataFrame, start: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """One row that measures the items named for the selected users against the purchases from `start` on.

    F12 = 5PR / (2R + 3P). `last_item_hits` are the hits of naming the item touched last, the
    baseline that a model has to beat.
    """
    truth = bought_pairs(log, start, cfg).withColumn("hit", F.lit(True))
    named = best_items(selected, pairs).join(truth, ["user_id", "sku_id"], "left").agg(F.count("*").alias("predicted"), F.count("hit").alias("pair_hits"))
    last = best_items(selected, pairs, "last_time").join(truth, ["user_id", "sku_id"], "left").agg(F.count("hit").alias("last_item_hits"))
    row = named.crossJoin(truth.agg(F.count("*").alias("actual_pairs"))).crossJoin(last)  # single rows
    hits = F.col("pair_hits")
    rated = row.withColumns({c: F.when(hits > 0, hits / F.col(of)).otherwise(0.0) for c, of in (("precision", "predicted"), ("recall", "actual_pairs"))})
    f12 = F.when(hits > 0, 5 * F.col("precision") * F.col("recall") / (2 * F.col("recall") + 3 * F.col("precision"))).otherwise(0.0)
    return rated.select("predicted", "actual_pairs", "pair_hits", "precision", "recall", f12.alias("f12"), "last_item_hits")
