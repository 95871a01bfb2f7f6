"""How well scores and single features tell buyers from other users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.ordering import with_running_sums


def selection_curve(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Hits, precision, recall and F11 of the k likeliest users, for every k.

    `scores` has one row per user (user_id, prob); users are taken by falling prob, ties by
    the smaller id. `truth` may repeat its buyers, and those without a score count as missed.
    `best` marks the smallest k with the highest F11. Without hits all measures are 0.
    """
    buyers = truth.select("user_id").where("user_id IS NOT NULL").distinct()
    actual = buyers.count()
    marked = scores.select("user_id", "prob").join(buyers.withColumn("bought", F.lit(True)), "user_id", "left")
    marked = marked.select("user_id", "prob", F.coalesce("bought", F.lit(False)).alias("bought"), F.lit(1).alias("one"))
    placed = with_running_sums(marked.withColumn("hit", F.col("bought").cast("int")), [F.desc("prob"), F.asc("user_id")], {"k": "one", "hits": "hit"})
    rated = placed.withColumn("f11", 6 * F.col("hits") / (5 * F.col("k") + actual))
    top = rated.agg(F.max(F.struct("f11", (-F.col("k")).alias("k"))).alias("top")).first()["top"]
    recall = F.col("hits") / F.lit(max(actual, 1))
    return rated.select(
        "k", "user_id", "prob", "bought", F.lit(actual).cast("long").alias("actual"), "hits",
        (F.col("hits") / F.col("k")).alias("precision"), recall.alias("recall"), "f11", (F.col("k") == F.lit(-top["k"] if top else 0)).alias("best"),
    )


def feature_auc(table: DataFrame, features: Sequence[str], digits: int = 9) -> DataFrame:
    """For each feature, how often a buyer has a larger value than another user: feature, buyers, others, auc.

    All pairs of a row with label 1 and one with label 0 count, equal values as a half; NULL
    takes part in none, and infinity is the largest value. Values are compared after
    rounding to `digits` places. `auc` is NULL without pairs. Rows are first counted by
    feature and value. Then one running sum over all features gives the others below each
    value, less those of the features before, so no task sorts a whole feature.
    """
    pairs = ", ".join(f"'{name}', CAST(`{name}` AS DOUBLE)" for name in features)
    values = table.selectExpr("label", f"stack({len(features)}, {pairs}) AS (feature, value)").where("value IS NOT NULL")
    counts = values.groupBy("feature", F.round("value", digits).alias("value")).agg(F.count_if(F.col("label") == 1).alias("buyers"), F.count_if(F.col("label") == 0).alias("others"))
    summed = with_running_sums(counts, ["feature", "value"], {"up_to": "others"})
    below = F.col("up_to") - F.col("others")
    twice = F.col("buyers").cast("decimal(19,0)") * (2 * below + F.col("others")).cast("decimal(19,0)")
    rated = summed.groupBy("feature").agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others"), F.sum(twice).alias("twice"), F.min(below).alias("start"))
    wins = F.col("twice") - 2 * F.col("start").cast("decimal(19,0)") * F.col("buyers").cast("decimal(18,0)")
    n_pairs = F.col("buyers").cast("double") * F.col("others")
    names = table.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    found = names.join(rated, "feature", "left").select("feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("buyers", "others")), wins.cast("double").alias("wins"))
    return found.select("feature", "buyers", "others", F.when(n_pairs > 0, F.col("wins") / 2 / n_pairs).alias("auc"))
