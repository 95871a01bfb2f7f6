"""What users do before they buy: visits, the way to each purchase, and items wanted together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config

CART = 2
#: Action types of looking at an item: browse and click.
LOOKS = (1, 6)
SESSION_GAP_MINUTES = 30


def user_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, cfg: Config = DEFAULT) -> DataFrame:
    """Every user's visits; more than `gap_minutes` without an action end one.

    One row per user and visit with its first and last time, actions (repeated rows each
    count), those in scope, distinct items, cart adds and purchases. Time is cut into slots
    as long as the gap. No visit can end inside a slot, so actions are first summed by slot,
    and only the slots are put in order; this keeps the busiest account small.
    """
    slot = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'0001-01-01', time) div {max(1, gap_minutes * 60)}").alias("slot")
    slots = log.groupBy("user_id", slot).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("actions"), F.count_if(F.col("cate") == cfg.scope_category).alias("scope_actions"),
        F.count_if(F.col("type") == CART).alias("carts"), F.count_if(F.col("type") == cfg.purchase_type).alias("purchases"),
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("first") > F.lag("last").over(by_user) + F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(True))
    start = F.max(F.when(F.col("opens"), F.col("first"))).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    slots = slots.withColumn("opens", opens).withColumn("session_start", start)
    sums = [F.sum(c).alias(c) for c in ("actions", "scope_actions", "carts", "purchases")]
    sessions = slots.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), *sums)

    touched = log.where("sku_id IS NOT NULL").select("user_id", slot, "sku_id").join(slots.select("user_id", "slot", "session_start"), ["user_id", "slot"])
    items = touched.select("user_id", "session_start", "sku_id").distinct().groupBy("user_id", "session_start").agg(F.count("*").alias("items"))
    return sessions.join(items, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", "actions", "scope_actions", F.coalesce("items", F.lit(0)).alias("items"), "carts", "purchases"
    )


def purchase_paths(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """How each purchase came about: the user's earlier actions on the item since they last bought it.

    One row per user, item, category and purchase time with the first of these actions, the
    whole hours from it to the purchase, looks, cart adds, and the other items of the
    category that the user touched in between. Only users and items with a purchase are
    followed, so accounts that never buy cost nothing.
    """
    bought = F.col("type") == cfg.purchase_type
    items = log.where("sku_id IS NOT NULL")
    buys = items.where(bought).select("user_id", "sku_id", "cate", F.col("time").alias("purchase_time")).distinct()
    moments = items.join(buys.select("user_id", "sku_id").distinct(), ["user_id", "sku_id"], "left_semi").groupBy("user_id", "sku_id", "time").agg(
        F.max(bought).alias("bought"), F.count_if(F.col("type").isin(*LOOKS)).alias("looks"), F.count_if(F.col("type") == CART).alias("carts")
    )
    after = Window.partitionBy("user_id", "sku_id").orderBy("time").rowsBetween(1, Window.unboundedFollowing)
    steps = moments.withColumn("purchase_time", F.min(F.when(F.col("bought"), F.col("time"))).over(after)).where("NOT bought AND purchase_time IS NOT NULL")
    paths = steps.groupBy("user_id", "sku_id", "purchase_time").agg(F.min("time").alias("first_time"), F.sum("looks").alias("looks"), F.sum("carts").alias("carts"))
    found = buys.join(paths, ["user_id", "sku_id", "purchase_time"], "left")

    key = ["user_id", "sku_id", "cate", "purchase_time"]
    touched = items.select("user_id", "cate", F.col("sku_id").alias("rival"), "time").distinct()
    between = (F.col("time") >= F.col("first_time")) & (F.col("time") < F.col("purchase_time")) & (F.col("rival") != F.col("sku_id"))
    rivals = found.where("first_time IS NOT NULL").join(touched, ["user_id", "cate"]).where(between).select(*key, "rival").distinct().groupBy(*key).agg(F.count("*").alias("rivals"))
    hours = F.expr("timestampdiff(HOUR, first_time, purchase_time)")
    return found.join(rivals, key, "left").select(*key, "first_time", hours.alias("hours_to_buy"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("looks", "carts", "rivals")))


def related_items(log: DataFrame, top: int = 10, least_users: int = 2, cfg: Config = DEFAULT) -> DataFrame:
    """For each item, the `top` others most wanted by the same users: sku_id, place, related_sku_id, shared_users, similarity.

    A user wants the items they carted or bought. Similarity is the share of users who want
    both among those who want either; ties go to the smaller id. Items wanted by fewer than
    `least_users` are left out first, as they can have no relation.
    """
    wants = log.where(F.col("type").isin(CART, cfg.purchase_type) & F.col("sku_id").isNotNull()).select("user_id", "sku_id").distinct()
    sizes = wants.groupBy("sku_id").agg(F.count("*").alias("users")).where(F.col("users") >= least_users)
    wants = wants.join(sizes, "sku_id")
    others = wants.select("user_id", F.col("sku_id").alias("related_sku_id"), F.col("users").alias("related_users"))
    pairs = wants.join(others, "user_id").where("sku_id < related_sku_id").groupBy("sku_id", "users", "related_sku_id", "related_users").agg(F.count("*").alias("shared_users"))
    similarity = F.col("shared_users") / (F.col("users") + F.col("related_users") - F.col("shared_users"))
    pairs = pairs.where(F.col("shared_users") >= least_users).select("sku_id", "related_sku_id", "shared_users", similarity.alias("similarity"))
    both = pairs.unionByName(pairs.select(F.col("related_sku_id").alias("sku_id"), F.col("sku_id").alias("related_sku_id"), "shared_users", "similarity"))
    place = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "related_sku_id"))
    return both.withColumn("place", place).where(F.col("place") <= top).select("sku_id", "place", "related_sku_id", "shared_users", "similarity")
