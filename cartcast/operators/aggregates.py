"""Per-user aggregates over one slice of the log.

Each operator takes a slice (as produced by `slice_scope`) and returns one row
per user of the slice.  They are the single-window building blocks; the fused
plan in `cartcast.plans.features` computes the same values for many windows in
one pass.  Distinct counts are written as two groupings (user and day, then
user), which Spark combines on the map side, so one very active user never
becomes a hot task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, item_measures
from cartcast.functions.ratios import conversion_ratio
from cartcast.functions.time import hours_between


def action_counts(slice_: DataFrame, cfg: Config = DEFAULT, prefix: str = "user_action") -> DataFrame:
    """Events per user of each type; 0 for an absent type."""
    return slice_.groupBy("user_id").agg(
        *[F.count_if(F.col("type") == F.lit(t)).alias(f"{prefix}_{t}") for t in cfg.action_types]
    )


def item_action_counts(slice_: DataFrame, cfg: Config = DEFAULT, prefix: str = "user_action") -> DataFrame:
    """Events per user and item of each type, and their sum.  Events without an item are left out."""
    counts = [F.count_if(F.col("type") == F.lit(t)).alias(f"{prefix}_{t}") for t in cfg.action_types]
    return (
        slice_.where(F.col("sku_id").isNotNull())
        .groupBy("user_id", "sku_id")
        .agg(*counts, F.count(F.lit(1)).alias(f"{prefix}_sum"))
    )


_STATS = {"avg": F.avg, "max": F.max, "min": F.min, "var": F.var_samp}


def item_count_stats(
    slice_: DataFrame, stats: tuple[str, ...] = ("avg", "max", "min", "var"), cfg: Config = DEFAULT,
    prefix: str = "user_action",
) -> DataFrame:
    """Per user, statistics over their items of the per-item counts (each type, then the sum).

    `var` is the sample variance, NULL for a single item.  Items count with 0
    for the types they lack.
    """
    items = item_action_counts(slice_, cfg, prefix)
    return items.groupBy("user_id").agg(
        *[_STATS[s](f"{prefix}_{m}").alias(f"{prefix}_{m}_{s}") for s in stats for m in item_measures(cfg)]
    )


def active_days(slice_: DataFrame, name: str = "user_active_days") -> DataFrame:
    """Distinct calendar days with an event, per user."""
    return (
        slice_.groupBy("user_id", F.to_date("time").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def buy_days(slice_: DataFrame, cfg: Config = DEFAULT, name: str = "user_buy_days") -> DataFrame:
    """Distinct days with a purchase, for every user of the slice; NULL, never 0, without one."""
    is_buy = F.col("type") == F.lit(cfg.purchase_type)
    return (
        slice_.groupBy("user_id", F.to_date("time").alias("d"))
        .agg(F.count_if(is_buy).alias("buys"))
        .groupBy("user_id")
        .agg(F.nullif(F.count_if(F.col("buys") > 0), F.lit(0)).alias(name))
    )


def active_hours(slice_: DataFrame, name: str = "user_active_hours") -> DataFrame:
    """Distinct hours of the day (0 to 23) with an event, per user."""
    return (
        slice_.groupBy("user_id", F.hour("time").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_items(slice_: DataFrame, name: str = "user_product_nums") -> DataFrame:
    """Distinct items per user; NULL when none of the user's events has an item."""
    return (
        slice_.groupBy("user_id", "sku_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.nullif(F.count("sku_id"), F.lit(0)).alias(name))
    )


def latest_event(slice_: DataFrame) -> DataFrame:
    """Each user's most recent event time (a max; no sort is needed)."""
    return slice_.groupBy("user_id").agg(F.max("time").alias("last_time"))


def activity_recency(slice_: DataFrame, cutoff: datetime, name: str = "user_active_last") -> DataFrame:
    """Whole hours, rounded down, from each user's latest event to the cutoff."""
    return slice_.groupBy("user_id").agg(hours_between(F.max("time"), cutoff).alias(name))


def purchase_recency(
    slice_: DataFrame, cutoff: datetime, cfg: Config = DEFAULT, name: str = "user_buy_last"
) -> DataFrame:
    """Whole hours from each user's latest purchase to the cutoff; NULL without a purchase."""
    last_buy = F.max(F.when(F.col("type") == F.lit(cfg.purchase_type), F.col("time")))
    return slice_.groupBy("user_id").agg(hours_between(last_buy, cutoff).alias(name))


def conversion_ratios(slice_: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Purchases divided by the count of each ratio type (+Infinity over 0, NULL for 0/0)."""
    counts = action_counts(slice_, cfg)
    buys = F.col(f"user_action_{cfg.purchase_type}")
    return counts.select(
        "user_id",
        *[conversion_ratio(buys, F.col(f"user_action_{t}")).alias(f"user_action_{t}_ratio") for t in cfg.ratio_types],
    )


def distinct_users(log: DataFrame) -> DataFrame:
    """Every user with at least one event."""
    return log.select("user_id").distinct()
