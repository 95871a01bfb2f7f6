"""Daily activity: the user-day grain and approximate daily active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config


def daily_count_columns(cfg: Config = DEFAULT) -> list[Column]:
    """Per type, the count over every category (`all_t`) and in the target category (`scope_t`)."""
    scope = F.col("cate") == F.lit(cfg.scope_category)
    all_counts = [F.count_if(F.col("type") == F.lit(t)).alias(f"all_{t}") for t in cfg.action_types]
    scope_counts = [F.count_if(scope & (F.col("type") == F.lit(t))).alias(f"scope_{t}") for t in cfg.action_types]
    return all_counts + scope_counts


def user_day_activity(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per user and calendar day with an event: counts of each type, overall and in scope."""
    date = F.col("event_date") if "event_date" in log.columns else F.to_date("time")
    return log.groupBy("user_id", date.alias("event_date")).agg(*daily_count_columns(cfg))


def approx_daily_active_users(log: DataFrame, cfg: Config = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Per day with in-scope events: an estimate of distinct active users, and the exact row count.

    The estimate is a HyperLogLog++ sketch merged across tasks, so a day's users
    are never gathered in one place; `rsd` is its relative standard deviation.
    """
    date = F.col("event_date") if "event_date" in log.columns else F.to_date("time")
    return (
        log.where(F.col("cate") == F.lit(cfg.scope_category))
        .groupBy(date.alias("event_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd=rsd).cast("double").alias("active_users"),
            F.count(F.lit(1)).alias("in_scope_rows"),
        )
    )
