"""Slices of the action log: by category, by time window and by action type.

Windows are half-open, `[start, end)` on the event time, so an event at exactly
the start is in and one at exactly the end is out.  The predicates are plain
comparisons that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config
from cartcast.functions.time import day, in_window


def _prune_dates(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    # On the date-partitioned log, also prune partitions; the time test stays exact.
    if "event_date" in log.columns:
        end_day = end.date() if (end.hour, end.minute, end.second, end.microsecond) == (0, 0, 0, 0) else None
        cond = F.col("event_date") >= day(start)
        if end_day is not None:
            cond = cond & (F.col("event_date") < day(end))
        else:
            cond = cond & (F.col("event_date") <= day(end))
        log = log.where(cond)
    return log


def filter_category(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The target category's events, without the category column."""
    return log.where(F.col("cate") == F.lit(cfg.scope_category)).drop("cate")


def slice_all_categories(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Events of every category in `[start, end)`, keeping the category."""
    return _prune_dates(log, start, end).where(in_window("time", start, end)).select(
        "user_id", "sku_id", "time", "type", "cate"
    )


def slice_scope(log: DataFrame, start: datetime, end: datetime, cfg: Config = DEFAULT) -> DataFrame:
    """Target-category events in `[start, end)`: the input of every in-scope feature."""
    return filter_category(slice_all_categories(log, start, end), cfg)


def filter_purchases(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Purchase events of any category and time, repeats kept."""
    return log.where(F.col("type") == F.lit(cfg.purchase_type)).select("user_id", "sku_id", "time", "cate")
