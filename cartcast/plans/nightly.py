"""The forecast as a nightly job, over a stored log that grows by each day's live actions.

A store is a folder with four parts: `log`, the date-partitioned action log; `counts`, the daily
counts of that log, from which each night builds its features without reading the log again;
`selections`, the users selected each night; and `submissions`, one CSV file for each night. Running a night again
replaces its own part of each and leaves the other nights as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, FORECAST_MODEL, FORECAST_TOP_K, Config, ModelParams
from cartcast.functions.time import in_window, ts
from cartcast.operators.selection import submission_rows, top_k_users
from cartcast.plans.features import counts_to_keep, kept_counts_schema, tasks_for
from cartcast.plans.jobs import checkpointed_model_tables, fit_and_score
from cartcast.plans.model import SingleClassError
from cartcast.sources.actions import ACTION_COLUMNS, read_clean_log, with_event_date
from cartcast.sources.snapshots import read_snapshot, replace_window
from cartcast.sources.submission import write_submission

SELECTION_SCHEMA = "place int, user_id bigint, prob double, population bigint, night date"


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def start_log(log: DataFrame, store: str, until: date, cfg: Config = DEFAULT) -> None:
    """Store the actions before the day `until`, once; the nights add the later ones."""
    before = log.select(*ACTION_COLUMNS).where(F.col("time") < ts(_midnight(until)))
    with_event_date(before).write.mode("overwrite").partitionBy("event_date").parquet(f"{store}/log")
    stored = read_clean_log(log.sparkSession, f"{store}/log")
    tasks = tasks_for(stored.count())
    # A day's counts are written by few tasks, so that they lie in few files.
    share = F.pmod("user_id", F.lit(-(-tasks // 32)))
    counts_to_keep(stored, cfg).repartition(tasks, "day", share).write.mode("overwrite").partitionBy("day").parquet(f"{store}/counts")


def add_days(actions: DataFrame, store: str, first: date, end: date, cfg: Config = DEFAULT) -> None:
    """Add the actions of the days from `first` up to `end`, which is left out, to the stored log.

    A day that the log has already is replaced, so adding it again changes nothing. Actions
    without a user or a time are passed over.
    """
    for later in range((end - first).days):
        day = first + timedelta(days=later)
        of_day = actions.where("user_id IS NOT NULL").where(in_window("time", _midnight(day), _midnight(day + timedelta(days=1))))
        replace_window(of_day.select(*ACTION_COLUMNS), f"{store}/log", "event_date", day.isoformat())
        added = read_clean_log(actions.sparkSession, f"{store}/log").where(F.col("event_date") == F.lit(day))
        replace_window(counts_to_keep(added, cfg), f"{store}/counts", "day", day.isoformat())


def forecast_night(
    spark: SparkSession, store: str, profiles: DataFrame, night: date, k: int = FORECAST_TOP_K, params: ModelParams = FORECAST_MODEL, cfg: Config = DEFAULT
) -> None:
    """Select the k likeliest buyers at a midnight from the stored log, and write them as a submission.

    The model learns from the labels of the days just before the night, so nothing from the
    night on is used. Where those labels are all alike no model can be fitted, and the night
    selects nobody.
    """
    at = _midnight(night)
    counts = read_snapshot(spark, f"{store}/counts", kept_counts_schema(cfg))
    train, score = checkpointed_model_tables(counts, profiles, at - timedelta(days=cfg.horizon_days), at, cfg)
    try:
        _, scores = fit_and_score(train, score, params, cfg)
    except SingleClassError:
        scores = spark.createDataFrame([], "user_id bigint, prob double")
    selected = top_k_users(scores, k).select(F.col("rank").alias("place"), "user_id", "prob", F.lit(score.count()).cast("bigint").alias("population"))
    replace_window(selected, f"{store}/selections", "night", night.isoformat())
    stored = read_snapshot(spark, f"{store}/selections", SELECTION_SCHEMA, night=night)
    write_submission(submission_rows(stored.orderBy("place")), f"{store}/submissions/{night.isoformat()}")


def nightly_selections(spark: SparkSession, store: str) -> DataFrame:
    """All nights' selections: night, place, user_id, prob, population, is_new.

    `is_new` is false for users whom the night before selected too.
    """
    selected = read_snapshot(spark, f"{store}/selections", SELECTION_SCHEMA)
    before = selected.select(F.date_add("night", 1).alias("night"), "user_id", F.lit(False).alias("is_new"))
    return selected.join(before, ["night", "user_id"], "left").select(
        "night", "place", "user_id", "prob", "population", F.coalesce("is_new", F.lit(True)).alias("is_new")
    )


def run_nights(
    spark: SparkSession,
    store: str,
    actions: DataFrame,
    profiles: DataFrame,
    nights: Sequence[date],
    first_new_day: date,
    k: int = FORECAST_TOP_K,
    params: ModelParams = FORECAST_MODEL,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Run the forecast at each of the midnights, adding the live actions since the one before.

    `first_new_day` is the first day that the stored log lacks. Running the nights one by one
    gives the same selections as running them together.
    """
    for night in sorted(set(nights)):
        add_days(actions, store, first_new_day, night, cfg)
        forecast_night(spark, store, profiles, night, k, params, cfg)
        first_new_day = max(first_new_day, night)
    return nightly_selections(spark, store)
