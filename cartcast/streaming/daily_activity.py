"""Keeping the per-user daily activity table current while exports stream in.

Each micro-batch aggregates its new rows to the user-day grain and stores those
partial counts in its own `batch=<id>` folder (overwritten on a replay, so a
restart never doubles a batch).  Counts are additive, so the current table is
the per-key sum of all partials: a late row adds to its own event date whatever
batch it arrived in, and the date it arrived on is never touched.
`compact_daily_activity` folds the partials into one table when wanted.

Rows may arrive up to `lateness_days` after their date (the exports hold rows
up to two days older than their month); the partial store accepts any lateness,
so no row is ever dropped, and `settled_before` tells which dates can no longer
change under that bound.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.config import DEFAULT, Config
from cartcast.operators.activity import user_day_activity
from cartcast.sources.actions import clean_rows
from cartcast.streaming.ingest import MAX_FILES, arriving_files, batch_dir, new_exports

KEY = ["user_id", "event_date"]


def count_columns(cfg: Config = DEFAULT) -> list[str]:
    return [f"all_{t}" for t in cfg.action_types] + [f"scope_{t}" for t in cfg.action_types]


def start_daily_activity(
    spark: SparkSession,
    landing_dir: str,
    partials_dir: str,
    checkpoint_dir: str,
    cfg: Config = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Start the stream that adds each batch's user-day counts to the partial store."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        exports = new_exports(batch)
        if exports is None:
            return
        partial = user_day_activity(clean_rows(exports), cfg)
        partial.write.mode("overwrite").parquet(batch_dir(partials_dir, batch_id))

    writer = (
        arriving_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_activity(spark: SparkSession, partials_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The current table: per user and date, the sum of every batch's partial counts."""
    partials = spark.read.parquet(partials_dir)
    return partials.groupBy(*KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in count_columns(cfg)])


def settled_before(spark: SparkSession, partials_dir: str, lateness_days: int = 3):
    """The first date that may still change: the latest date seen minus the allowed lateness."""
    latest = spark.read.parquet(partials_dir).agg(F.max("event_date")).first()[0]
    return None if latest is None else latest - timedelta(days=lateness_days)


def compact_daily_activity(spark: SparkSession, partials_dir: str, out_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Write the current table once, partitioned by date, and return it."""
    current_daily_activity(spark, partials_dir, cfg).write.mode("overwrite").partitionBy("event_date").parquet(out_dir)
    return spark.read.parquet(out_dir)
