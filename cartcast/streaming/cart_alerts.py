"""Alerts on items left in the cart, written while the exports stream in.

An item put in the cart gives an alert a day later unless the user has bought it,
removed it or put it in again by then.  Rows may be three days late, so an alert is
due once the log has moved three days past it.  Each micro-batch stores its cart
events and the latest time it has seen, then writes the alerts that have fallen due
since the batch before.  All three go into the batch's own folder, which a replay
replaces: no alert is repeated or withdrawn, whatever the stops and restarts.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from cartcast.config import DEFAULT, Config
from cartcast.sources.actions import clean_rows, with_event_date
from cartcast.streaming.ingest import MAX_FILES, arriving_files, batch_dir, new_exports

CART, REMOVE = 2, 3
PATIENCE = timedelta(days=1)
LATENESS = timedelta(days=3)
EVENT_SCHEMA = "user_id bigint, sku_id bigint, time timestamp_ntz, type int, batch bigint, event_date date"
ALERT_SCHEMA = "user_id bigint, sku_id bigint, cart_time timestamp_ntz, alert_time timestamp_ntz"


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Carts without another cart event of that user and item in the day from them: user_id, sku_id, cart_time, alert_time."""
    moments = events.groupBy("user_id", "sku_id", "time").agg(F.bool_and(F.col("type") == CART).alias("only_carted"))
    following = F.lead("time").over(Window.partitionBy("user_id", "sku_id").orderBy("time"))
    alert_time = F.col("time") + F.lit(PATIENCE)
    found = moments.select("*", following.alias("next"), alert_time.alias("alert_time"))
    found = found.where("only_carted AND (next IS NULL OR next >= alert_time)")
    return found.select("user_id", "sku_id", F.col("time").alias("cart_time"), "alert_time")


def start_cart_alerts(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    cfg: Config = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Start the alert stream; events, latest times and alerts go under `store_dir`."""
    events_dir, times_dir, alerts_dir = (os.path.join(store_dir, d) for d in ("events", "times", "alerts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        exports = new_exports(batch)
        if exports is None:
            return
        own = batch.sparkSession
        log = clean_rows(exports)
        carts = log.where((F.col("cate") == cfg.scope_category) & F.col("type").isin(CART, REMOVE, cfg.purchase_type) & F.col("sku_id").isNotNull())
        with_event_date(carts.drop("cate")).write.mode("overwrite").partitionBy("event_date").parquet(batch_dir(events_dir, batch_id))
        log.agg(F.max("time").alias("latest")).write.mode("overwrite").parquet(batch_dir(times_dir, batch_id))

        times = own.read.schema("latest timestamp_ntz, batch bigint").parquet(times_dir)
        before, now = times.agg(F.max(F.when(F.col("batch") < batch_id, F.col("latest"))), F.max("latest")).first()
        events = own.read.schema(EVENT_SCHEMA).parquet(events_dir)
        due = F.lit(False)
        if now is not None:
            settled = now - LATENESS
            events = events.where((F.col("time") < F.lit(settled)) & (F.col("event_date") <= F.lit(settled.date())))
            due = F.col("alert_time") <= F.lit(settled)
        if before is not None:
            start = before - LATENESS - PATIENCE
            events = events.where((F.col("time") > F.lit(start)) & (F.col("event_date") >= F.lit(start.date())))
        abandoned_carts(events).where(due).write.mode("overwrite").parquet(batch_dir(alerts_dir, batch_id))

    writer = (
        arriving_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cart_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(store_dir, "alerts")).drop("batch")
