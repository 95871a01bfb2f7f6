"""Deliveries of the live feed give the same actions in any order, split or repetition."""

from __future__ import annotations

import os

from cartcast.sources.live_feed import live_actions, merge_delivery
from tests.compare import spark_rows


def test_deliveries_in_any_order_and_again(spark, sf_small, scratch_dir):
    feed = spark.read.parquet(os.path.join(sf_small, "live_actions.parquet"))
    whole, parts = (os.path.join(scratch_dir, d) for d in ("whole", "parts"))
    merge_delivery(feed, whole)
    middle = feed.agg({"arrival": "avg"}).first()[0]
    for delivery in (feed.where("arrival % 3 = 1"), feed.where(f"arrival < {middle}"), feed.where("false"), feed, feed.where("arrival % 2 = 0")):
        merge_delivery(delivery, parts)
    assert spark_rows(live_actions(spark, parts)) == spark_rows(live_actions(spark, whole))
    assert live_actions(spark, parts).agg({"loggings": "sum"}).first()[0] == feed.count()
