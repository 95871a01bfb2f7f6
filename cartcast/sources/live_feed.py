"""The live feed: deliveries of logged actions, merged so that each action counts once.

A logging has a number of its own (`arrival`) and the key of its action
(`event_key`).  The store holds every logging once, so deliveries may overlap,
come in any order or be loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOGGING_SCHEMA = "arrival bigint, event_key bigint, user_id bigint, sku_id bigint, time timestamp_ntz, type int, cate int"
VALUES = ("user_id", "sku_id", "time", "type", "cate")


def merge_delivery(delivery: DataFrame, store: str) -> None:
    """Add the loggings of a delivery that the store lacks.

    Only stored loggings within the delivery's range of numbers are read for it.
    """
    spark = delivery.sparkSession
    spark.createDataFrame([], LOGGING_SCHEMA).write.mode("ignore").parquet(store)
    first, last = delivery.agg(F.min("arrival"), F.max("arrival")).first()
    if first is None:
        return
    known = spark.read.schema(LOGGING_SCHEMA).parquet(store).where(F.col("arrival").between(first, last)).select("arrival")
    rows = delivery.to(spark.createDataFrame([], LOGGING_SCHEMA).schema).dropDuplicates(["arrival"])
    rows.join(known, "arrival", "left_anti").write.mode("append").parquet(store)


def live_actions(spark: SparkSession, store: str) -> DataFrame:
    """One row per action: each value from the latest logging that has it, the number of loggings, and whether it is usable.

    An action without a user or a time can't be placed in a window and is not usable.
    """
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("arrival"))).alias(c) for c in VALUES]
    actions = spark.read.schema(LOGGING_SCHEMA).parquet(store).groupBy("event_key").agg(*latest, F.count("*").alias("loggings"))
    return actions.withColumn("usable", F.col("user_id").isNotNull() & F.col("time").isNotNull())
