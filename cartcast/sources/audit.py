"""Check the action exports before they are used."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.sources.actions import ACTION_COLUMNS, read_action_exports


def audit_exports(spark: SparkSession, paths: Mapping[str, str], profiles: DataFrame, fmt: str = "parquet") -> DataFrame:
    """One row per export: rows, usable rows, missing items, rows of other months, repeated rows, users, users without a profile.

    Exports are named after their month (`actions_2016_02`). Rows are the same if all
    columns are equal, NULL being equal to NULL; a row logged three times adds two to
    `repeated_rows`. Equal rows are counted first, so no hot account meets in one task.
    An empty export has a row of zeros.
    """
    rows = read_action_exports(spark, paths, fmt)
    different = rows.groupBy("source", "invalid_user_id", *ACTION_COLUMNS).agg(F.count("*").alias("n"))
    usable = F.col("user_id").isNotNull() & F.col("time").isNotNull()
    other_month = F.date_format("time", "yyyy_MM") != F.right("source", F.lit(7))
    counts = different.groupBy("source").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(usable, F.col("n"))).alias("usable_rows"), F.sum(F.when(F.col("sku_id").isNull(), F.col("n"))).alias("missing_items"),
        F.sum(F.when(other_month, F.col("n"))).alias("other_month_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
    )
    known = profiles.select("user_id", F.lit(True).alias("known")).distinct()
    users = rows.where("user_id IS NOT NULL").select("source", "user_id").distinct().join(known, "user_id", "left")
    users = users.groupBy("source").agg(F.count("*").alias("users"), F.count_if(F.col("known").isNull()).alias("users_without_profile"))
    names = spark.createDataFrame([(name,) for name in paths], "source string")
    return names.join(counts, "source", "left").join(users, "source", "left").na.fill(0)
