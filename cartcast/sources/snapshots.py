"""Snapshots: derived tables stored per time window.

A snapshot table is partitioned by a window column.  Writing a window replaces
only that window's partition (dynamic partition overwrite), so a rerun of one
window leaves the others untouched, and a later job reloads a window by
partition pruning instead of recomputing it.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (`spark.checkpoint.dir`)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(base, *parts)


def write_snapshot(df: DataFrame, path: str, partition_cols: list[str] | str) -> None:
    """Write `df` into the snapshot at `path`, replacing only the partitions it holds."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_window(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one window of the snapshot at `path` by `df`; without rows the window becomes empty."""
    folder = f"{column}={quote(value, safe=' ')}"
    df.drop(column).write.mode("overwrite").parquet(os.path.join(path, folder))


def read_snapshot(spark: SparkSession, path: str, schema=None, **equals) -> DataFrame:
    """Read a snapshot, optionally keeping only the partitions whose columns equal `equals`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for col, value in equals.items():
        df = df.where(F.col(col) == F.lit(value))
    return df
