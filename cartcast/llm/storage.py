"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartcast.sources.snapshots import workspace_dir


def stored(table: DataFrame) -> DataFrame:
    """The table, written once as Parquet and read back.

    Like a checkpoint it cuts the lineage and outlives executors, but its columns are
    compressed, and later steps read only those they use.
    """
    path = workspace_dir(table.sparkSession, f"table-{uuid.uuid4().hex}")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
