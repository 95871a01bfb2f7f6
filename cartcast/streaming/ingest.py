"""Streaming ingest of arriving action exports into the clean, date-partitioned log.

Exports land in a landing folder, each as one file or as a folder of part files.  Their physical schemas differ (one
month stores user ids as floats), so no single streaming schema can read them
all.  The stream therefore tracks *which files arrived* (a `binaryFile` source
that selects only the path, so file contents are never loaded by it), and each
micro-batch reads its new files by column name with the same validated reader as
the batch ingest.

Exactly once: every micro-batch writes into its own `batch=<id>` folder with
overwrite.  After a stop or crash, Structured Streaming replays the unfinished
batch with the same files and the same id, which replaces that folder instead
of appending to it; finished batches are never replayed (the checkpoint records
them).  Readers see the union of all batch folders, partitioned by event date.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartcast.sources.actions import (
    PARTITIONED_LOG_SCHEMA,
    clean_rows,
    quarantined_rows,
    read_action_export,
    with_event_date,
)

#: Files of one micro-batch at most; the others follow in the next ones.
MAX_FILES = 1000


def arriving_files(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths of files arriving in `landing_dir` (a folder or a glob pattern) or in folders below it."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select("path")


def source_name(path: str) -> str:
    """The export a file belongs to: its file name without the extension."""
    name = os.path.basename(path.rstrip("/"))
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def export_path(path: str) -> str:
    """The export a data file belongs to: the file itself, or the `.parquet` folder that holds it."""
    folder = os.path.dirname(path)
    return folder if folder.endswith(".parquet") else path


def new_exports(batch: DataFrame) -> DataFrame | None:
    """The rows of the files listed in one micro-batch, read by name with validated schemas.

    The batch holds file paths only (metadata, bounded by the trigger size).
    """
    paths = sorted(r["path"] for r in batch.select("path").collect())
    if not paths:
        return None
    files: dict[str, list[str]] = {}
    for path in paths:
        files.setdefault(export_path(path), []).append(path)
    frames = [read_action_export(batch.sparkSession, parts, source_name(export)) for export, parts in files.items()]
    return reduce(DataFrame.unionByName, frames)


def batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def start_action_ingest(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Start the ingest stream.  `available_now` processes what has arrived and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        exports = new_exports(batch)
        if exports is None:
            return
        (
            with_event_date(clean_rows(exports))
            .write.mode("overwrite")
            .partitionBy("event_date")
            .parquet(batch_dir(log_dir, batch_id))
        )
        quarantined_rows(exports).write.mode("overwrite").parquet(batch_dir(quarantine_dir, batch_id))

    writer = (
        arriving_files(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The clean log written by the ingest stream, partitioned by event date."""
    schema = T.StructType(PARTITIONED_LOG_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).option("basePath", log_dir).parquet(log_dir).drop("batch")


def read_ingested_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch")
