"""Load action exports delivered as CSV, without losing good lines to bad ones."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.sources.actions import ACTION_COLUMNS, CLEAN_LOG_SCHEMA, SchemaMismatchError, whole_number_id, with_event_date

_BAD = "_bad_line"
_KINDS = {"sku_id": "bigint", "time": "timestamp_ntz", "type": "int", "cate": "int"}


def read_csv_lines(spark: SparkSession, path: str, source: str) -> DataFrame:
    """One row per data line of an export: source, the log's columns, rejected, line.

    Columns are bound by the header, which every file of the export repeats. A line is
    rejected if it has no whole-number user id or no time; `line` keeps its text. In a line
    with too few or too many fields, or with an item, type or category that is no number,
    no field can be trusted: all are NULL, so it is rejected too. Blank lines are no data.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    first = lines.first()
    names = next(csv.reader([first["value"]])) if first else []
    if missing := [c for c in ACTION_COLUMNS if c not in names]:
        raise SchemaMismatchError(f"{source}: missing columns {missing}")
    schema = ", ".join(f"`{name}` string" for name in [*names, _BAD])
    fields = F.from_csv("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD})
    # As a generator the parser runs once for each line, however often its fields are used below.
    texts = lines.where(F.col("value") != first["value"]).select(F.col("value").alias("line"), F.inline(F.array(fields)))
    values = {"user_id": whole_number_id(F.col("user_id"), T.StringType())} | {c: F.col(c).try_cast(kind) for c, kind in _KINDS.items()}
    sound = F.col(_BAD).isNull()
    for c in ("sku_id", "type", "cate"):
        sound &= F.col(c).isNull() | values[c].isNotNull()
    rows = texts.select("line", *(F.when(sound, values[c]).alias(c) for c in ACTION_COLUMNS))
    rejected = F.col("user_id").isNull() | F.col("time").isNull()
    return rows.select(F.lit(source).alias("source"), "user_id", "sku_id", "time", "type", "cate", rejected.alias("rejected"), "line")


def load_csv_exports(spark: SparkSession, paths: Mapping[str, str], log_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the accepted lines as the clean log and the others, with their text, as the quarantine.

    The log is partitioned by event date like that of `ingest_action_log`, so every job can
    read either; it also names each row's export. Returns one row per data line of all exports,
    repeated lines included, from the two tables, so no line is parsed for it again.
    """
    rows = reduce(DataFrame.unionByName, (read_csv_lines(spark, path, name) for name, path in paths.items()))
    accepted = with_event_date(rows.where("NOT rejected").select("source", *ACTION_COLUMNS))
    accepted.write.mode("overwrite").partitionBy("event_date").parquet(log_dir)
    rows.where("rejected").drop("rejected").write.mode("overwrite").parquet(quarantine_dir)
    columns = f"source string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_LOG_SCHEMA)}"
    stored = (
        spark.read.schema(columns).parquet(path).select("source", *ACTION_COLUMNS, F.lit(rejected).alias("rejected"))
        for path, rejected in ((log_dir, False), (quarantine_dir, True))
    )
    return reduce(DataFrame.unionByName, stored)
