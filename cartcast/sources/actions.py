"""The action log: reading the monthly exports and writing the clean, date-partitioned log.

Each monthly export is read on its own, with an explicit schema, binding columns
by name (the exports disagree on column order, and the February export stores
user ids as floats).  Rows that lack a user or a time cannot be placed in any
window; they are set aside in a quarantine together with the name of the table
they came from, so that the clean log plus the quarantine accounts for every
input row.  Repeated rows are real log rows and are never removed.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names of the monthly action exports, in month order.
ACTION_EXPORTS = ("actions_2016_02", "actions_2016_03", "actions_2016_04")

ACTION_COLUMNS = ("user_id", "sku_id", "time", "type", "cate")

# Accepted physical types per column.  The first is the type of the clean log.
_ACCEPTED_TYPES: dict[str, tuple[T.DataType, ...]] = {
    "user_id": (T.LongType(), T.DoubleType(), T.IntegerType(), T.DecimalType(20, 1), T.StringType()),
    "sku_id": (T.LongType(), T.IntegerType()),
    "time": (T.TimestampNTZType(), T.TimestampType()),
    "type": (T.IntegerType(), T.LongType(), T.ShortType()),
    "cate": (T.IntegerType(), T.LongType(), T.ShortType()),
}

CLEAN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("cate", T.IntegerType()),
    ]
)

PARTITIONED_LOG_SCHEMA = T.StructType(CLEAN_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


class SchemaMismatchError(ValueError):
    """An input table lacks a required column or stores one with an unexpected type."""


def export_paths(data_dir: str, names: Sequence[str] = ACTION_EXPORTS) -> dict[str, str]:
    """Paths of the monthly exports stored as `<data_dir>/<name>.parquet`."""
    return {name: os.path.join(data_dir, f"{name}.parquet") for name in names}


def _type_ok(found: T.DataType, accepted: tuple[T.DataType, ...]) -> bool:
    return any(found == a or (isinstance(a, T.DecimalType) and isinstance(found, T.DecimalType)) for a in accepted)


def validate_action_schema(schema: T.StructType, source: str) -> T.StructType:
    """Check the columns of one export and return the explicit schema to read it with."""
    by_name = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in ACTION_COLUMNS if c not in by_name]
    if missing:
        raise SchemaMismatchError(f"{source}: missing columns {missing}")
    wrong = {
        c: by_name[c].simpleString() for c in ACTION_COLUMNS if not _type_ok(by_name[c], _ACCEPTED_TYPES[c])
    }
    if wrong:
        raise SchemaMismatchError(f"{source}: unexpected column types {wrong}")
    return T.StructType([T.StructField(c, by_name[c]) for c in ACTION_COLUMNS])


def whole_number_id(col: Column, dtype: T.DataType) -> Column:
    """A user id as bigint.  Float-formatted ids (`200123.0`) map to the same integer;
    an id with a fractional part or that is no number is invalid and becomes NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return col.cast("bigint")
    as_decimal = col if isinstance(dtype, T.DoubleType) else col.try_cast("decimal(38,6)")
    return F.when(as_decimal == F.floor(as_decimal), F.floor(as_decimal).cast("bigint"))


def read_action_export(spark: SparkSession, path: str | list[str], source: str, fmt: str = "parquet") -> DataFrame:
    """Read one export (a path, or the paths of its files) by column name with an explicit, validated schema.

    Returns the five log columns, typed as in the clean log, plus `source` and
    `invalid_user_id` (true when a present id is not a whole number).
    """
    if fmt == "csv":
        # CSV binds by position, so the explicit schema is laid out in the
        # header's order; enforceSchema=False makes Spark verify the header.
        declared = {
            "user_id": T.StringType(), "sku_id": T.LongType(), "time": T.TimestampNTZType(),
            "type": T.IntegerType(), "cate": T.IntegerType(),
        }
        header = spark.read.option("header", True).csv(path).columns
        missing = [c for c in ACTION_COLUMNS if c not in header]
        if missing:
            raise SchemaMismatchError(f"{source}: missing columns {missing}")
        schema = T.StructType([T.StructField(c, declared.get(c, T.StringType())) for c in header])
        raw = spark.read.schema(schema).options(header=True, enforceSchema=False).csv(path)
    else:
        schema = validate_action_schema(spark.read.format(fmt).load(path).schema, source)
        raw = spark.read.schema(schema).format(fmt).load(path)
    id_type = schema["user_id"].dataType
    user_id = whole_number_id(F.col("user_id"), id_type)
    return raw.select(
        user_id.alias("user_id"),
        F.col("sku_id").cast("bigint").alias("sku_id"),
        F.col("time").cast("timestamp_ntz").alias("time"),
        F.col("type").cast("int").alias("type"),
        F.col("cate").cast("int").alias("cate"),
        F.lit(source).alias("source"),
        (F.col("user_id").isNotNull() & user_id.isNull()).alias("invalid_user_id"),
    )


def read_action_exports(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """All exports united by column name, with `source` and `invalid_user_id`."""
    frames = [read_action_export(spark, p, name, fmt) for name, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _valid() -> Column:
    return F.col("user_id").isNotNull() & F.col("time").isNotNull()


def clean_rows(exports: DataFrame) -> DataFrame:
    """Rows that can be placed in a window: a whole-number user id and a time."""
    return exports.where(_valid()).select(*ACTION_COLUMNS)


def quarantined_rows(exports: DataFrame) -> DataFrame:
    """Rows set aside, with their source table and the reason."""
    reason = (
        F.when(F.col("invalid_user_id"), F.lit("invalid user_id"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .otherwise(F.lit("missing time"))
    )
    return exports.where(~_valid()).select(*ACTION_COLUMNS, "source", reason.alias("reason"))


def load_action_log(spark: SparkSession, data_dir: str, names: Sequence[str] = ACTION_EXPORTS) -> DataFrame:
    """The clean action log read straight from the monthly exports in `data_dir`."""
    return clean_rows(read_action_exports(spark, export_paths(data_dir, names)))


def with_event_date(log: DataFrame) -> DataFrame:
    return log.withColumn("event_date", F.to_date("time"))


def ingest_action_log(
    spark: SparkSession,
    paths: Mapping[str, str],
    log_dir: str,
    quarantine_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the clean log partitioned by event date, and the quarantine beside it.

    The partition column lets every later job prune to the dates its windows
    need.  Rows keep their own date whatever export they arrived in.  Returns
    the written log, read back.
    """
    exports = read_action_exports(spark, paths, fmt)
    (
        with_event_date(clean_rows(exports))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(log_dir)
    )
    quarantined_rows(exports).write.mode("overwrite").parquet(quarantine_dir)
    return read_clean_log(spark, log_dir)


def read_clean_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The date-partitioned clean log written by `ingest_action_log` or the streaming ingest."""
    return spark.read.schema(PARTITIONED_LOG_SCHEMA).parquet(log_dir)


SCOPED_LOG_SCHEMA = "user_id bigint, sku_id bigint, time timestamp_ntz, type int, event_date date"


def materialize_scope(log: DataFrame, out_dir: str, scope_category: int = 8) -> DataFrame:
    """Store the target category's events once, without the category, partitioned by date.

    Later in-scope slices read this table and prune to the dates they need.
    Returns the stored table, read back.
    """
    scoped = with_event_date(log.where(F.col("cate") == F.lit(scope_category))).drop("cate")
    scoped.write.mode("overwrite").partitionBy("event_date").parquet(out_dir)
    return log.sparkSession.read.schema(SCOPED_LOG_SCHEMA).parquet(out_dir)
