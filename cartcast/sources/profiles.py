"""The user profile table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("user_lv_cd", T.IntegerType()),
    ]
)


class ProfileKeyError(ValueError):
    """The profile table has a NULL or repeated user_id."""


def profiles_path(data_dir: str) -> str:
    return os.path.join(data_dir, "users.parquet")


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = "GBK") -> DataFrame:
    """Read profiles with an explicit schema, by column name.

    Age-band text is kept exactly as stored.  CSV exports of the profile table
    are GBK-encoded; Spark 4 accepts that charset only with
    `spark.sql.legacy.javaCharsets=true` set on the session.
    """
    if fmt == "csv":
        return spark.read.schema(PROFILE_SCHEMA).options(header=True, enforceSchema=False, encoding=encoding).csv(path)
    return spark.read.format(fmt).load(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields]
    )


def check_profile_key(profiles: DataFrame) -> None:
    """Raise ProfileKeyError when any user_id is NULL or occurs twice."""
    bad = (
        profiles.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("user_id").isNull() | (F.col("n") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{r['user_id']} x{r['n']}" for r in bad)
        raise ProfileKeyError(f"user_id must be unique and non-NULL; offending keys: {shown}")


def ingest_user_profiles(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Check the key of the profile table, then write it; nothing is written on failure."""
    profiles = read_profiles(spark, path, fmt)
    check_profile_key(profiles)
    profiles.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(PROFILE_SCHEMA).parquet(out_dir)
