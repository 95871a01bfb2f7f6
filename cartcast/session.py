"""Session settings the jobs are tuned for.

The library never changes a caller's session.  These are the settings a
deployment should apply when it builds its SparkSession (or in
spark-defaults.conf):

* `spark.sql.codegen.maxFields`: the model tables have about 200 columns, above
  Spark's default limit of 100 fields for whole-stage code generation; raising
  it keeps the steps that read them compiled.
* adaptive execution with skew-join handling and partition coalescing: the
  shuffles are keyed by user, and one account can hold a large share of events.
* `spark.sql.session.timeZone`: event times carry no zone and the jobs use
  zone-less timestamps throughout; UTC keeps any zoned conversion neutral.
* `spark.checkpoint.dir`: a folder shared by the cluster; stored model tables,
  snapshots, models and submissions are written under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS: dict[str, str] = {
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cartcast", master: str | None = None, **extra: str) -> SparkSession:
    """A SparkSession with the recommended settings (and any `extra` ones)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
