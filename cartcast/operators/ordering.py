"""Positions and running sums over a whole table, computed by many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sums(table: DataFrame, order: Sequence[Column | str], sums: dict[str, str]) -> DataFrame:
    """The table with, for each `name: column` of `sums`, the sum of the column up to and with each row.

    Rows are dealt into ranges of `order`, which must tell all rows apart; each task sums
    its own range and adds the totals of those before it. Only one row for each range
    reaches the driver. The dealt table is cut from its lineage by a reliable checkpoint,
    as a range dealt again could have other limits.
    """
    dealt = table.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = dealt.groupBy("_range").agg(*(F.sum(column).cast("long").alias(name) for name, column in sums.items())).orderBy("_range").collect()
    before = {name: dict(zip([r["_range"] for r in totals], accumulate((r[name] or 0 for r in totals), initial=0), strict=False)) for name in sums}
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = dealt
    for name, column in sums.items():
        starts = F.create_map(*(F.lit(int(x)).cast("long") for pair in before[name].items() for x in pair)) if totals else F.create_map(F.lit(0).cast("long"), F.lit(0).cast("long"))
        out = out.withColumn(name, F.coalesce(F.sum(column).over(within), F.lit(0)).cast("long") + starts[F.col("_range").cast("long")])
    return out.drop("_range")
