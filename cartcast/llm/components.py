"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node on an edge: node, component (its smallest node).

    `edges` has the integer columns `a` and `b`; loops, repeats and either direction are
    fine, nulls are passed over. Each step hangs the larger neighbours of every node on the
    smallest one around it, then the smaller ones, until each component is a star; the
    number of steps grows with the logarithm of the graph. Steps are cut by reliable
    checkpoints, and neither nodes nor edges reach the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a IS NOT NULL AND b IS NOT NULL AND u != v")
    links, before = links.distinct().checkpoint(), (0, None)
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.unionByName(root.withColumnRenamed("m", "v")).distinct().checkpoint()
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every row of `nodes` (a column `node` first) with its component; nodes without an edge are their own."""
    found = connected_components(edges)
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
