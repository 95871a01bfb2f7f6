"""Drop the boilerplate lines of each site: those that a large share of its pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Well below the rate of the boilerplate it is meant for, so that chance does not decide which sites lose a line.
BOILERPLATE_RATIO = 0.05
LEAST_TEXTS = 2
#: The pages of every site are cleaned in this many parts, so that a large site has several tasks.
PARTS = 64


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = BOILERPLATE_RATIO, least_texts: int = LEAST_TEXTS
) -> DataFrame:
    """Per site, the lines on more than `ratio` of its pages: site, line_hash, n_pages, site_pages.

    One rule holds for sites of any size. A line must also stand in `least_texts` different
    texts, so a page does not lose its own lines for being copied; on a site of fewer than
    `least_texts` / `ratio` pages, lines that so many texts share go. A page counts a line
    once. Lines are known by their 64-bit hash.
    """
    hashes = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), lambda line: F.xxhash64(line)))
    pages = docs.select(F.col(site_col).alias("site"), hashes.alias("lines")).where("site IS NOT NULL AND lines IS NOT NULL")
    texts = pages.groupBy("site", "lines").agg(F.count("*").alias("copies"))
    totals = texts.groupBy("site").agg(F.sum("copies").alias("site_pages"))
    lines = texts.select("site", "copies", F.explode("lines").alias("line_hash"))
    counts = lines.groupBy("site", "line_hash").agg(F.sum("copies").alias("n_pages"), F.count("*").alias("n_texts")).where(F.col("n_texts") >= least_texts)
    return counts.drop("n_texts").join(totals, "site").where(F.col("n_pages") > ratio * F.col("site_pages"))


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = BOILERPLATE_RATIO, least_texts: int = LEAST_TEXTS
) -> DataFrame:
    """All rows and columns of docs with the boilerplate lines of their site removed from text_col.

    Two columns follow: `n_lines` and `n_dropped`; they replace columns of these names. Texts
    of rows without a site and null texts are left alone (a null text has no lines). A page
    of boilerplate alone keeps an empty text. A site has at most (mean lines on a page /
    ratio) boilerplate lines, so each site's list is small however many pages it has. Pages
    are dealt into PARTS by a hash of the row, and each part gets its site's list; rows
    without a site are dealt by their hash alone.
    """
    found = boilerplate_lines(docs, site_col, text_col, ratio, least_texts)
    by_site = found.groupBy("site").agg(F.collect_set("line_hash").alias("boilerplate"))
    lists = by_site.select("site", "boilerplate", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))

    hashed = F.xxhash64(*(F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()))
    carried = docs.select(F.struct("*").alias("doc"), F.col(f"`{site_col}`").alias("site"), hashed.alias("hash"))
    dealt = carried.select("doc", "site", F.when(F.col("site").isNull(), F.col("hash")).otherwise(F.pmod("hash", F.lit(PARTS))).alias("part"))
    joined = dealt.join(lists, ["site", "part"], "left")
    split = joined.select("doc", "boilerplate", F.split(F.col(f"doc.`{text_col}`"), "\n").alias("lines"))
    remains = F.filter("lines", lambda line: ~F.array_contains("boilerplate", F.xxhash64(line)))
    kept = split.select("doc", "lines", F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(remains).alias("kept"))
    own = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines, n_kept = (F.when(F.col(c).isNull(), 0).otherwise(F.size(c)) for c in ("lines", "kept"))
    return kept.select(*own, n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
