"""Find passages of evaluation benchmarks in documents, with DataFrame expressions only.

Documents are compared in windows as long as the benchmark item, in words. A window that
shares no shingle with any item cannot be similar to one, so windows are laid only where a
shared shingle lines up with its place in the item. Every window gets a 64-bit SimHash of
its words. Fingerprints are indexed in five blocks: if two differ in at most 19 bits, one
of their blocks differs in at most 3, and items are filed under all such values of each
block, so an equality join finds every pair within the radius. Candidates are then verified
by the exact similarity of their shingles, each weighted by how often it occurs.

An item too short for a shingle is one shingle of all its words, which a window of its
length either equals or not, so such items are found by an equality join alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 fingerprints differ in about 10 bits of 64, in more than 19 about once in a thousand.
RADIUS = 19
BLOCK_BITS, BLOCKS = 13, 5


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(words: str) -> Column:
    """Fingerprints of all shingles of an array column, in order; it must be a plain column."""
    at = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), at)).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: str) -> Column:
    """64 bits: each is set if most of the hashed features have it set."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(aggregate({hashes}, 0, (sum, h) -> sum + 2 * cast(shiftright(h, b) & 1 AS int) - 1) > 0, shiftleft(1L, b), 0L))"
    )


def weighted_similarity(a: str, b: str) -> Column:
    """Shared shingles over all shingles, repeats counted (the sum of least counts over that of greatest)."""
    shared = f"aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def _short_leaks(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where documents hold items of fewer words than a shingle: doc, item, start, length, similarity; None without such items."""
    short = items.select("item", F.size("item_words").alias("length"), F.xxhash64("item_words").alias("run")).where(F.col("length").between(1, SHINGLE_WORDS - 1)).distinct()
    lengths = [r.length for r in short.select("length").distinct().collect()]
    if not lengths:
        return None
    runs = lambda n: F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: F.struct(i.alias("start"), F.lit(n).alias("length"), F.xxhash64(F.slice("words", i + 1, n)).alias("run")))
    laid = F.concat(*(F.when(F.size("words") >= n, runs(n)).otherwise(F.array()) for n in lengths))
    return texts.select("doc", F.inline(laid)).join(short, ["length", "run"]).select("doc", "item", "start", "length", F.lit(1.0).alias("similarity"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Benchmark items in documents: id_col, item_col, similarity, first_word, n_words.

    One row for each document and item, with the best window: where it starts and how many
    words it has. Words are letters and digits in lower case, so punctuation and case do not
    matter. Items of fewer than five words are found where all their words stand in a row;
    texts without a word hold nothing and are in nothing. Rows that repeat an id are one document. A document shorter than an item
    is one window.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("item_words"))
    texts = docs.select(F.col(id_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
    short = _short_leaks(texts, items)
    items = items.where(F.size("item_words") >= SHINGLE_WORDS).select("item", F.size("item_words").alias("length"), F.transform("item_words", lambda w: F.xxhash64(w)).alias("hashes"), _shingles("item_words").alias("item_shingles"))
    items = items.distinct()
    texts = texts.where(F.size("words") >= SHINGLE_WORDS)

    places = items.select("length", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    shingles = texts.select("doc", F.size("words").alias("n"), F.posexplode(_shingles("words")).alias("at", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("length")))
    laid = shingles.join(places, "shingle").select("doc", "length", start.alias("start")).distinct()

    windows = laid.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("windows")).join(texts, "doc")
    windows = windows.select("doc", "words", F.explode("windows").alias("w")).select("doc", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.length")).alias("window"))
    windows = windows.select("doc", "start", "length", F.transform("window", lambda w: F.xxhash64(w)).alias("hashes"), _shingles("window").alias("shingles"))
    windows = windows.select("doc", "start", "length", "shingles", simhash("hashes").alias("bits"))

    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    value = F.expr(f"cast(shiftrightunsigned(bits, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} AS int)")
    near = F.expr(f"filter(sequence(0, {(1 << BLOCK_BITS) - 1}), mask -> bit_count(mask) <= {RADIUS // BLOCKS})")
    filed = items.select("item", "length", "item_shingles", simhash("hashes").alias("bits")).select("*", blocks)
    filed = filed.select("item", "length", F.col("bits").alias("item_bits"), "block", F.explode(F.transform(near, lambda mask: mask.bitwiseXOR(value))).alias("value"))
    asked = windows.select("doc", "start", "length", "bits", blocks).withColumn("value", value)
    close = asked.join(filed, ["length", "block", "value"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    close = close.select("doc", "start", "length", "item").distinct()

    judged = close.join(windows, ["doc", "start", "length"]).join(items.select("item", "length", "item_shingles"), ["item", "length"])
    judged = judged.select("doc", "item", "start", "length", weighted_similarity("shingles", "item_shingles").alias("similarity")).where(F.col("similarity") >= similarity)
    judged = judged if short is None else judged.unionByName(short)
    best = judged.groupBy("doc", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.back")).alias("first_word"), F.col("best.length").alias("n_words"))
