"""Audit how far the vocabulary of each source lies from that of its language and of the language's other sources.

Terms that occur equally often in both of two places contribute the same amount, so terms
are first counted into cells (count here, count there), and the arithmetic runs once a
cell. The terms themselves come back only for the cells that reach the report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.batches import slices
from cartcast.llm.letter_runs import any_letter, lowered_bytes, runs
from cartcast.llm.storage import stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole parts of a thousand million.
SCALE = 1_000_000_000
_SLICE_BYTES = 32 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """How often, and in how many documents, each source of each language has a term: lang, source, term, n, docs.

    `docs` has the columns `text`, `lang` and `source`, without nulls. Terms are runs of
    A-Z (taken as a-z) and all characters beyond ASCII. Counts are those of slices of
    texts: a source and term can have several rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            data, limits = lowered_bytes(batch.column(0))
            found, rows = runs(data, limits, any_letter(data))
            terms = found.dictionary_encode()
            n_terms = max(len(terms.dictionary), 1)
            langs, sources = (batch.column(i).dictionary_encode() for i in (1, 2))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            in_document, times = np.unique(rows * n_terms + terms.indices.to_numpy(), return_counts=True)
            document, term = np.divmod(in_document, n_terms)
            cells, cell = np.unique(group[document] * n_terms + term, return_inverse=True)
            place, term = np.divmod(cells, n_terms)
            lang, source = np.divmod(place, max(len(sources.dictionary), 1))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang)),
                    sources.dictionary.take(pa.array(source)),
                    terms.dictionary.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()),
                    pa.array(np.bincount(cell, times, len(cells)).astype(np.int64)),
                    pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    return docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), in decimals, as the product outgrows 64 bits."""
    whole = [(c if isinstance(c, Column) else F.col(c)).cast("decimal(19,0)") for c in (count, total, terms)]
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (whole[0] + 1), whole[1] + whole[2])


def _distance(p: Column | str, q: Column | str) -> Column:
    p, q = (c if isinstance(c, Column) else F.col(c) for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance of each source from every other of its language: lang, source, item, value.

    Terms that the same sources have equally often are one row, with their number `m`. The
    value sums over all kept terms: it starts as if neither source had any, is corrected by
    the counts of each alone, then by those of terms that both have.
    """
    alike = stored(kept.groupBy("lang", "sources").agg(F.count("*").alias("m")))
    here = sizes.select("lang", "source", "total", "terms", _share(F.lit(0), "total", "terms").alias("p0"))
    there = here.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("p0").alias("q0"))
    none = _distance("p0", "q0")
    base = here.join(there, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * none).alias("value"))

    alone = alike.select("lang", "m", F.inline("sources")).groupBy("lang", "source", "n").agg(F.sum("m").alias("m"))
    first = alone.join(here, ["lang", "source"]).join(there, "lang").where("source != item")
    first = first.withColumn("value", F.col("m") * (_distance(_share("n", "total", "terms"), "q0") - none))
    second = alone.withColumnRenamed("source", "item").join(there, ["lang", "item"]).join(here, "lang").where("source != item")
    second = second.withColumn("value", F.col("m") * (_distance("p0", _share("n", "item_total", "terms")) - none))

    one = alike.select("lang", "m", "sources", F.posexplode("sources").alias("i", "a"))
    two = one.select("lang", "m", "a", F.explode(F.slice("sources", F.col("i") + 2, F.size("sources"))).alias("b"))
    cells = two.groupBy("lang", F.col("a.source").alias("source"), F.col("a.n").alias("n"), F.col("b.source").alias("item"), F.col("b.n").alias("item_n")).agg(F.sum("m").alias("m"))
    turned = cells.select("lang", F.col("item").alias("source"), F.col("item_n").alias("n"), F.col("source").alias("item"), F.col("n").alias("item_n"), "m")
    both = cells.unionByName(turned).join(here, ["lang", "source"]).join(there, ["lang", "item"])
    both = both.withColumn("p", _share("n", "total", "terms")).withColumn("q", _share("item_n", "item_total", "terms"))
    both = both.withColumn("value", F.col("m") * (_distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + none))

    parts = base
    for part in (first, second, both):
        parts = parts.unionByName(part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _above_language(kept: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The `top` terms that each source has more often than its language: lang, source, item, value, rank."""
    terms = kept.select("lang", "term", "lang_n", F.inline("sources"))
    cells = terms.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("m")).join(sizes, ["lang", "source"])
    cells = cells.withColumn("p", _share("n", "total", "terms")).withColumn("q", _share("lang_n", "lang_total", "terms"))
    cells = cells.where("p > q").select("lang", "source", "n", "lang_n", "m", _distance("p", "q").alias("value"))

    # Each value has a term at least, so those beyond the first `top` values cannot be reached.
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    values = values.withColumn("place", F.row_number().over(group)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("m").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("m"))
    reached = cells.drop("m").join(values.where(F.col("before") < top).drop("m", "place"), ["lang", "source", "value"])

    within = Window.partitionBy("lang", "source", "value").orderBy("term")
    found = terms.join(reached, ["lang", "source", "n", "lang_n"]).withColumn("place", F.row_number().over(within)).where(F.col("place") <= top)
    rank = (F.col("before") + F.col("place")).cast("int")
    return found.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).where(F.col("rank") <= top)


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Where the words of each source differ from those of its language: lang, source, part, item, value, rank.

    Each language keeps the terms in `least_documents` of its documents or more. Part `pair`
    ranks the other sources of the language by their distance, part `term` the `top` terms
    that the source has more often than the language. Equal values rank by item, in the
    order of its bytes. Null texts, languages and sources count as empty; a source without
    terms still has its pairs, and a language that keeps no term has distances of 0. Rows
    that are repeated count as often; other columns are not read. The first part has a row
    for every two sources of a language, so its size is that of its result.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = term_counts(filled).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
    kept = stored(by_term.where(F.col("docs") >= least_documents).drop("docs"))

    totals = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sizes = stored(sizes.na.fill(0))

    some = sizes.where("terms > 0")
    other = sizes.select("lang", F.col("source").alias("item"))
    without = sizes.where("terms = 0").join(other, "lang").where("source != item").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _between_sources(kept, some).unionByName(without).withColumn("rank", F.row_number().over(order))
    terms = _above_language(kept, some, top)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))
