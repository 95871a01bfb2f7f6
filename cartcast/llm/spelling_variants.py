"""Group the spelling variants of a corpus: rare words beside the frequent word they are one edit away from.

The words form a trie whose nodes are prefixes. Search states (word, position, node, edits)
walk down it: the first join spends the one edit and follows the next STEP letters, every
further join follows STEP more, and a state whose node is a whole word has found a
neighbour. Nodes are joined, never held in one place, so the trie may outgrow any machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import slices
from cartcast.llm.letter_runs import lowered_bytes, runs, western_letter
from cartcast.llm.storage import stored

#: Letters that a state follows in one join.
STEP = 8
#: Longer words have their neighbours found by halves, as a trie would hold each of their prefixes.
LONGEST_IN_TRIE = 64
#: A word's form is at least this many times as frequent.
FORM_FACTOR = 10
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: Closes a word on its path through the trie; words hold letters only.
END = "."
_SLICE_BYTES = 16 << 20


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH, drop_one_in: int = 0) -> DataFrame:
    """How often each word of `least_length` letters or more occurs: word, n.

    Words are runs of A-Z (taken as a-z) and U+00C0 to U+00FF. With `drop_one_in` = k, one
    in k words of a document loses a letter, picked by a checksum of the document's id (a
    null id counts as empty) and the word: misspellings at a known rate. Null and empty
    texts have no words. Counts are summed per slice of texts before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            data, limits = lowered_bytes(batch.column(1))
            found, rows = runs(data, limits, western_letter(data))
            sizes = np.diff(np.frombuffer(found.buffers()[1], np.int64))
            long = sizes >= least_length
            found, rows = found.filter(pa.array(long)), rows[long]
            changed: Counter[str] = Counter()
            if drop_one_in:
                starts = np.array([crc32(f"{key}:".encode()) for key in batch.column(0).to_pylist()], np.uint32)[rows]
                sums = np.fromiter(map(crc32, found.to_pylist(), starts.tolist()), np.uint32, len(found))
                hit = sums % drop_one_in == 0
                for word, checksum in zip(found.filter(pa.array(hit)).to_pylist(), sums[hit].tolist(), strict=True):
                    letters = word.decode()
                    at = checksum % len(letters)
                    changed[letters[:at] + letters[at + 1 :]] += 1
                found = found.filter(pa.array(~hit))
            counted = found.value_counts()
            words = pa.concat_arrays([counted.field(0).cast(pa.large_string()), pa.array(list(changed), pa.large_string())])
            numbers = pa.concat_arrays([counted.field(1), pa.array(list(changed.values()), pa.int64())])
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), numbers], ["word", "n"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _cut(text: Column | str, start: Column | int, size: Column | int) -> Column:
    """`size` letters from offset `start`, which counts from 0."""
    return F.substring(text, F.lit(start) + 1 if isinstance(start, int) else start + 1, F.lit(size))


def _neighbours_in_trie(words: DataFrame) -> DataFrame:
    """Links (word, n, near, near_n) between words of bounded length; those by an inserted letter from the shorter word only."""
    paths = words.select("word", "n", F.concat("word", F.lit(END)).alias("path"), F.length("word").alias("size"))
    places = paths.select("*", F.explode(F.sequence(F.lit(0), F.col("size"))).alias("at"))

    # An edge leads from the node path[:at] over any one letter and the STEP after it.
    edge = places.where("at < size").select(
        F.xxhash64("at", _cut("path", F.lit(0), F.col("at")), _cut("path", F.col("at") + 1, STEP)).alias("key"),
        F.col("at").alias("edge_at"),
        _cut("path", F.lit(0), F.col("at") + 1 + STEP).alias("node"),
        F.when(F.col("size") < F.col("at") + 1 + STEP, F.col("n")).alias("near_n"),
    )
    edges = edge.where("near_n IS NOT NULL").unionByName(edge.where("near_n IS NULL").distinct())

    # A state replaces its letter at this place by the edge's (skip = 1) or takes the edge's in before it (skip = 0).
    states = places.select("word", "n", "at", F.explode(F.array(F.lit(0), F.lit(1))).alias("skip")).where("at + skip <= length(word)")
    path = F.concat("word", F.lit(END))
    states = states.withColumn("key", F.xxhash64("at", _cut("word", F.lit(0), F.col("at")), _cut(path, F.col("at") + F.col("skip"), STEP)))
    same = (
        (F.col("at") == F.col("edge_at"))
        & (_cut("node", F.lit(0), F.col("at")) == _cut("word", F.lit(0), F.col("at")))
        & (_cut("node", F.col("at") + 1, STEP) == _cut(path, F.col("at") + F.col("skip"), STEP))
        # Of the places in a run of one letter where the same letter can go in, this leaves the last.
        & (_cut("node", F.col("at"), 1) != _cut(path, F.col("at"), 1))
    )
    spent = states.join(edges, "key").where(same)
    found = stored(spent.select("word", "n", (F.col("at") + F.col("skip") + STEP).alias("position"), "node", "near_n", (F.col("skip") == 0).alias("longer")))

    nodes = paths.select(F.col("path").alias("node"), F.col("n").alias("near_n"))
    deep = paths.where(F.col("size") >= 2 * STEP + 1).select(F.explode(F.transform(F.sequence(F.lit(2 * STEP + 1), F.col("size")), lambda end: _cut("path", F.lit(0), end))).alias("node"))
    nodes = nodes.unionByName(deep.distinct().withColumn("near_n", F.lit(None).cast("long")))
    levels = [found.where("near_n IS NOT NULL")]
    while not (open_states := found.where("near_n IS NULL")).isEmpty():
        ahead = open_states.select("word", "n", (F.col("position") + STEP).alias("position"), F.concat("node", _cut(path, F.col("position"), STEP)).alias("node"), "longer")
        found = stored(ahead.join(nodes, "node"))
        levels.append(found.where("near_n IS NOT NULL"))
    links = levels[0]
    for level in levels[1:]:
        links = links.unionByName(level)
    return links.select("word", "n", F.expr(f"substring(node, 1, length(node) - {len(END)})").alias("near"), "near_n", "longer")


def _neighbours_by_halves(words: DataFrame) -> DataFrame:
    """The same links where a word is too long for the trie: one edit leaves the first or the last half of both words alike."""
    size = F.length("word")
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>"))
    rows = words.where(size >= LONGEST_IN_TRIE).select("word", "n", F.explode(halves).alias("half"))
    ends = F.array(F.xxhash64(F.lit(0), "half", F.expr("substring(word, 1, half)")), F.xxhash64(F.lit(1), "half", F.expr("right(word, half)")))
    keyed = rows.select("word", "n", F.explode(ends).alias("key"))
    others = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    grown = F.length("near") - F.length("word")
    pairs = keyed.join(others, "key").where((F.greatest(F.length("word"), F.length("near")) > LONGEST_IN_TRIE) & grown.isin(0, 1))
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n", (grown == 1).alias("longer")).distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both directions: word, n, near, near_n.

    `words` has distinct values `word`, of letters only, with their counts `n`.
    """
    short, long = words.where(F.length("word") <= LONGEST_IN_TRIE), words.where(F.length("word") >= LONGEST_IN_TRIE)
    links = _neighbours_in_trie(short).unionByName(_neighbours_by_halves(long))
    back = links.where("longer").select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return links.drop("longer").unionByName(back)


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms that starts at each word ends: word, root.

    Every round doubles the steps taken; a form is FORM_FACTOR times as frequent as its
    word, so chains are short and never close.
    """
    hops = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not hops.where("open").isEmpty():
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = hops.join(ahead, "root", "left")
        hops = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")))
    return hops.drop("open")


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with the frequent spelling it is a variant of: word, n, n_near, form, form_n, root.

    `words` is as for `near_words`. `form` is the near word with the largest count, the
    first in code-point order among equals, if it is FORM_FACTOR times as frequent as the
    word, else null; `root` is the end of the chain of forms, the word itself without one.
    `n_near` counts the near words. No words give no rows.
    """
    words = stored(words.select("word", "n"))
    links = near_words(words)
    counts = links.groupBy("word").agg(F.count("*").alias("n_near"))
    frequent = links.where(F.col("near_n") >= FORM_FACTOR * F.col("n"))
    best = frequent.groupBy("word").agg(F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    forms = stored(best.select("word", "best.form", (-F.col("best.rank")).alias("form_n")))
    joined = words.join(counts, "word", "left").join(forms.join(_roots(forms), "word"), "word", "left")
    return joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
