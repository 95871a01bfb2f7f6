"""Remove long byte strings that occur more than once anywhere in a corpus.

Positions are put into buckets by the bytes that follow them, as a suffix array would be
built by bucket-pointer refinement: buckets of 8 bytes are refined by the bucket 8 bytes
further on, the result by the bucket 16 bytes further on, and so on until the wanted length.
Bucket numbers are 64-bit fingerprints rather than ranks, so that tasks agree on them
without a common sort; positions in the same last bucket start the same string.

Only few positions have to leave their task. The strings that start in a row of positions
are grouped by the smallest 32-byte bucket inside them; equal strings have equal ones. Such
a run of strings travels as one row. Runs that are alone are done. Runs with the same content
are repeats as a whole. Only where runs with the same bucket differ, as at the edge of a
shared passage, are they looked at again, one run for each content: first in shorter runs
of strings that share all but 16 bytes, and what is still open string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import joined_bytes, mixed, packed_texts, slices, unpacked_texts
from cartcast.llm.storage import stored

SPAN_BYTES = 200
_FIRST, _ANCHOR, _EDGE = 8, 32, 16
_SLICE, _PACKED_SLICE = 1_000_000, 300_000


def refined_buckets(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """The bucket of every position by the next bytes, for each of the lengths (over 8, the longest last)."""
    if len(data) < lengths[-1]:
        return [np.empty(0, np.uint64)] * len(lengths)
    joined = lambda bucket, step: mixed(bucket[:-step] * np.uint64(0x9E3779B97F4A7C15) + bucket[step:])
    bucket, size, found = mixed(np.ndarray((len(data) - _FIRST + 1,), "<u8", np.ascontiguousarray(data), strides=(1,))), _FIRST, []
    while len(found) < len(lengths):
        found += [joined(bucket, length - size) for length in lengths if size < length <= 2 * size]
        if len(found) < len(lengths):
            bucket, size = joined(bucket, size), 2 * size
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _runs(data: np.ndarray, limits: np.ndarray, anchor: int, length: int) -> tuple[np.ndarray, ...]:
    """Rows of strings with the same smallest bucket of `anchor` bytes: that bucket, content, row of the text, start in it, number of strings."""
    anchors, buckets = refined_buckets(data, anchor, length)
    if not len(buckets):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    step = np.zeros(len(data) + 1, np.int64)
    np.add.at(step, limits[:-1], 1)
    np.add.at(step, np.maximum(limits[1:] - length + 1, limits[:-1]), -1)
    inside = np.cumsum(step)[: len(buckets)] > 0  # the string ends in the same text
    least = _least(anchors, length - anchor + 1)[: len(buckets)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    starts = np.flatnonzero(opens)
    if not len(starts):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    counts = np.add.reduceat(inside.astype(np.int64), starts)
    place = np.arange(len(buckets)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(buckets)]))))
    content = np.add.reduceat(np.where(inside, mixed(buckets + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), np.uint64(0)), starts)
    row = np.searchsorted(limits, starts, side="right") - 1
    return least[starts], content, row, starts - limits[row], counts


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _compare_runs(pieces: DataFrame, anchor: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs of strings that are repeated as a whole, and those that are not settled.

    `pieces` (doc, at, asks, text) are parts of documents from byte `at` on; no string is in
    two of them, and those that do not ask only serve as the other copy. Returns
    (doc, start, n) and (doc, at, start, n, asks), with `start` counted in the document.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            least, content, row, start, count = _runs(*joined_bytes(part.column("text")), anchor, length)
            doc, at, asks = (part.column(c).take(pa.array(row)) for c in ("doc", "at", "asks"))
            start = pa.array((start + np.asarray(at)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([_signed(least), _signed(content), doc, at, start, pa.array(count.astype(np.int32)), asks], names=["anchor", "content", "doc", "at", "start", "n", "asks"])

    runs = stored(pieces.select("doc", "at", "asks", "text").mapInArrow(find_runs, "anchor long, content long, doc long, at int, start int, n int, asks boolean"))
    common = runs.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1").select("anchor")
    runs = stored(runs.join(common, "anchor"))
    kinds = stored(runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at", "start", "n", "asks")).alias("first")))
    whole = runs.where("asks").join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("doc", "start", "n")
    differ = kinds.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    unsure = kinds.join(differ, "anchor").select("first.doc", "first.at", "first.start", "first.n", (F.col("first.asks") & (F.col("copies") == 1)).alias("asks"))
    return whole, unsure


def _cut(pieces: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs as pieces of their own: doc, at, asks, text. Texts of `pieces` may be compressed."""
    packed = "asks" not in pieces.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _PACKED_SLICE):
            texts = (unpacked_texts(part.column("text")) if packed else part.column("text")).to_pylist()
            rows = [(doc, run["start"], run["asks"], text[run["start"] - at :][: run["n"] + length - 1]) for doc, at, text, runs in zip(part.column("doc").to_pylist(), part.column("at").to_pylist(), texts, part.column("runs").to_pylist(), strict=True) for run in runs]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.bool_(), pa.binary()), strict=True)], names=["doc", "at", "asks", "text"])

    wanted = runs.groupBy("doc", "at").agg(F.collect_list(F.struct("start", "n", "asks")).alias("runs"))
    return pieces.select("doc", "at", "text").join(wanted, ["doc", "at"]).mapInArrow(cut, "doc long, at int, asks boolean, text binary")


def _compare_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The single strings of the pieces that occur more than once: doc, start, n (always 1)."""

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            data, limits = joined_bytes(part.column("text"))
            (buckets,) = refined_buckets(data, length)
            n = np.diff(limits) - length + 1
            row = np.repeat(np.arange(len(n)), n)
            start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            found = [_signed(buckets[start + limits[row]]), part.column("doc").take(pa.array(row)), pa.array((start + np.asarray(part.column("at"))[row]).astype(np.int32)), part.column("asks").take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(found, names=["bucket", "doc", "start", "asks"])

    strings = pieces.mapInArrow(single_strings, "bucket long, doc long, start int, asks boolean")
    repeated = strings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return strings.where("asks").join(repeated, "bucket").select("doc", "start", F.lit(1).alias("n"))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SPAN_BYTES) -> DataFrame:
    """Every text without the bytes that repeated strings cover: id_col, n_bytes, spans, kept.

    A string of `length` bytes is repeated if it also starts anywhere else, in another text
    or the same one; strings do not cross texts and are judged on the input, so all copies
    go. `spans` array<struct<start, length>> holds the maximal removed runs in bytes, `kept`
    binary the remaining bytes, which may cut a character. A null text is empty. Ids are
    unique integers; other columns are not carried. `length` is 64 at least.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be {2 * _ANCHOR} at least")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    scanned = texts.select("doc", F.lit(0).alias("at"), F.lit(True).alias("asks"), "text")
    whole, unsure = _compare_runs(scanned, _ANCHOR, length)
    packed = packed_texts(texts)
    pieces = stored(_cut(packed.withColumn("at", F.lit(0)), unsure, length))
    inner, unsure = _compare_runs(pieces, length - _EDGE, length)
    edges = _compare_strings(_cut(pieces, unsure, length), length)
    covered = whole.unionByName(inner).unionByName(edges).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _PACKED_SLICE):
            data, limits = joined_bytes(unpacked_texts(part.column(1)))
            spans, kept = [], []
            for row, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                own, step = data[a:b], np.zeros(b - a + 1, np.int64)
                runs = part.column(2)[row].values
                if runs is not None:
                    start, n = (np.asarray(runs.field(k)) for k in range(2))
                    np.add.at(step, start, 1)
                    np.add.at(step, start + n - 1 + length, -1)
                (buckets,) = refined_buckets(own, length)
                order = np.sort(buckets)
                if len(twice := order[1:][order[1:] == order[:-1]]):  # repeats inside the text
                    start = np.flatnonzero(np.isin(buckets, twice))
                    np.add.at(step, start, 1)
                    np.add.at(step, start + length, -1)
                gone = np.cumsum(step)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                spans.append([{"start": int(x), "length": int(y - x)} for x, y in edge.reshape(-1, 2)])
                kept.append(own[~gone].tobytes())
            sizes = pa.array(np.diff(limits), pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc", "n_bytes", "spans", "kept"])

    out = packed.join(covered, "doc", "left").select("doc", "text", "runs")
    return out.mapInArrow(remove, "doc long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary").withColumnRenamed("doc", id_col)
