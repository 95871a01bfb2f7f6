"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full shingle sets.

Two permutations make a whole signature. The first places each shingle on a circle, the
second gives each place a value; coordinate k is the least value found when the places
are read k steps further on. Seven coordinates form a band, and documents that agree in
a band are candidates.

Groups of copies may be very large, so pairs within a band are never listed. Equal sets
are collapsed first. Then the band's best connected document is compared with the others,
and components grow from the confirmed links. Only documents that are still outside the
main component of a band are compared with the rest, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import lists, mixed, slices
from cartcast.llm.components import connected_components, label_components
from cartcast.llm.shingles import shingle_sets
from cartcast.llm.storage import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: At a similarity of 0.8 two documents share no band with a probability of 2e-6.
BANDS, BAND_ROWS = 56, 7
#: Documents on either side when components are compared with each other.
TILE_DOCUMENTS = 512
_CIRCLE_BITS = 20
_SLICE = 500_000


@lru_cache(maxsize=1)
def _circle() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and the second one as a row of values for each place to start from."""
    rng, size, rows = np.random.default_rng(11), 1 << _CIRCLE_BITS, BANDS * BAND_ROWS
    place, value = rng.permutation(size), rng.permutation(size).astype(np.uint32)
    return place, np.lib.stride_tricks.sliding_window_view(np.concatenate([value, value[:rows]]), rows)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the signature of a set that is not empty."""
    place, values = _circle()
    starts = place[mixed(shingles) >> np.uint64(64 - _CIRCLE_BITS)]
    parts = [values[starts[i : i + 2048]].min(axis=0) for i in range(0, len(starts), 2048)]
    signature = np.minimum.reduce(parts).astype(np.uint64).reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """id, size of the shingle set, two fingerprints of the set, band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            sets = shingle_sets(part.column(1), words)
            sums = [[int(mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (0, 0x5851F42D4C957F2D)]
            fingerprints = [pa.array(np.array(s, np.uint64).view(np.int64)) for s in sums]
            bands = lists([band_keys(s) if len(s) else np.empty(0, np.int64) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), *fingerprints, bands], names=["id", "n", "f1", "f2", "bands"])

    return texts.mapInArrow(sketch, "id long, n long, f1 long, f2 long, bands array<long>")


def _shingle_table(texts: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every text: id, shingles (64-bit integers as binary)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            found = [s.tobytes() for s in shingle_sets(part.column(1), words)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])

    return texts.mapInArrow(sets, "id long, shingles binary")


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE):
            linked = []
            for one, other in zip(part.column(2), part.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = _shingle_table(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]), words)
    one, other = found.toDF("a", "one"), found.toDF("b", "other")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _links_between_components(texts: DataFrame, unsettled: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of components (a, b) that some link joins.

    `unsettled` has the members (band, id, component, main) of the bands that hold more than
    one component. Bands that overlap form a group. In each group the documents outside a
    band's main component are compared with all others, a tile of them with a tile of the
    rest at a time, so a document travels once for each tile and not once for each pair.
    """
    first = unsettled.groupBy("band").agg(F.min("id").alias("b"))
    overlaps = unsettled.join(first, "band").select(F.col("id").alias("a"), "b").distinct()
    documents = unsettled.groupBy("id").agg(F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside"))
    groups = label_components(documents.select(F.col("id").alias("node")), overlaps).toDF("id", "group")
    placed = stored(documents.join(groups, "id"))
    tiles = placed.groupBy("group").agg(F.ceil(F.count_if("outside") / TILE_DOCUMENTS).cast("int").alias("rows"), F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("columns"))

    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = placed.join(tiles, "group")
    asking = dealt.where("outside").select("group", "id", "component", F.lit(True).alias("asks"), own("rows").alias("row"), others("columns").alias("column"))
    asked = dealt.select("group", "id", "component", F.lit(False).alias("asks"), own("columns").alias("column"), others("rows").alias("row"))
    sets = _shingle_table(texts.join(placed.select("id"), "id", "left_semi").dropDuplicates(["id"]), words)

    def compare(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("asks"))
        components = np.asarray(table.column("component"))
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        rest = np.flatnonzero(~asks)
        known, places = np.unique(np.concatenate([sets[i] for i in rest]), return_inverse=True)
        sizes = np.array([len(sets[i]) for i in rest])
        starts, found = np.cumsum(sizes) - sizes, set()
        for i in np.flatnonzero(asks):
            at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
            has = np.zeros(len(known), np.int64)
            has[at[known[at] == sets[i]]] = 1
            shared = np.add.reduceat(has[places], starts)
            similar = components[rest[100 * shared >= percent * (sizes + len(sets[i]) - shared)]]
            found.update((components[i], other) for other in np.unique(similar) if other != components[i])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return asking.unionByName(asked).join(sets, "id").groupBy("group", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Groups of similar documents: id_col, n_shingles, component_id, kept.

    Two documents are linked if their sets of word shingles have at least `percent` of
    their union in common. `component_id` is the smallest id reachable over links, and the
    document that has it is `kept`. Null and empty texts have no shingles and no links. Ids
    are integers and stand for one text each; repeated rows get one result row each. Other
    columns are not carried.
    """
    texts = _texts(docs, id_col, text_col)
    sketches = stored(_sketches(texts, shingle_words))
    same = stored(sketches.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("first")))
    firsts = sketches.join(same.select(F.col("first").alias("id")), "id", "left_semi")
    placed = firsts.select("id", "n", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(placed.join(shared, "band"))
    nodes = members.select(F.col("id").alias("node")).distinct()

    degree = members.groupBy("id").agg(F.sum("members").alias("degree"))
    ranked = members.join(degree, "id")
    hub = F.max(F.struct("degree", (-F.col("id")).alias("least"), "n")).alias("hub")
    hubs = ranked.groupBy("band").agg(hub).select("band", (-F.col("hub.least")).alias("b"), F.col("hub.degree").alias("hub_degree"), F.col("hub.n").alias("m"))
    sizes_fit = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    to_hub = members.join(hubs, "band").where("id != b").where(sizes_fit)
    best = to_hub.groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("hub_degree", -F.col("b"))).alias("b"))
    links = _confirmed(texts, best, shingle_words, percent).checkpoint()

    placed_in = label_components(nodes, links).withColumnRenamed("node", "id")
    labelled = stored(members.select("band", "id").join(placed_in, "id"))
    by_part = labelled.groupBy("band", "component").agg(F.count("*").alias("part"))
    main = by_part.groupBy("band").agg(F.max(F.struct("part", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    unsettled = labelled.join(main.select("band", F.col("main.component").alias("main")), "band")
    more = _links_between_components(texts, unsettled, shingle_words, percent)

    joined = connected_components(more).toDF("component", "whole")
    whole = placed_in.join(joined, "component", "left").select(F.col("id").alias("first"), F.coalesce("whole", "component").alias("whole"))
    of_copies = same.join(whole, "first", "left").select("n", "f1", "f2", F.coalesce("whole", "first").alias("whole"))
    found = sketches.join(of_copies, ["n", "f1", "f2"], "left").select("id", "n", F.coalesce("whole", "id").alias("component"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
