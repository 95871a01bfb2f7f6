"""Near-duplicate embeddings: all vectors of a label compared by cosine, in tiles ordered by principal components.

Unit vectors are turned so that their leading coordinates hold most of the variance, and
each label is cut into tiles along the first one. Two tiles meet only if they are close
enough on it. Within a pair of tiles products are added up over a few leading coordinates
at a time. What the rest can still add is bounded by the norms of the suffixes, and rows
that cannot reach the threshold any more are left out of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import slices
from cartcast.llm.components import label_components

THRESHOLD = 0.93
TILE_ROWS = 2048
_STEP = 16  # coordinates added at a time
_CLOSE = 1e-9  # products this near to the threshold are computed again from the original vectors


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each dimension the axes of the second moments of all unit vectors, largest first.

    Only sums over the table reach the driver: dimension x dimension numbers.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = np.asarray(batch.column(0))
            for dim in np.unique(dims).tolist():
                units = _units(_matrix(batch.column(1).filter(pa.array(dims == dim))))
                sums[dim] = sums.get(dim, 0) + units.T @ units
        for dim, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(dim * dim, dim)), pa.array(np.arange(dim * dim)), pa.array(total.ravel())], names=["dim", "cell", "value"])

    cells = vectors.select("dim", "vector").mapInArrow(moments, "dim long, cell long, value double").groupBy("dim", "cell").agg(F.sum("value").alias("value"))
    axes = {}
    for dim, table in cells.toPandas().groupby("dim"):
        _, found = np.linalg.eigh(table.sort_values("cell")["value"].to_numpy().reshape(dim, dim))
        axes[dim] = found[:, ::-1]
    return axes


def similar_rows(a: np.ndarray, b: np.ndarray, threshold: float, exact) -> np.ndarray:
    """Which rows of `a` and `b` (unit vectors, leading coordinates first) have a product of at least `threshold`.

    `exact(rows, columns)` gives the products of the pairs that rounding could decide.
    """
    rows, columns = np.arange(len(a)), np.arange(len(b))
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _STEP):
        product += a[rows, at : at + _STEP] @ b[columns, at : at + _STEP].T
        rest = [np.sqrt((x[own, at + _STEP :] ** 2).sum(axis=1)) for x, own in ((a, rows), (b, columns))]
        alive = product + np.outer(*rest) >= threshold - _CLOSE
        keep_rows, keep_columns = alive.any(axis=1), alive.any(axis=0)
        rows, columns, product = rows[keep_rows], columns[keep_columns], product[np.ix_(keep_rows, keep_columns)]
    found = np.zeros((len(a), len(b)), dtype=bool)
    near = np.nonzero(np.abs(product - threshold) < _CLOSE)
    similar = product >= threshold
    if len(near[0]):
        similar[near] = exact(rows[near[0]], columns[near[1]]) >= threshold
    found[np.ix_(rows, columns)] = similar
    return found


def _roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (row, column) that join whatever the links join: a tree for each component."""
    row_of, column_of = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    edges = []
    for first in range(links.shape[0]):
        if row_of[first] >= 0 or not links[first].any():
            continue
        front = np.array([first])
        row_of[first] = first
        while len(front):
            new = np.flatnonzero(links[front].any(axis=0) & (column_of < 0))
            column_of[new] = first
            edges.append((front[links[np.ix_(front, new)].argmax(axis=0)], new))
            fresh = np.flatnonzero(links[:, new].any(axis=1) & (row_of < 0)) if len(new) else new
            row_of[fresh] = first
            if len(fresh):
                edges.append((fresh, new[links[np.ix_(fresh, new)].argmax(axis=1)]))
            front = fresh
    return tuple(np.concatenate(x) for x in zip(*edges, strict=True)) if edges else (np.empty(0, int), np.empty(0, int))


def near_duplicate_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = THRESHOLD
) -> DataFrame:
    """Groups of similar vectors of one label: id_col, n_links, component_id, kept.

    Vectors are linked if their cosine, in double precision, is at least `threshold`.
    `n_links` counts the other vectors linked directly, `component_id` is the smallest id
    reachable over links, and the vector that has it is `kept`. Vectors without a label,
    null, empty or zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different lengths. Ids are integers and unique; other
    columns are not carried. Equal vectors are compared once, however many there are.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("dim", F.size("vector").cast("long"))
    distinct = usable.groupBy("label", "dim", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    axes = _principal_axes(distinct)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4_000_000):
            dims = np.asarray(part.column(2))
            lead = np.zeros(len(dims))
            for dim in np.unique(dims).tolist():
                lead[dims == dim] = _units(_matrix(part.column(4).filter(pa.array(dims == dim)))) @ axes[dim][:, 0]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lead)], names=["id", "label", "dim", "copies", "vector", "lead"])

    kinds = "id long, label string, dim long, copies long, vector array<double>"
    placed = distinct.select("id", "label", "dim", "copies", "vector").mapInArrow(turn, f"{kinds}, lead double")
    cuts = placed.groupBy("label", "dim").agg(F.count("*").alias("n"), F.percentile_approx("lead", [k / 1000 for k in range(1001)], 20_000).alias("quantiles"))
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    placed = placed.join(cuts, ["label", "dim"])
    within = F.size(F.filter("quantiles", lambda q: q < F.col("lead")))  # thousandth of the label that the vector lies in
    spread = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(tiles / 1000))).cast("int")  # more tiles than thousandths: dealt out
    per = F.greatest(F.lit(1), F.ceil(tiles / 1000)).cast("int")
    tile = (F.floor(F.least(within, F.lit(999)) * F.least(tiles, F.lit(1000)) / 1000).cast("int") * per + spread).alias("tile")
    placed = placed.select("id", "label", "dim", "copies", "vector", "lead", tile).checkpoint()
    spans = placed.groupBy("label", "dim", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6  # unit vectors further apart on any axis are not similar
    left, right = spans.toDF("label", "dim", "i", "low_i", "high_i"), spans.toDF("label", "dim", "j", "low_j", "high_j")
    meeting = left.join(right, ["label", "dim"]).where(f"i <= j AND low_j <= high_i + {reach} AND low_i <= high_j + {reach}").select("label", "dim", "i", "j")
    sides = meeting.withColumn("tile", F.explode(F.array_distinct(F.array("i", "j"))))
    pairs = sides.join(placed, ["label", "dim", "tile"]).select("label", "dim", "i", "j", "tile", "id", "copies", "vector")

    def compare(table: pa.Table) -> pa.Table:
        tiles, i, j = (np.asarray(table.column(c)) for c in ("tile", "i", "j"))
        dim = table.column("dim")[0].as_py()
        sides = [table.filter(pa.array(tiles == side)) for side in (i[0], j[0])]
        units = [_units(_matrix(side.column("vector"))) for side in sides]
        ids, copies = ([np.asarray(side.column(c)) for side in sides] for c in ("id", "copies"))
        exact = lambda rows, columns: np.einsum("ij,ij->i", units[0][rows], units[1][columns])
        links = similar_rows(units[0] @ axes[dim], units[1] @ axes[dim], threshold, exact)
        if i[0] == j[0]:
            np.fill_diagonal(links, False)
        counts = [(ids[0], links @ copies[1])] + ([(ids[1], copies[0] @ links)] if i[0] != j[0] else [])
        rows, columns = _roots(links)
        a = np.concatenate([*(c[0] for c in counts), ids[0][rows]])
        n = np.concatenate([*(c[1] for c in counts), np.zeros(len(rows), np.int64)])
        b = np.concatenate([*(c[0] for c in counts), ids[1][columns]])
        return pa.table({"a": a, "b": b, "n": n.astype(np.int64)}).filter(pa.array((n > 0) | (a != b)))

    found = pairs.groupBy("label", "dim", "i", "j").applyInArrow(compare, "a long, b long, n long").checkpoint()
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    members = usable.select("id", "label", "dim", "vector").join(distinct.select("label", "dim", "vector", F.col("id").alias("first"), "copies"), ["label", "dim", "vector"])
    members = members.select("id", "first", "copies").join(linked, "first", "left").select("id", "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")).checkpoint()
    edges = found.where("a != b").select("a", "b").unionByName(members.select(F.col("id").alias("a"), F.col("first").alias("b")))
    nodes = rows.select(F.col("id").alias("node")).join(members.select(F.col("id").alias("node"), "n_links"), "node", "left")
    grouped = label_components(nodes, edges)
    return grouped.select(
        F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("component").alias("component_id"), (F.col("node") == F.col("component")).alias("kept")
    )
