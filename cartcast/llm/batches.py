"""Helpers for the functions that work on Arrow batches inside tasks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about `size` bytes, one row at least.

    Python workers live on after a task, so what Arrow keeps for later is given back at the end.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def joined_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the n + 1 limits of its rows in them."""
    strings = strings.cast(pa.large_binary())
    limits = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)[limits[0] : limits[-1]]
    return data, limits - limits[0]


def packed_texts(texts: DataFrame) -> DataFrame:
    """`texts` with its column `text` (without nulls) as compressed binary, for texts that cross the network."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([zlib.compress(text.encode(), 1) for text in batch.column(at).to_pylist()], pa.binary())
            yield batch.set_column(at, "text", texts)

    kinds = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(pack, kinds)


def unpacked_texts(packed: pa.Array) -> pa.Array:
    """The UTF-8 bytes of texts that `packed_texts` has compressed."""
    return pa.array([zlib.decompress(text) for text in packed.to_pylist()], pa.binary())


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one array per row."""
    limits = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate([*values, np.empty(0, kind.to_pandas_dtype())]), type=kind))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with every bit depending on every bit before."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
