"""Runs of letters in whole Arrow columns of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartcast.llm.batches import joined_bytes

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ASCII_LETTER = (_LOWER >= 97) & (_LOWER <= 122)


def lowered_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with A-Z as a-z, and the n + 1 limits of the rows in them."""
    data, limits = joined_bytes(texts)
    return _LOWER[data], limits


def any_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a-z or to a character beyond ASCII."""
    return _ASCII_LETTER[data] | (data >= 128)


def western_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a-z or to a character from U+00C0 to U+00FF, whose first byte is always C3."""
    first = data == 0xC3
    inside = _ASCII_LETTER[data] | first
    inside[1:] |= first[:-1]
    return inside


def runs(data: np.ndarray, limits: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The maximal runs of bytes `inside`, in order, as binary values, and the row that each stands in."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = limits[1:-1]
    first, last = edges[edges < len(data)], edges[edges > 0] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    offsets = np.concatenate(([0], np.cumsum(ends - starts + 1))).astype(np.int64)
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return values, np.searchsorted(limits, starts, side="right") - 1
