"""Word shingles of texts as sets of 64-bit fingerprints, computed on whole Arrow columns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from cartcast.llm.batches import joined_bytes, mixed

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z."""
    values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 2**64), np.uint64)
    powers[0] = inverses[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, in order, and the n + 1 limits of the rows in them.

    Words are runs of anything but space and the ASCII controls 9 to 13; A-Z count as a-z.
    """
    data, limits = joined_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = limits[1:-1]
    first, last = edges[edges < len(data)], edges[edges > 0] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.cumsum(_byte_values()[data] * powers[: len(data)], dtype=np.uint64)
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    words = mixed((sums[ends] - before) * inverses[starts] + (ends - starts).astype(np.uint64))
    return words, np.concatenate(([0], np.cumsum(opens)))[limits]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of `words` words, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    found, limits = word_fingerprints(texts)
    weights = [np.uint64(pow(_STEP, 2 * k + 3, 2**64)) for k in range(words)]
    n = max(len(found) - words + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k, weight in enumerate(weights):
        rolled += found[k : k + n] * weight
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        else:
            short = sum(int(w) * int(k) for w, k in zip(found[a:b], weights, strict=False)) + b - a
            sets.append(mixed(np.array([short % 2**64] if b > a else [], np.uint64)))
    return sets
