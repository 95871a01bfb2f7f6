"""Score texts with a word bigram model whose weights are learnt by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word before it,
how often it occurred at all, and an even share for every known word and one unknown. How
they are mixed depends on how often the word before was seen. The weights are learnt by
expectation-maximisation on counts from which the text in question has been deleted.

Counts cover the whole corpus and stay on the cluster. Texts are dealt into groups. A group
asks for each of its words and word pairs once, by fingerprint, and says how often it has
them in training texts; ranges of fingerprints are added up and answered in the order of
the question. So one frequent word or pair costs no more than a rare one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import mixed, packed_texts, unpacked_texts
from cartcast.llm.shingles import word_fingerprints

#: Bytes of text that are counted and scored together.
GROUP_BYTES = 6_000_000
_END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text, which is also the context of its first word
_ROUNDS = 50
_STEPS = 10  # estimates are told apart to a tenth of a power of ten when weights are learnt
_NEVER = -999


class GroupTokens(NamedTuple):
    """The tokens of a group of texts: the text of each, and the fingerprints of its word and of its pair with the word before."""

    text: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @staticmethod
    def read(texts: pa.ChunkedArray) -> GroupTokens:
        rows, words = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        first = 0
        for at in range(0, len(texts), 500):
            part = unpacked_texts(texts.slice(at, 500))
            found, limits = word_fingerprints(part)
            words.append(np.insert(found, limits[1:], _END))
            rows.append(np.repeat(np.arange(first, first + len(part)), np.diff(limits) + 1))
            first += len(part)
        text, token = np.concatenate(rows), np.concatenate(words)
        before = np.concatenate(([_END], token[:-1]))  # an end stands before the first word of each text
        pair = mixed(before * np.uint64(0x9E3779B97F4A7C15) + token) | np.uint64(1)
        return GroupTokens(text, token & ~np.uint64(1), pair)  # fingerprints of words are even, those of pairs odd

    def counted(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct fingerprints of all tokens in order, and how often the `chosen` tokens have each."""
        keys, _ = _runs(np.concatenate([self.word, self.pair]))
        own, n = _runs(np.concatenate([self.word[chosen], self.pair[chosen]]))
        counts = np.zeros(len(keys), np.uint32)
        counts[np.searchsorted(keys, own)] = n
        return keys, counts

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the word and the pair of each token stand among the distinct fingerprints in order."""
        codes, keys = pd.factorize(np.concatenate([self.word, self.pair]))
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.arange(len(keys))
        word, pair = np.split(ranks[codes], 2)
        return word, pair

    def own(self, places: np.ndarray) -> np.ndarray:
        """How often the text of each token has the word or pair at its place."""
        _, at, n = np.unique(self.text * (int(places.max(initial=0)) + 1) + places, return_inverse=True, return_counts=True)
        return n[at]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[starts], np.diff(starts, append=len(values))


def _before(counts: np.ndarray) -> np.ndarray:
    """For each token of a group the count of the word before it; before a text's first word stands an end, as after its last."""
    return np.roll(counts, 1)


def squeezed(numbers: np.ndarray) -> bytes:
    """64-bit integers with equal bytes of all side by side, which compresses well."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed(keys: np.ndarray) -> bytes:
    """Sorted fingerprints as the steps between them."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueezed(data, np.uint64), dtype=np.uint64)


def learn_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mixture weights of the columns of `estimates` that make the counted rows most likely."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_ROUNDS):
        shares = estimates * weights
        weights = (shares / shares.sum(axis=1, keepdims=True) * counts[:, None]).sum(axis=0) / counts.sum()
    weights = np.maximum(weights, 1e-6)
    return weights / weights.sum()


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(np.int64)


def _totals(answers: pa.Table) -> np.ndarray:
    """The counts of a group's fingerprints, put together from the answers of all ranges."""
    parts = sorted(zip(answers.column("range").to_pylist(), answers.column("counts").to_pylist(), strict=True))
    return np.concatenate([unsqueezed(counts, np.int64) for _, counts in parts])


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every whole text under a model of the texts where `training` holds.

    Tokens are the words between spaces and the ASCII controls 9 to 13, with A-Z in lower
    case, and one end. Returns id_col, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 under add-one word frequencies) and score (log10 under
    the interpolated model). A null text is empty and has only the end. Rows are kept as
    they are, repeated ones too; other columns are not carried. Without training texts all
    tokens are unknown and certain, so every score is 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    ranges = 1 << int(groups).bit_length()

    texts = packed_texts(texts)  # they cross the network
    limits = np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def ask(table: pa.Table) -> pa.Table:
        tokens = GroupTokens.read(table.column("text"))
        keys, counts = tokens.counted(np.asarray(table.column("train"))[tokens.text])
        cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
        parts = [(k, packed(keys[a:b]), zlib.compress(counts[a:b].tobytes(), 1)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        own, keys, counts = zip(*parts, strict=True)
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * ranges, pa.int64()), "range": pa.array(own, pa.int32()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpacked(k) for k in table.column("keys").to_pylist()]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.frombuffer(b"".join(map(zlib.decompress, table.column("counts").to_pylist())), np.uint32)
        total = np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)
        words = total[(keys & np.uint64(1)) == 0]
        answers = [squeezed(part) for part in np.split(total[at], np.cumsum([len(k) for k in asked])[:-1])]
        same = lambda value: np.full(len(asked), value, np.int64)
        return pa.table({"group": table.column("group"), "range": table.column("range"), "counts": pa.array(answers, pa.binary()), "n_train": same(words.sum()), "n_words": same((words > 0).sum())})

    asked = grouped.groupBy("group").applyInArrow(ask, "group long, range int, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(answer, "group long, range int, counts binary, n_train long, n_words long")

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        """One row for the group: its ids, the tokens of each text, the counts of each token's word and pair, and `cells`.

        These are numbers of training tokens by context frequency and by both estimates, without
        the counts of their own text. All training tokens and their distinct words are counted too.
        """
        tokens, total = GroupTokens.read(table.column("text")), _totals(answers)
        n_train, n_words = (sum(answers.column(c).to_pylist()) for c in ("n_train", "n_words"))  # every range answers every group
        places = tokens.places()
        words, pairs = (total[at] for at in places)
        own_words, own_pairs = (tokens.own(at) for at in places)
        train = np.asarray(table.column("train"))[tokens.text]
        word, pair, context = ((all_texts - own)[train] for all_texts, own in ((words, own_words), (pairs, own_pairs), (_before(words), _before(own_words))))
        with np.errstate(divide="ignore"):
            estimates = [np.log10(np.maximum(x, 0) / np.maximum(of, 1)) for x, of in ((pair, context), (word, n_train))]
        pair, word = (np.where(np.isfinite(e), np.round(_STEPS * e), _NEVER).astype(np.int64) for e in estimates)
        cells, n = _runs((_bucket(context) * 1000 - pair) * 1000 - word)  # one number for all three, as no estimate is above 1
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        ids = table.column("id").combine_chunks()
        lengths = np.bincount(tokens.text, minlength=len(table))
        seen = pa.StructArray.from_arrays([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])
        return pa.table({"ids": one(ids), "lengths": one(pa.array(lengths, pa.int64())), "words": [squeezed(words)], "pairs": [squeezed(pairs)], "cells": one(seen), "n_train": [n_train], "n_words": [n_words]})

    found = grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        look_up, f"ids array<{kind}>, lengths array<long>, words binary, pairs binary, cells array<struct<cell: long, n: long>>, n_train long, n_words long"
    ).checkpoint()
    n_train, n_words = (n or 0 for n in found.agg(F.max("n_train"), F.max("n_words")).first())
    even = 1 / (n_words + 1)
    weights = np.tile([0.3, 0.6, 0.1] if n_train else [0.0, 0.0, 1.0], (64, 1))
    if n_train:
        cells = found.select(F.inline("cells")).groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")
        cells = cells.assign(bucket=cells["cell"] // 1_000_000, pair=-(cells["cell"] // 1000 % 1000), word=-(cells["cell"] % 1000))
        for bucket, seen in cells.groupby("bucket"):
            estimates = [np.where(seen[c] == _NEVER, 0.0, 10.0 ** (seen[c] / _STEPS)) for c in ("pair", "word")]
            weights[bucket] = learn_weights(np.column_stack([*estimates, np.full(len(seen), even)]), seen["n"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            ids, lengths = (group.column(c).flatten() for c in ("ids", "lengths"))
            word, pair = (unsqueezed(group.column(c)[0].as_py(), np.int64) for c in ("words", "pairs"))
            context, text = _before(word), np.repeat(np.arange(len(ids)), lengths)
            estimates = np.column_stack([pair / np.maximum(context, 1), word / max(n_train, 1), np.full(len(word), even)])
            model = np.log10((estimates * weights[_bucket(context)]).sum(axis=1))
            summed = lambda values: np.bincount(text, weights=values, minlength=len(ids))
            base = summed(np.log10((word + 1) / (n_train + n_words + 1)))
            yield pa.record_batch({"id": ids, "n_tokens": lengths, "n_known": summed(word > 0).astype(np.int64), "train_tokens": np.full(len(ids), n_train), "base_score": base, "score": summed(model)})

    columns = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return found.select("ids", "lengths", "words", "pairs").mapInArrow(score, columns).withColumnRenamed("id", id_col)
