"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

The vocabulary is a rank file (one base64 token and its rank per line). A text is
cut by a split pattern; every piece is encoded by the `tokenizers` library, whose
byte-level models spell bytes as printable characters. Distinct words are encoded
once a task and kept in a bounded cache, since most words of a corpus repeat.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from cartcast.llm.batches import lists, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
CACHED_WORDS = 300_000
#: Bytes of text or of ids that are held as Python objects at once.
SLICE_BYTES = 2_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _Words(dict):
    """Ids, as bytes of int32, of words that follow a single space; each is encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)  # the split pattern may not cut beside this space
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self._encode(f" {word}")
        return ids


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._spell = "".join(byte_characters())
        spelled = {token: token.decode("latin-1").translate(self._spell) for token in ranks}
        merges = [
            (spelled[token[:i]], spelled[token[i:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._tokenize = models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, cache_capacity=0).tokenize
        self._split = regex.compile(pattern).findall
        self._words = _Words(self._encode_part)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def _encode_part(self, part: str) -> bytes:
        spelled = [piece.encode().decode("latin-1").translate(self._spell) for piece in self._split(part)]
        return np.array([token.id for piece in spelled for token in self._tokenize(piece)], dtype=np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text.

        A single space between two other characters always begins a piece, so the text is
        cut there and the words are looked up. A text that has a space beside other white
        space is encoded as one part.
        """
        first, *words = text.split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise KeyError(first)
            ids = b"".join([self._encode_part(first), *map(self._words.__getitem__, words)])
        except KeyError:
            ids = self._encode_part(text)
        return np.frombuffer(ids, dtype=np.int32)

    def forget_words(self) -> None:
        """Free the cache: the worker lives on and may serve other steps next."""
        self._words.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids; a character split between tokens is whole again once they are joined."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def character_starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Index of the character in which each token begins; tokens that share a split character share its index."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]] if len(ids) else np.empty(0, np.int64)


@lru_cache(maxsize=2)
def _codec(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(path), pattern)


def encode_texts(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN, offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text: id_col, ids array<int>, with `offsets` also starts array<int>, with `decoded` also decoded binary.

    A null text is encoded as an empty one, which has no tokens. Rows are kept as they
    are, repeated ones too; other columns are not carried. `starts` holds the character
    index at which each token begins, `decoded` the bytes that the ids give back, made in
    the same task as the ids. The rank file must be readable under the same path
    on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "ids", *["starts"] * offsets, *["decoded"] * decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, pattern)
        for part in slices(batches, SLICE_BYTES):
            texts = part.column(1).to_pylist()
            ids = [codec.encode(text) for text in texts]
            columns = [part.column(0), lists(ids, pa.int32())]
            if offsets:
                columns.append(lists([codec.character_starts(t, i).astype(np.int32) for t, i in zip(texts, ids, strict=True)], pa.int32()))
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)
        codec.forget_words()

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = texts.mapInArrow(encode, f"id {kind}, ids array<int>" + ", starts array<int>" * offsets + ", decoded binary" * decoded)
    return out.withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The encoded rows (id_col, ids_col) with their bytes as `decoded` binary; null ids give null."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, SPLIT_PATTERN)
        for part in slices(batches, SLICE_BYTES):
            ids = part.column(1)
            values, ends = np.asarray(ids.values), np.asarray(ids.offsets)
            decoded = [codec.decode(values[a:b]) if there else None for a, b, there in zip(ends[:-1], ends[1:], ids.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(decoded, type=pa.binary())], names=["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    out = rows.mapInArrow(decode, f"id {kind}, ids array<int>, decoded binary")
    return out.withColumnsRenamed({"id": id_col, "ids": ids_col})
