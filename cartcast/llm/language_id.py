"""Identify languages by rank order: the most frequent letter n-grams of a text against those of each language.

Only letters count, in lower case; every run of other characters is one gap. Grams are
one to three characters long and may begin or end with a gap. The distance of a text to
a language adds up how far out of place each of the text's top grams is in the
language's list; a gram that the list lacks counts as far as the list is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartcast.llm.batches import slices

PROFILE_GRAMS = 300
UNDETERMINED = "und"
#: Bytes of text that are held as numbers at once.
SLICE_BYTES = 500_000
_NONE = np.uint64(0x1FFFFF)  # in place of a character that a short gram lacks; no code point is that large


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(c.lower()) if (c := chr(i)).isalpha() and len(c.lower()) == 1 else i * c.isalpha() for i in range(0x110000)], dtype=np.uint64)


def letter_grams(text: str) -> np.ndarray:
    """All grams of one to three characters of a text, each packed into one integer."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    one = letters[(letters != 0) | np.concatenate(([True], letters[:-1] != 0))]
    if not one.any():
        return np.empty(0, np.uint64)
    a, b, c = one << np.uint64(42), one << np.uint64(21), one
    pairs = (a[:-1] | b[1:] | _NONE)[(one[:-1] != 0) | (one[1:] != 0)]
    triples = (a[:-2] | b[1:-1] | c[2:])[one[1:-1] != 0]
    return np.concatenate([(a | (_NONE << np.uint64(21)) | _NONE)[one != 0], pairs, triples])


def _texts(part: pa.RecordBatch) -> list[str]:
    return [text or "" for text in part.column(1).to_pylist()]


def language_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", grams: int = PROFILE_GRAMS) -> DataFrame:
    """The most frequent grams of each language over all its texts: lang, gram, place (from 0).

    Rows without a language or text are passed over; ties go to the smaller gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            langs = np.array(part.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                found, n = np.unique(letter_grams("\n".join(t for t, own in zip(_texts(part), langs == lang, strict=True) if own)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    known = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.select("lang", "gram", place.alias("place")).where(F.col("place") <= grams).select("lang", "gram", (F.col("place") - 1).alias("place"))


def language_finder(profiles: DataFrame, grams: int = PROFILE_GRAMS) -> Callable[[Column], Column]:
    """A function that gives for a column of texts the nearest language of each: struct<lang_pred string, score double>.

    `score` is 1 for a text whose top grams all stand where the language has them, and 0
    for one that shares none. Null texts and texts without a letter are `und` with score
    0; so is everything if there are no profiles. Ties go to the language first in
    alphabetical order. `profiles` (at most `grams` rows a language) is collected.
    """
    rows = profiles.collect()
    langs = sorted({r.lang for r in rows})
    known = np.unique(np.array([r.gram for r in rows], dtype=np.int64).view(np.uint64))
    places = np.full((len(known) + 1, len(langs)), -1, dtype=np.int32)
    for r in rows:
        places[np.searchsorted(known, np.int64(r.gram).view(np.uint64)), langs.index(r.lang)] = r.place

    def nearest(text: str) -> tuple[str, float]:
        found, n = np.unique(letter_grams(text), return_counts=True)
        if not len(found) or not langs:
            return UNDETERMINED, 0.0
        top = found[np.argsort(-n, kind="stable")[:grams]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        apart = np.where(places[at] < 0, grams, np.abs(places[at] - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (grams * len(top))

    @F.arrow_udf("lang_pred string, score double")
    def find(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), SLICE_BYTES)
        found = [nearest(text or "") for part in parts for text in part.column(0).to_pylist()]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    return find


def identify_languages(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text", grams: int = PROFILE_GRAMS) -> DataFrame:
    """The nearest language of every whole text, as `language_finder` has it: id_col, lang_pred string, score double.

    Rows are kept as they are, repeated ones too; other columns are not carried.
    """
    found = docs.select(F.col(id_col), language_finder(profiles, grams)(F.col(text_col)).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")
