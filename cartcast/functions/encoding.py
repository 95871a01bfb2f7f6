"""Profile encodings: ordinal age codes and one-hot indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config


def age_code(col: str | Column = "age", cfg: Config = DEFAULT) -> Column:
    """Ordinal code of an age band by exact text; unknown text and NULL give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = [x for code, band in enumerate(cfg.age_bands) for x in (F.lit(band), F.lit(code))]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def one_hot(col: str | Column, values: Sequence, prefix: str) -> list[Column]:
    """One 0/1 column per declared value; NULL or an undeclared value gives all zeros."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.coalesce(c == F.lit(v), F.lit(False)).cast("int").alias(f"{prefix}_{v}") for v in values]
