"""Conversion ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def conversion_ratio(purchases: Column, actions: Column) -> Column:
    """Purchases per action of another type.

    A zero denominator gives +Infinity when there are purchases and NULL when
    there are none (0 / 0 has no value).  NULL inputs give NULL.
    """
    return (
        F.when(actions > 0, purchases.cast("double") / actions.cast("double"))
        .when((actions == 0) & (purchases > 0), F.lit(float("inf")))
    )
