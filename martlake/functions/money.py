"""Exact money arithmetic.

Prices and payments arrive as doubles.  Summing doubles drifts in the last
cents once millions of values are added, so every money total is computed on
values rounded to the cent as ``DECIMAL(18,2)`` (exact) and only the final
total is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col) -> Column:
    """A money value rounded half-up to the cent, as an exact decimal."""
    return F.col(col).cast(CENTS) if isinstance(col, str) else col.cast(CENTS)


def money_sum(col) -> Column:
    """Exact cent sum of non-null values, as double (null when every value is null)."""
    return F.sum(cents(col)).cast("double")
