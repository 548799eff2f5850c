"""Folding free-text labels (cities, categories) to one canonical spelling.

Canonical form: Unicode NFC, then lower case, then outer white space removed
and inner runs of white space replaced by one space.  Spark has no Unicode
normaliser, so NFC runs in an Arrow-batched pandas UDF; callers apply it to
distinct or pre-aggregated values wherever they can, which keeps the Python
work proportional to the number of spellings rather than the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


#: All white space of Unicode and the four separator controls, as Python's ``str.split`` takes it.
WHITE_SPACE = r"(?U)[\s\x1c-\x1f]+"


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC of each value (nulls stay null)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def fold_spacing(col: Column) -> Column:
    """Lower case, trim outer white space, collapse inner white-space runs to one space."""
    lowered = F.lower(col)
    collapsed = F.regexp_replace(lowered, WHITE_SPACE, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def canonical_text(col) -> Column:
    """NFC, lower case, trimmed and space-collapsed form of a label."""
    col = F.col(col) if isinstance(col, str) else col
    return fold_spacing(nfc(col))


def canonical_text_py(value: str | None) -> str | None:
    """The same folding for a single Python string (tests and small lookups)."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).lower()
    return " ".join(folded.split())
