"""Estimated stored width of a row, used to choose output file counts.

A row's width is the sum over its columns of the UTF-8 byte length of a
non-null string, 8 bytes for any other non-null value, and 0 for null.  It is a
plain column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def row_width(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Width of each row of ``df`` over ``columns`` (all columns by default), as bigint."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns:
        c = F.col(name)
        if isinstance(types[name], StringType):
            parts.append(F.coalesce(F.octet_length(c).cast("bigint"), F.lit(0).cast("bigint")))
        else:
            parts.append(F.when(c.isNotNull(), F.lit(8).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return reduce(lambda a, b: a + b, parts, F.lit(0).cast("bigint"))
