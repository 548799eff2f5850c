"""Choosing and producing evenly sized output files.

The file count for a table is ``max(1, floor(total row width / target))``
(a partition's estimate may approach twice the target because of the floor).
Row widths come from :func:`martlake.functions.width.row_width`, a column
expression, so the estimate is a single aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.width import row_width

# Default target size of one gold data file: 128 MiB.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_count(total_width: int | None, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """``max(1, floor(total / target))``; an empty table still gets one file."""
    return max(1, int((total_width or 0) // target_bytes))


def width_stats(df: DataFrame) -> DataFrame:
    """One row: n_rows, total_width and mean_width (null for empty input)."""
    w = row_width(df)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(w), F.lit(0).cast("bigint")).alias("total_width"),
        F.avg(w).alias("mean_width"),
    )


def size_estimate(df: DataFrame, targets: list[int]) -> DataFrame:
    """One row per target size: target_bytes, total_width, n_files."""
    total = width_stats(df).select("total_width")
    per_target = total.select(
        F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in targets])).alias("target_bytes"),
        "total_width",
    )
    return per_target.select(
        "target_bytes",
        "total_width",
        F.greatest(
            F.lit(1).cast("bigint"), F.floor(F.col("total_width") / F.col("target_bytes")).cast("bigint")
        ).alias("n_files"),
    )


def width_observation(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that totals row count and width while ``df`` is written."""
    obs = Observation("row_width")
    w = row_width(df)
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("total_width"))
    return observed, obs


def sized_repartition(df: DataFrame, n_files: int) -> DataFrame:
    """Spread rows round-robin over exactly ``n_files`` partitions (one file each on write)."""
    return df.repartition(int(n_files))
