"""Parquet folders: Snappy writes, lossless reads, partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir

WRITE_MODES = ("overwrite", "append")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | tuple[str, ...] = (),
) -> str:
    """Write ``df`` as Snappy Parquet under ``path``.

    ``overwrite`` (the default) replaces earlier output, so a re-run never
    duplicates rows; ``append`` adds a second copy, as a plain reload into a
    non-empty folder would.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet folder with the schema stored in its files."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to a new work folder, for jobs that read them many times."""
    spark = rows.sparkSession
    return read_parquet(spark, write_parquet(rows, new_work_dir(spark, label)))


def table_path(root: str, table: str) -> str:
    """``<root>/<table>/``: where a layer keeps one table."""
    return f"{root.rstrip('/')}/{table}"
