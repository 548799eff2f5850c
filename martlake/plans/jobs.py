"""The lake's batch jobs: bronze to silver, silver to gold, and the catalog registration between them.

``bronze_to_silver`` copies each bronze table to a silver Snappy Parquet table
unchanged (every row, column and type), replacing earlier output so a re-run
never duplicates data, and registers the silver tables in a catalog database.

``silver_to_gold`` builds the gold ``sales`` table (see
:mod:`martlake.operators.sales`), writes it as evenly sized Snappy Parquet
files – ``max(1, floor(total row width / target))`` files, rows spread
round-robin – and registers it as ``<gold_db>.sales``.  When the file count
is not given it is measured while the joined rows are staged to Parquet (an
observed aggregate, no extra pass over the joins); the final write then only
rebalances the staged rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout
from ..operators.sales import build_sales
from ..sources import catalog
from ..sources.paths import delete_own
from ..sources.parquet import read_parquet, table_path, write_parquet
from ..sources.tables import PHYSICAL_NAMES, SOURCE_TABLES, Tables, from_database, parquet_path


def register_folder(spark: SparkSession, root: str, database: str, names=None) -> list[str]:
    """Register each ``<root>/<name>.parquet`` table of a folder as ``database.<name>``."""
    names = names or [PHYSICAL_NAMES[n] for n in SOURCE_TABLES]
    registered = []
    for name in names:
        catalog.register_table(spark, database, name, parquet_path(root, name))
        registered.append(name)
    return registered


def bronze_to_silver(
    spark: SparkSession,
    source_db: str,
    target_root: str,
    silver_db: str | None = None,
    tables: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Copy every bronze table of ``source_db`` to ``<target_root>/<table>/`` as Parquet.

    Returns one row per table: table_name, n_rows (the silver table read back)
    and n_columns.  Tables are copied scan-to-write with no shuffle.
    """
    tables = tables or catalog.list_tables(spark, source_db)
    silver_db = silver_db or f"{source_db}_silver"
    summaries = []
    for name in tables:
        df = catalog.read_table(spark, source_db, name)
        path = table_path(target_root, name)
        write_parquet(df, path, mode=mode)
        catalog.register_table(spark, silver_db, name, path)
        silver = catalog.read_table(spark, silver_db, name)
        summaries.append(
            silver.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(silver.columns)).cast("bigint").alias("n_columns"),
            )
        )
    if not summaries:
        return spark.createDataFrame([], "table_name string, n_rows bigint, n_columns bigint")
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def write_sized(
    df: DataFrame,
    path: str,
    n_files: int | None = None,
    target_bytes: int = layout.TARGET_FILE_BYTES,
    staging_root: str | None = None,
) -> int:
    """Write ``df`` to ``path`` as ``n_files`` evenly filled Parquet files; returns the count.

    Without ``n_files`` the rows are first staged under ``staging_root`` while
    their widths are totalled, then rebalanced from the staged copy; the
    staging folder is removed afterwards.
    """
    spark = df.sparkSession
    if n_files is not None:
        write_parquet(layout.sized_repartition(df, n_files), path)
        return int(n_files)
    staging = f"{(staging_root or path).rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    observed, obs = layout.width_observation(df)
    write_parquet(observed, staging)
    stats = obs.get
    n = layout.file_count(stats.get("total_width"), target_bytes)
    staged = read_parquet(spark, staging)
    write_parquet(layout.sized_repartition(staged, n), path)
    delete_own(spark, staging)
    return n


def compact_table(
    spark: SparkSession, database: str, table: str, path: str, target_bytes: int = layout.TARGET_FILE_BYTES
) -> int:
    """Rewrite a table's rows as evenly sized files in the new folder ``path``; returns their number.

    The catalog entry moves to the new files once they are complete, so readers
    never see a half-written table.  The old files stay where they are.
    """
    rows = catalog.read_table(spark, database, table)
    n = layout.file_count(layout.width_stats(rows).first()["total_width"], target_bytes)
    write_sized(rows, path, n_files=n)
    catalog.register_table(spark, database, table, path)
    return n


def silver_to_gold(
    spark: SparkSession,
    source_db: str,
    target_root: str,
    gold_db: str | None = None,
    n_files: int | None = None,
    target_bytes: int = layout.TARGET_FILE_BYTES,
    tables: Tables | None = None,
) -> DataFrame:
    """Build gold ``sales`` from the silver tables of ``source_db`` and publish it.

    Writes ``<target_root>/sales/`` (replacing earlier gold), registers
    ``<gold_db>.sales`` and returns the table read back from the catalog.
    """
    t = tables or from_database(spark, source_db)
    gold = build_sales(t)
    path = table_path(target_root, "sales")
    write_sized(gold, path, n_files=n_files, target_bytes=target_bytes)
    gold_db = gold_db or f"{source_db}_gold"
    catalog.register_table(spark, gold_db, "sales", path)
    return catalog.read_table(spark, gold_db, "sales")
