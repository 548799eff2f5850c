"""Keeping the catalog in step with a layer's folders, and the whole raw-to-gold flow.

``crawl_layer`` registers each table folder of a layer as a catalog table
whose schema is taken from the files on every crawl.  A repeat crawl
compares each folder's file fingerprint (file count, bytes and an
order-independent hash of path, size and modification time, computed by a
distributed listing that never reads file contents) with the one stored on the
table: changed folders are re-registered, vanished folders have their catalog
entry dropped (files are never deleted), the rest are left alone.

``full_refresh`` runs crawl bronze -> bronze to silver -> register silver ->
silver to gold -> register gold in one application; any failing step raises
and stops the flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import build_sales
from ..session import shared_root
from ..sources import catalog
from ..sources import csv_files as C
from ..sources.parquet import read_parquet, write_parquet
from ..sources.paths import folders
from ..sources.versions import VersionedTable
from . import ingest, jobs
from .changes import with_month
from .exports import ExportTable

FINGERPRINT_PROPERTY = "martlake.fingerprint"
ROOT_PROPERTY = "martlake.layer_root"


def folder_fingerprints(spark: SparkSession, layer_root: str) -> dict[str, str]:
    """Fingerprint of each table folder of the layer: {table_name: fingerprint}."""
    root = layer_root.rstrip("/")
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.{csv,parquet}")
            .load(root)
            .select("path", "length", "modificationTime")
        )
    except Exception as err:  # an absent layer folder holds no tables
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    table = F.split(C.relative_path(F.col("path"), root), "/").getItem(0)
    per_table = listing.groupBy(table.alias("table_name")).agg(
        F.concat_ws(
            ":",
            F.count(F.lit(1)).cast("string"),
            F.sum("length").cast("string"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).cast("string"),
        ).alias("fingerprint")
    )
    return {r["table_name"]: r["fingerprint"] for r in per_table.collect()}


def _stored_fingerprint(spark: SparkSession, database: str, table: str) -> tuple[str | None, str | None]:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {catalog.quote(database)}.{catalog.quote(table)}").collect()}
    return props.get(FINGERPRINT_PROPERTY), props.get(ROOT_PROPERTY)


def _mark(spark: SparkSession, database: str, table: str, fingerprint: str, root: str) -> None:
    full = f"{catalog.quote(database)}.{catalog.quote(table)}"
    kind = "VIEW" if catalog.is_view(spark, database, table) else "TABLE"
    spark.sql(f"ALTER {kind} {full} SET TBLPROPERTIES ('{FINGERPRINT_PROPERTY}' = '{fingerprint}', '{ROOT_PROPERTY}' = '{root}')")


def _register_parquet(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register a Parquet folder with the columns of all its files and its partition folders, if it has any."""
    schema = read_parquet(spark, path, merge_schema=True).schema
    parts = [c for c in schema.names if any(f.startswith(f"{c}=") for f in folders(spark, path))]
    catalog.register_table(spark, database, table, path, partition_columns=parts, schema=schema)


def exports_of(spark: SparkSession, database: str, table: str, store: str | None = None) -> ExportTable:
    """The exports that a crawl registered, or is to register, as ``database.table``."""
    return ExportTable(spark, database, table, f"{store or shared_root(spark)}/exports/{database}")


def crawl_layer(spark: SparkSession, layer_root: str, database: str, store: str | None = None) -> DataFrame:
    """Create, update or drop catalog tables to match the layer's folders.

    A folder of Parquet files is registered where it is.  Of CSV folders, new and
    changed files are parsed; the well-formed records are kept below ``store`` (in
    the shared folder by default) and registered with every column bound by its name
    in each file's header, and with the types that all values in the files fit.

    Returns one row per table seen now or before: table_name, action
    (created, updated, unchanged, dropped) and n_rows (rows the table reads
    after the crawl; 0 when dropped).
    """
    root = layer_root.rstrip("/")
    catalog.ensure_database(spark, database)
    now = folder_fingerprints(spark, root)
    before = {}
    for table in catalog.list_tables(spark, database):
        fp, owner = _stored_fingerprint(spark, database, table)
        if owner == root:
            before[table] = fp
    actions = {t: "created" if t not in before else "unchanged" if before[t] == fp else "updated" for t, fp in now.items()}
    changed = [t for t in now if actions[t] != "unchanged"]
    as_parquet = {t for t in changed if _holds_parquet(spark, f"{root}/{t}")}
    from_csv = [t for t in changed if t not in as_parquet]
    for table in as_parquet:
        _register_parquet(spark, database, table, f"{root}/{table}")
    for table in from_csv:
        exports_of(spark, database, table, store).load(f"{root}/{table}")
    for table in changed:
        _mark(spark, database, table, now[table], root)
    for table in before.keys() - now.keys():
        catalog.drop_table(spark, database, table)
        actions[table] = "dropped"
    rows = [(t, a, catalog.read_table(spark, database, t).count() if t in now else 0) for t, a in sorted(actions.items())]
    return spark.createDataFrame(rows, "table_name string, action string, n_rows bigint")


def column_nulls(spark: SparkSession, database: str) -> DataFrame:
    """Type, rows and nulls of every column of every table in ``database``."""
    out = spark.createDataFrame([], "table_name string, column_name string, data_type string, n_rows bigint, n_null bigint")
    for table in catalog.list_tables(spark, database):
        rows = catalog.read_table(spark, database, table)
        counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"held_{i}") for i, c in enumerate(rows.columns)])
        each = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "n_rows", (F.col("n_rows") - F.col(f"held_{i}")).alias("n_null"))
            for i, f in enumerate(rows.schema.fields)
        ]
        out = out.unionByName(counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*each))))
    return out


def _holds_parquet(spark: SparkSession, folder: str) -> bool:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return not files.select("path").isEmpty()


def full_refresh(
    spark: SparkSession, bronze_root: str, work_root: str, bronze_db: str, silver_db: str, gold_db: str
) -> DataFrame:
    """Raw CSV folders to a registered gold ``sales`` table in one application."""
    crawl_layer(spark, bronze_root, bronze_db, work_root)
    conform_exports(spark, bronze_db, work_root, silver_db)
    return jobs.silver_to_gold(spark, silver_db, f"{work_root}/gold", gold_db=gold_db, tables=ingest.silver_tables(spark, silver_db))


def conform_exports(spark: SparkSession, bronze_db: str, work_root: str, silver_db: str) -> None:
    """Write every crawled export table to silver with the columns and types that silver declares."""
    for table in catalog.list_tables(spark, bronze_db):
        path = write_parquet(exports_of(spark, bronze_db, table, work_root).conformed(), f"{work_root}/silver/{table}")
        catalog.register_table(spark, silver_db, table, path)


def publish_exports(gold: VersionedTable, bronze_db: str, work_root: str, silver_db: str) -> int:
    """Bring silver and gold in line with the crawled exports as a whole; returns gold's version."""
    conform_exports(gold.spark, bronze_db, work_root, silver_db)
    return gold.publish(with_month(build_sales(ingest.silver_tables(gold.spark, silver_db))))


def recall_files(gold: VersionedTable, bronze_db: str, work_root: str, silver_db: str, files: DataFrame) -> int:
    """Withdraw export ``files`` (path): their records leave the store and silver, and gold is built without them.

    Records that other files hold too stay as often as those hold them.  Later
    crawls pass over recalled files, and recalling them again changes nothing.
    """
    spark, changed = gold.spark, False
    for table in catalog.list_tables(spark, bronze_db):
        exports = exports_of(spark, bronze_db, table, work_root)
        held = exports.files().select("_file")
        # a path may be given with or without its file system
        named = held.join(files, F.regexp_replace("_file", "^[a-z0-9]+:(//[^/]*)?", "") == F.regexp_replace("path", "^[a-z0-9]+:(//[^/]*)?", ""), "left_semi")
        changed |= exports.recall(named)
    return publish_exports(gold, bronze_db, work_root, silver_db) if changed else gold.current()
