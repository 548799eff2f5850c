"""Registering lake folders as catalog tables and reading them back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    return database


def schema_ddl(schema) -> str:
    """Column list for CREATE TABLE from a StructType."""
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str = "parquet",
    partition_columns: list[str] | tuple[str, ...] = (),
    schema=None,
) -> str:
    """(Re)register ``database.table`` as an external table over ``path``.

    The schema is taken from the files each time unless given, so a
    re-registration picks up changed columns; partition folders are recovered
    into the catalog after registration.
    """
    ensure_database(spark, database)
    full = f"{quote(database)}.{quote(table)}"
    drop_table(spark, database, table)
    columns = f"({schema_ddl(schema)})" if schema is not None else ""
    parts = f"PARTITIONED BY ({', '.join(quote(c) for c in partition_columns)})" if partition_columns else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {full} {columns} USING {fmt} {parts} LOCATION '{location}'")
    if partition_columns:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def is_view(spark: SparkSession, database: str, table: str) -> bool:
    full = f"{quote(database)}.{quote(table)}"
    return spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "VIEW"


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Remove the catalog entry only; an external table's files are never deleted."""
    spark.sql(f"DROP {'VIEW' if is_view(spark, database, table) else 'TABLE'} IF EXISTS {quote(database)}.{quote(table)}")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole table by database and name, whatever its file format."""
    return spark.table(f"{quote(database)}.{quote(table)}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    if not spark.catalog.databaseExists(database):
        return []
    return sorted(t.name for t in spark.catalog.listTables(database))
