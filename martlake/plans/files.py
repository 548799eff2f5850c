"""Layer file jobs: Parquet round trips, reload modes, partitioned layouts, catalog reads
and bronze-to-silver copies.

Each function takes ``(spark, source)``; the ones that write take a fresh
folder below the session's shared work folder and register what they write in
a fresh catalog database, so runs never collide and returned DataFrames stay
readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import read_parquet, table_path, write_parquet
from ..sources.tables import PHYSICAL_NAMES, SOURCE_TABLES, as_tables
from . import jobs


def parquet_scan(spark: SparkSession, source) -> DataFrame:
    """order_items written as a Parquet folder and read back by path with its stored schema."""
    t = as_tables(spark, source)
    path = table_path(new_work_dir(spark, "parquet-scan"), "order_items")
    write_parquet(t.order_items, path)
    return read_parquet(spark, path)


def parquet_sink(spark: SparkSession, source) -> DataFrame:
    """customers written to ``<root>/customers/`` as Snappy Parquet and read back losslessly."""
    t = as_tables(spark, source)
    path = table_path(new_work_dir(spark, "parquet-sink"), "customers")
    write_parquet(t.customers, path)
    return read_parquet(spark, path)


def reload_write(spark: SparkSession, source) -> DataFrame:
    """order_payments written twice into one folder per mode; rows read back per mode."""
    t = as_tables(spark, source)
    root = new_work_dir(spark, "reload")
    counts = []
    for mode in ("append", "overwrite"):
        path = table_path(root, mode)
        write_parquet(t.order_payments, path, mode=mode)
        write_parquet(t.order_payments, path, mode=mode)
        counts.append(read_parquet(spark, path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(mode).alias("mode"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def write_orders_by_status(orders: DataFrame, path: str) -> None:
    """shop_orders with one folder per order_status (rebalanced so big statuses get several files)."""
    write_parquet(orders.hint("rebalance", "order_status"), path, partition_by=["order_status"])


def partitioned_scan(spark: SparkSession, source, status: str = "canceled") -> DataFrame:
    """Orders written partitioned by status; one status read back, touching only its folder."""
    t = as_tables(spark, source)
    path = table_path(new_work_dir(spark, "orders-by-status"), "shop_orders")
    write_orders_by_status(t.orders, path)
    db = unique_name("silver")
    catalog.register_table(spark, db, "shop_orders", path, partition_columns=["order_status"], schema=t.orders.schema)
    back = catalog.read_table(spark, db, "shop_orders").where(F.col("order_status") == status)
    return back.select(*t.orders.columns)


def catalog_scan(spark: SparkSession, source) -> DataFrame:
    """shop_orders registered in a silver database and read back by database and name."""
    t = as_tables(spark, source)
    path = table_path(new_work_dir(spark, "catalog-scan"), "shop_orders")
    write_parquet(t.orders, path)
    db = unique_name("silver")
    catalog.register_table(spark, db, "shop_orders", path)
    return catalog.read_table(spark, db, "shop_orders")


def bronze_to_silver(spark: SparkSession, source) -> DataFrame:
    """Register the raw tables as a bronze database and copy them to silver Parquet."""
    t = as_tables(spark, source)
    bronze = unique_name("bronze")
    catalog.ensure_database(spark, bronze)
    if isinstance(source, str) and not source.startswith("db:"):
        jobs.register_folder(spark, source, bronze)
    else:
        for name in SOURCE_TABLES:
            t.get(name).createOrReplaceTempView(f"_{bronze}_{name}")
            spark.sql(f"CREATE TABLE {bronze}.{PHYSICAL_NAMES[name]} USING parquet AS SELECT * FROM _{bronze}_{name}")
    root = new_work_dir(spark, "silver")
    return jobs.bronze_to_silver(spark, bronze, root, silver_db=unique_name("silver"))
