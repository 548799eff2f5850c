"""Data-quality reports and cleaned reference data built before gold.

* referential integrity counts between the five tables
* a profile of every raw column (rows, nulls, exact distinct values)
* canonical spellings of customer cities and product categories
* exact-row de-duplication of the item and payment exports
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_text
from ..operators import clean
from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import table_path, write_parquet
from ..sources.tables import PHYSICAL_NAMES, SOURCE_TABLES, as_tables


def referential_integrity_report(spark: SparkSession, source) -> DataFrame:
    """Broken references between items, orders, products, customers and payments (one row per check)."""
    t = as_tables(spark, source)
    order_ids = t.orders.select("order_id").distinct()
    item_keys = t.order_items.select("order_id", "order_item_id", "product_id").distinct()
    checks = {
        "items_without_order": item_keys.join(order_ids, "order_id", "left_anti").select(
            "order_id", "order_item_id"
        ).distinct(),
        "items_without_product": item_keys.join(
            t.products.select("product_id").distinct(), "product_id", "left_anti"
        ).select("order_id", "order_item_id").distinct(),
        "orders_without_customer": t.orders.select("order_id", "customer_id")
        .join(t.customers.select("customer_id"), "customer_id", "left_anti")
        .select("order_id")
        .distinct(),
        "payments_without_order": t.order_payments.select("order_id", "payment_sequential")
        .distinct()
        .join(order_ids, "order_id", "left_anti"),
        "orders_without_items": order_ids.join(t.order_items.select("order_id"), "order_id", "left_anti"),
        "orders_without_payment": order_ids.join(t.order_payments.select("order_id"), "order_id", "left_anti"),
    }
    rows = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")
        for name, df in checks.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """rows, nulls and exact distinct non-null values of every column of ``df``.

    Values are unpivoted to (column, value-as-text) and counted with a
    map-side combined aggregation, so a hot value is pre-aggregated before the
    shuffle and no per-column distinct set is held in one task.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
    )
    nulls = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), (F.col("n_rows") - F.col(f"nn_{i}")).alias("n_null"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("s")
    ).select("s.*").where(F.col("v").isNotNull())
    distinct = cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return nulls.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        "n_null",
        F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"),
    )


def column_profile(spark: SparkSession, source) -> DataFrame:
    """Profile of every column of the five raw tables."""
    t = as_tables(spark, source)
    parts = [profile_table(t.get(name), PHYSICAL_NAMES[name]) for name in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def canonical_city_names(spark: SparkSession, source) -> DataFrame:
    """Each raw city spelling with its canonical form and the customers rows carrying it."""
    t = as_tables(spark, source)
    spellings = (
        t.customers.where(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    return spellings.select("customer_city", canonical_text("customer_city").alias("canonical_city"), "n_customers")


def canonical_products(products: DataFrame) -> DataFrame:
    """One row per product_id with its least non-null canonical category (null if none)."""
    pairs = products.select("product_id", "product_category_name").distinct()
    folded = pairs.withColumn("_canon", canonical_text("product_category_name"))
    return folded.groupBy("product_id").agg(F.min("_canon").alias("product_category_name"))


def canonical_categories(spark: SparkSession, source) -> DataFrame:
    """Write a cleaned silver products table (one canonical category per product) and return it."""
    t = as_tables(spark, source)
    path = table_path(new_work_dir(spark, "silver"), "products")
    write_parquet(canonical_products(t.products), path)
    db = unique_name("silver")
    catalog.register_table(spark, db, "products", path)
    return catalog.read_table(spark, db, "products")


def dedupe_exact_rows(spark: SparkSession, source) -> DataFrame:
    """Write de-duplicated silver order_items and order_payments; return the items read back.

    Running it again over its own output changes nothing (distinct is idempotent).
    """
    t = as_tables(spark, source)
    root = new_work_dir(spark, "silver-dedup")
    db = unique_name("silver")
    for name, df in (("order_items", clean.items(t)), ("order_payments", clean.payments(t))):
        path = table_path(root, name)
        write_parquet(df, path)
        catalog.register_table(spark, db, name, path)
    return catalog.read_table(spark, db, "order_items")
