"""Gold jobs and the reports defined over the gold ``sales`` rows.

Every function takes ``(spark, source)`` where ``source`` is a folder of raw
Parquet tables, ``db:<database>`` or a :class:`~martlake.sources.tables.Tables`.
Reports that only read gold rows build them lazily from the source (Spark plans
the joins together with the report); the publishing jobs write and register
real tables in the shared work folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import CENTS, cents, money_sum
from ..functions.text import canonical_text
from ..functions.width import row_width as width_of
from ..operators import clean, layout
from ..operators import sales as S
from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import read_parquet, table_path, write_parquet
from ..sources.tables import Tables, as_tables
from . import jobs
from .quality import canonical_products


def _gold(spark: SparkSession, source) -> DataFrame:
    return S.build_sales(as_tables(spark, source))


def _registered_source(spark: SparkSession, source) -> tuple[str, Tables]:
    """A catalog database holding the source tables (registered when given as a folder)."""
    if isinstance(source, str) and source.startswith("db:"):
        return source[3:], as_tables(spark, source)
    if isinstance(source, str):
        db = unique_name("silver")
        jobs.register_folder(spark, source, db)
        return db, as_tables(spark, f"db:{db}")
    raise TypeError("publishing jobs need a folder or a catalog database as their source")


def silver_to_gold(spark: SparkSession, source) -> DataFrame:
    """Flagship job: build, size, write and register gold ``sales``; returns it read back."""
    db, _ = _registered_source(spark, source)
    root = new_work_dir(spark, "gold")
    return jobs.silver_to_gold(spark, db, root, gold_db=unique_name("gold"))


def sales_projection(spark: SparkSession, source) -> DataFrame:
    """The joined rows (keys still present) narrowed to gold's sixteen columns, nothing written."""
    return S.sales_projection(S.sales_joined(as_tables(spark, source)))


def select_fields(spark: SparkSession, source) -> DataFrame:
    """``order_items`` narrowed to the six columns the gold build uses."""
    return S.select_fields(as_tables(spark, source).order_items, "order_items")


def join_orders(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    return S.join_orders(S.select_fields(t.order_items, "order_items"), S.select_fields(t.orders, "orders"))


def join_products(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    items = t.order_items.select("order_id", "order_item_id", "product_id", "price")
    joined = S.join_products(items, S.select_fields(t.products, "products"))
    return joined.select("order_id", "order_item_id", "product_id", "price", "product_category_name")


def join_customers(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    orders = t.orders.select("order_id", "customer_id", "order_status")
    joined = S.join_customers(orders, S.select_fields(t.customers, "customers"))
    return joined.select("order_id", "customer_id", "order_status", "customer_unique_id", "customer_city")


def join_payments(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    items = t.order_items.select("order_id", "order_item_id", "price")
    return S.join_payments(items, S.select_fields(t.order_payments, "order_payments"))


def revenue_by_category(spark: SparkSession, source) -> DataFrame:
    """Items and exact revenue per category, undoing the item x payment fan-out of gold."""
    gold = _gold(spark, source)
    tuples = gold.select("order_id", "order_item_id", "product_category_name", "price").distinct()
    return tuples.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("revenue")
    )


def payments_by_type(spark: SparkSession, source) -> DataFrame:
    """Payments counted once per order: gold rows of each order's least item id.

    The least item id per order is a map-side combined aggregate joined back
    on (order_id, order_item_id), so an order with very many rows is split by
    adaptive skew handling instead of landing whole in one window task.
    """
    gold = _gold(spark, source)
    firsts = gold.groupBy("order_id").agg(F.min("order_item_id").alias("order_item_id"))
    kept = gold.join(firsts, ["order_id", "order_item_id"], "inner").where(F.col("payment_type").isNotNull())
    return kept.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"), money_sum("payment_value").alias("paid")
    )


def late_deliveries_by_city(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and late deliveries per customer city, as stored."""
    gold = _gold(spark, source)
    tuples = (
        gold.where(F.col("order_status") == "delivered")
        .select("order_id", "customer_city", "order_delivered_customer_date", "order_estimated_delivery_date")
        .distinct()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return tuples.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("n_delivered"), F.count(F.when(late, 1)).alias("n_late")
    )


def row_count(spark: SparkSession, source) -> DataFrame:
    """Number of gold rows, repeats included (0 for empty input)."""
    return _gold(spark, source).agg(F.count(F.lit(1)).alias("n_rows"))


def row_width(spark: SparkSession, source) -> DataFrame:
    """Distribution of estimated gold row widths: one row per width with its row count."""
    gold = _gold(spark, source)
    return gold.select(width_of(gold).alias("width")).groupBy("width").agg(F.count(F.lit(1)).alias("n_rows"))


def mean_row_width(spark: SparkSession, source) -> DataFrame:
    """Mean estimated width over every gold row (no sampling); null for empty input."""
    return layout.width_stats(_gold(spark, source)).select("mean_width")


def size_estimate(spark: SparkSession, source) -> DataFrame:
    """Gold file counts at a 1 MiB and a 128 MiB target."""
    return layout.size_estimate(_gold(spark, source), [1024 * 1024, layout.TARGET_FILE_BYTES])


def sized_repartition(spark: SparkSession, source, target_bytes: int = 1024 * 1024) -> DataFrame:
    """Write gold in the estimated number of files (1 MiB target) and report files and rows read back."""
    gold = _gold(spark, source)
    path = new_work_dir(spark, "sized-gold")
    n_files = jobs.write_sized(gold, path, target_bytes=target_bytes)
    back = read_parquet(spark, path).select(F.input_file_name().alias("_file"))
    per_file = back.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.lit(n_files).cast("bigint").alias("n_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.min("rows").cast("bigint").alias("min_file_rows"),
        F.max("rows").cast("bigint").alias("max_file_rows"),
    )


def clean_sales_rows(t: Tables) -> DataFrame:
    """One row per sold item, with its part of what was paid for the order.

    Gold pairs every item with every payment of its order, so money there can't
    be summed as it is.  Here the order's payments are divided over its items by
    price plus freight (evenly if those are all 0), so goods, freight and
    ``paid`` add up.
    """
    nothing = F.lit(0).cast(CENTS)
    value = F.coalesce(cents("price"), nothing) + F.coalesce(cents("freight_value"), nothing)
    items = clean.items(t, "product_id", "shipping_limit_date", "price", "freight_value").withColumn("value", value)
    per_order = items.groupBy("order_id").agg(F.sum("value").alias("order_value"), F.count(F.lit(1)).alias("order_items"))
    payments = clean.payments(t, "payment_value").groupBy("order_id").agg(F.sum(cents("payment_value")).alias("order_paid"))
    people = t.customers.select("customer_id", "customer_unique_id", canonical_text("customer_city").alias("customer_city"))
    orders = clean.orders(t).drop("landed_at").join(people, "customer_id", "left")
    part = F.when(F.col("order_value") == 0, 1 / F.col("order_items")).otherwise(
        F.col("value").cast("double") / F.col("order_value").cast("double")
    )
    return (
        items.join(per_order, "order_id")
        .join(payments, "order_id", "left")
        .join(orders, "order_id", "left")
        .join(canonical_products(t.products), "product_id", "left")
        .withColumn("paid", F.coalesce(F.col("order_paid").cast("double"), F.lit(0.0)) * part)
        .select(*[c for c in S.SALES_COLUMNS if c not in ("payment_type", "payment_value")], "paid")
    )


def clean_sales(spark: SparkSession, source) -> DataFrame:
    """Publish gold ``sales`` and, beside it, ``clean_sales``; returns the latter read back."""
    db, t = _registered_source(spark, source)
    root, gold_db = new_work_dir(spark, "gold"), unique_name("gold")
    jobs.silver_to_gold(spark, db, root, gold_db=gold_db)
    path = write_parquet(clean_sales_rows(t), table_path(root, "clean_sales"))
    catalog.register_table(spark, gold_db, "clean_sales", path)
    return catalog.read_table(spark, gold_db, "clean_sales")


def gold_fanout_check(spark: SparkSession, source) -> DataFrame:
    """Per order of the items: gold rows predicted by the join rules against gold rows built.

    An item row yields max(1, product rows) x max(1, payment rows) x the rows its
    order contributes, where each order row contributes max(1, its customer
    rows) and a missing order contributes one row of nulls.
    """
    t = as_tables(spark, source)
    items = t.order_items.select("order_id", "product_id")
    product_rows = t.products.groupBy("product_id").agg(F.count(F.lit(1)).alias("r"))
    payment_rows = t.order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
    customer_rows = t.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    order_rows = (
        t.orders.select("order_id", "customer_id")
        .join(customer_rows, "customer_id", "left")
        .groupBy("order_id")
        .agg(F.sum(F.greatest(F.lit(1), F.coalesce(F.col("c"), F.lit(0)))).cast("bigint").alias("oc"))
    )
    factor = (
        F.greatest(F.lit(1), F.coalesce(F.col("r"), F.lit(0))).cast("bigint")
        * F.greatest(F.lit(1), F.coalesce(F.col("p"), F.lit(0))).cast("bigint")
        * F.coalesce(F.col("oc"), F.lit(1)).cast("bigint")
    )
    expected = (
        items.join(product_rows, "product_id", "left")
        .join(order_rows, "order_id", "left")
        .join(payment_rows, "order_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_rows"), F.sum(factor).cast("bigint").alias("expected_rows"))
    )
    built = S.build_sales(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("gold_rows"))
    out = expected.join(built, "order_id", "left").select(
        "order_id",
        "item_rows",
        "expected_rows",
        F.coalesce(F.col("gold_rows"), F.lit(0)).cast("bigint").alias("gold_rows"),
    )
    return out.withColumn("ok", F.col("gold_rows") == F.col("expected_rows"))


def write_partitioned_by_month(gold: DataFrame, path: str) -> None:
    """Write gold with one folder per purchase month (``yyyy-MM``; null month for missing orders).

    The rebalance hint lets adaptive execution cut large months into several
    evenly sized files and merge small ones, instead of one writer per month.
    """
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")
    staged = gold.select("*", month).hint("rebalance", "purchase_month")
    write_parquet(staged, path, partition_by=["purchase_month"])


def gold_partitioned_write(spark: SparkSession, source) -> DataFrame:
    """Gold written partitioned by purchase month, registered, and counted per partition."""
    gold = _gold(spark, source)
    path = new_work_dir(spark, "gold-by-month")
    write_partitioned_by_month(gold, path)
    db = unique_name("gold")
    schema = gold.schema.add("purchase_month", "string")
    catalog.register_table(spark, db, "sales_by_month", path, partition_columns=["purchase_month"], schema=schema)
    back = catalog.read_table(spark, db, "sales_by_month")
    return back.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("n_rows"))


def read_month(spark: SparkSession, path: str, month: str, schema=None) -> DataFrame:
    """Read one purchase month of a month-partitioned gold folder (only its folder is listed)."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col("purchase_month") == month)
