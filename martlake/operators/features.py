"""Order-level features known at purchase time, shared by the predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import time as T
from ..sources.tables import Tables
from . import clean


def order_features(t: Tables) -> DataFrame:
    """One row per current order with purchase-time features.

    Items are aggregated per order first (map-side combined), then joined to
    the order and its customer, so no window or join runs over raw item rows
    keyed by a hot product or seller.
    """
    cats = (
        t.products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_id")
        .agg(F.min("product_category_name").alias("category"))
    )
    items = clean.items(t, "product_id", "seller_id", "price", "freight_value").join(cats, "product_id", "left")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("goods"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.count_distinct("product_id").alias("n_products"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    cust = t.customers.select("customer_id", "customer_state", "customer_zip_code_prefix", "customer_unique_id")
    columns = ("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = clean.orders(t, *columns).join(per_order, "order_id", "left").join(cust, "customer_id", "left")
    purchase = F.col("order_purchase_timestamp")
    return orders.select(
        "*",
        T.fractional_days(purchase, "order_estimated_delivery_date").alias("promised_days"),
        F.month(purchase).cast("double").alias("purchase_month_of_year"),
        F.dayofweek(purchase).cast("double").alias("purchase_weekday"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        F.coalesce(F.expr("try_cast(customer_zip_code_prefix as double)"), F.lit(-1.0)).alias("zip_number"),
        F.coalesce("customer_state", F.lit("?")).alias("state"),
        F.when(F.size("categories") > 0, F.col("categories")).otherwise(F.array(F.lit("?"))).alias("order_categories"),
    )
