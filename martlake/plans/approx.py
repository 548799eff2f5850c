"""Approximate reports with bounded memory per task.

* distinct buying people per month with a HyperLogLog++ sketch (1 % relative
  standard deviation) instead of exact distinct sets
* delivery-day quantiles per state with Spark's mergeable percentile sketch
* the most sold products by item count (exact counts from a map-side
  combined aggregation, then a distributed top-k)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import time as T
from ..operators import clean
from ..sources.tables import as_tables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    orders = clean.purchases_with_person(t, "order_purchase_timestamp")
    return orders.groupBy(T.month_start("order_purchase_timestamp").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("approx_people")
    )


def approx_delivery_days_quantiles(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    delivered = clean.orders(t, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date").where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    days = T.fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days")
    cust = t.customers.select("customer_id", "customer_state")
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    per = (
        delivered.join(cust, "customer_id", "left")
        .select("customer_state", days)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n_delivered"), q.alias("_q"))
    )
    return per.select(
        "customer_state", "n_delivered", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")
    )


def approx_top_products(spark: SparkSession, source, k: int = 20) -> DataFrame:
    t = as_tables(spark, source)
    counts = (
        clean.items(t, "product_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_items"))
    )
    top = counts.orderBy(F.col("approx_items").desc(), F.col("product_id").asc()).limit(k)
    return top.select("product_id", "approx_items")
