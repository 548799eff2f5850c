"""Frequent product sets over order baskets.

A basket is the set of distinct non-null products of an order's items.  With
B non-empty baskets the support threshold is ``max(3, ceil(0.0001 * B))``
baskets.  Mining uses Spark ML's parallel FP-growth: items are ranked by
frequency, each basket is projected onto conditional pattern bases grouped by
item, and every group grows its sets one item at a time on its own executor.
No candidate list is materialised and infrequent items are pruned before any
basket is projected.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT_BASKETS = 3
MIN_SUPPORT_FRACTION = 0.0001


def baskets(items: DataFrame) -> DataFrame:
    """One row per order with at least one product: order_id, products (distinct, sorted)."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )


def support_threshold(n_baskets: int) -> int:
    return max(MIN_SUPPORT_BASKETS, math.ceil(MIN_SUPPORT_FRACTION * n_baskets))


def frequent_sets(basket_df: DataFrame, min_baskets: int, n_baskets: int, min_size: int = 2) -> DataFrame:
    """Every product set of at least ``min_size`` members contained in ``min_baskets`` baskets or more."""
    if n_baskets == 0:
        return basket_df.sparkSession.createDataFrame([], "products array<string>, size bigint, n_orders bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half a basket below the
    # threshold makes that ceiling exactly ``min_baskets`` despite rounding.
    fraction = (min_baskets - 0.5) / n_baskets
    model = FPGrowth(itemsCol="products", minSupport=fraction, minConfidence=1.0).fit(basket_df)
    sets = model.freqItemsets
    return sets.where(F.size("items") >= min_size).select(
        F.sort_array("items").alias("products"),
        F.size("items").cast("bigint").alias("size"),
        F.col("freq").cast("bigint").alias("n_orders"),
    )
