"""Business reports over the cleaned order tables.

Every report takes ``(spark, source)`` (a folder of raw Parquet tables,
``db:<database>`` or :class:`~martlake.sources.tables.Tables`) and returns a
lazy DataFrame.  Common definitions (see :mod:`martlake.operators.clean`):
items are the distinct rows of ``order_items``, an order is the latest
exported version of its ``order_id`` and payments are the distinct rows of
``order_payments``; an order's person is the ``customer_unique_id`` of its
customer.  Money totals are exact cent sums returned as doubles.

Scale notes: each report aggregates before it ranks or windows, so every
window runs over a table bounded by a dimension (days, months, sellers,
categories, distinct lag values), never over raw rows grouped by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import time as T
from ..functions.money import CENTS, cents, money_sum
from ..functions.text import canonical_text
from ..operators import clean
from ..sources.tables import as_tables

# Reference instant for recency: the first moment after the data ends.
RECENCY_REFERENCE = "2024-01-01 00:00:00"
# Slices of revenue that sellers are ranked in, for each factor of e.
REVENUE_SLICES_PER_E = 50


def _exact_quantile_from_counts(counts: DataFrame, group: str, value: str, n: str, q_percent: int) -> DataFrame:
    """Smallest ``value`` per ``group`` whose cumulative count reaches ``q_percent`` % of the group.

    ``counts`` holds one row per (group, value) with its row count ``n``; the
    window runs over distinct values only, so a group with billions of rows
    but few distinct values stays small.
    """
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(group)
    ranked = counts.select(
        group, value, F.sum(n).over(w).alias("_cum"), F.sum(n).over(total).alias("_total")
    )
    reached = ranked.where(F.col("_cum") * 100 >= F.col("_total") * q_percent)
    return reached.groupBy(group).agg(F.min(value).alias(f"p{q_percent}"))


def repeat_customers(spark: SparkSession, source) -> DataFrame:
    """People with at least two orders, with their first and last purchase."""
    t = as_tables(spark, source)
    orders = clean.purchases_with_person(t, "order_purchase_timestamp")
    return (
        orders.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .where(F.col("n_orders") >= 2)
    )


def _paid_per_order(t) -> DataFrame:
    """Exact paid amount (decimal) per order over the distinct payments."""
    return clean.payments(t, "payment_value").groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))


def customer_rfm(spark: SparkSession, source) -> DataFrame:
    """Recency (days to the reference instant), frequency and monetary value over delivered orders."""
    t = as_tables(spark, source)
    delivered = clean.purchases_with_person(t, "order_status", "order_purchase_timestamp").where(F.col("order_status") == "delivered")
    with_paid = delivered.join(_paid_per_order(t), "order_id", "left")
    ref = F.lit(RECENCY_REFERENCE).cast("timestamp_ntz")
    return with_paid.groupBy("customer_unique_id").agg(
        T.whole_days_floor(F.max("order_purchase_timestamp"), ref).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("paid").cast("double").alias("monetary"),
    )


def monthly_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Distinct people of each first-purchase-month cohort buying again in each later month."""
    t = as_tables(spark, source)
    person_month = (
        clean.purchases_with_person(t, "order_purchase_timestamp")
        .select("customer_unique_id", T.month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    tagged = person_month.withColumn("cohort", cohort).withColumn(
        "month_offset", F.months_between("month", "cohort").cast("bigint")
    )
    counts = tagged.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("n_people"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("n_people"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size.cast("bigint"))


def _order_categories(t) -> DataFrame:
    """Distinct (order_id, category) over items' products; categories as stored, non-null."""
    cats = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    ).distinct()
    return (
        clean.items(t, "product_id")
        .select("order_id", "product_id")
        .join(cats, "product_id", "inner")
        .select("order_id", "product_category_name")
        .distinct()
    )


def category_co_purchase(spark: SparkSession, source) -> DataFrame:
    """Orders shared by each unordered pair of different categories.

    Pairs are formed inside an order from its *distinct* categories, so the
    work per order is bounded by the number of categories, not by its items.
    """
    t = as_tables(spark, source)
    per_order = _order_categories(t).groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_category_name")).alias("cats")
    )
    pairs = per_order.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cats",
                    lambda a: F.transform(F.filter("cats", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def installments_by_payment_type(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    columns = ("payment_type", "payment_value", "payment_installments")
    return clean.payments(t, *columns).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        money_sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def _items_with_order(t, *item_columns: str, order_columns: tuple[str, ...] = ("order_purchase_timestamp",)) -> DataFrame:
    """Distinct items joined to their current order (items without an order are dropped)."""
    orders = clean.orders(t, *order_columns).drop("landed_at")
    return clean.items(t, *item_columns).join(orders, "order_id", "inner")


def daily_revenue_running_total(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    daily = (
        _items_with_order(t, "price")
        .groupBy(T.day_of("order_purchase_timestamp").alias("day"))
        .agg(F.sum(cents("price")).alias("revenue"))
    )
    # One row per day: the running window is bounded by the calendar.
    running = F.sum(F.coalesce("revenue", F.lit(0).cast(CENTS))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "day", F.col("revenue").cast("double").alias("revenue"), running.cast("double").alias("cumulative_revenue")
    )


def approval_lag_percentiles(spark: SparkSession, source) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of approval lag (whole seconds) per month."""
    t = as_tables(spark, source)
    lags = (
        clean.orders(t, "order_purchase_timestamp", "order_approved_at")
        .where(F.col("order_approved_at").isNotNull())
        .select(
            T.month_start("order_purchase_timestamp").alias("month"),
            T.whole_seconds_floor("order_purchase_timestamp", "order_approved_at").alias("lag"),
        )
    )
    counts = lags.groupBy("month", "lag").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("month").agg(F.sum("n").cast("bigint").alias("n_orders"))
    p50 = _exact_quantile_from_counts(counts, "month", "lag", "n", 50)
    p90 = _exact_quantile_from_counts(counts, "month", "lag", "n", 90)
    return sizes.join(p50, "month").join(p90, "month").select(
        "month", "n_orders", F.col("p50").cast("bigint").alias("p50_seconds"), F.col("p90").cast("bigint").alias("p90_seconds")
    )


def seller_revenue_pareto(spark: SparkSession, source) -> DataFrame:
    """Sellers ranked by revenue with the cumulative share of all revenue."""
    t = as_tables(spark, source)
    per_seller = (
        clean.items(t, "seller_id", "price")
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum(cents("price")).alias("revenue"))
    )
    # Sellers are ranked within slices of similar revenue; each slice starts from the totals of those above it.
    height = F.floor(F.log1p(F.greatest(F.col("revenue"), F.lit(0)).cast("double")) * REVENUE_SLICES_PER_E)
    sliced = per_seller.withColumn("slice", F.when(F.col("revenue").isNull(), -1).otherwise(height))
    zero = F.lit(0).cast(CENTS)
    above = Window.orderBy(F.col("slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("slice")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("revenue"), zero).alias("sum"))
        .select(
            "slice",
            F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
            F.coalesce(F.sum("sum").over(above), zero).alias("sum_above"),
            F.sum("sum").over(Window.partitionBy()).alias("total"),
        )
    )
    w = Window.partitionBy("slice").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    so_far = F.sum(F.coalesce("revenue", zero)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = sliced.withColumns({"place": F.row_number().over(w), "so_far": so_far})
    # a few hundred slices, however many sellers there are
    return ranked.join(F.broadcast(slices), "slice").select(
        "seller_id",
        (F.col("place") + F.col("n_above")).cast("bigint").alias("rank"),
        F.col("revenue").cast("double").alias("revenue"),
        F.when(F.col("total") != 0, (F.col("so_far") + F.col("sum_above")).cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
    )


def _with_share(sums: DataFrame, whole: str, amount: str) -> DataFrame:
    """Turn the exact ``amount`` into a double and add ``<amount>_share``: its part of the sum over ``whole``.

    The share is null where that sum is 0.
    """
    total = F.sum(amount).over(Window.partitionBy(whole))
    share = F.when(total != 0, F.col(amount).cast("double") / total.cast("double"))
    return sums.withColumn(f"{amount}_share", share).withColumn(amount, F.col(amount).cast("double"))


def seller_revenue_by_state(spark: SparkSession, source) -> DataFrame:
    """Goods revenue per seller and customer state, which shows the regions that a seller depends on.

    Items whose order, customer or state is missing count under a null state.
    """
    t = as_tables(spark, source)
    states = t.customers.select("customer_id", "customer_state")
    orders = clean.orders(t, "customer_id").join(states, "customer_id", "left").select("order_id", "customer_state")
    per_state = (
        clean.items(t, "seller_id", "price")
        .where(F.col("seller_id").isNotNull())
        .join(orders, "order_id", "left")
        .groupBy("seller_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("n_items"), F.coalesce(F.sum(cents("price")), F.lit(0).cast(CENTS)).alias("revenue"))
    )
    return _with_share(per_state, "seller_id", "revenue")


def payment_type_mix_by_month(spark: SparkSession, source) -> DataFrame:
    """How each purchase month's payments divide over the payment types; payments without an order have no month."""
    t = as_tables(spark, source)
    months = clean.orders(t, "order_purchase_timestamp").select(
        "order_id", T.month_start("order_purchase_timestamp").alias("month")
    )
    per_type = (
        clean.payments(t, "payment_type", "payment_value")
        .join(months, "order_id")
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.coalesce(F.sum(cents("payment_value")), F.lit(0).cast(CENTS)).alias("paid"))
    )
    return _with_share(per_type, "month", "paid")


def city_revenue_rank(spark: SparkSession, source) -> DataFrame:
    """Top three folded city spellings by revenue within each customer state."""
    t = as_tables(spark, source)
    cust = t.customers.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull()).select(
        "customer_id", "customer_state", "customer_city"
    )
    raw = (
        _items_with_order(t, "price", order_columns=("customer_id",))
        .join(cust, "customer_id", "inner")
        .groupBy("customer_state", "customer_city")
        .agg(F.sum(cents("price")).alias("revenue"))
    )
    # Fold spellings after aggregating: Python sees one row per (state, raw spelling).
    folded = raw.withColumn("city", canonical_text("customer_city")).groupBy("customer_state", "city").agg(
        F.sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("revenue").desc_nulls_last(), F.col("city").asc())
    return (
        folded.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= 3)
        .select("customer_state", "rank", "city", F.col("revenue").cast("double").alias("revenue"))
    )


def _delivered(t, *columns: str) -> DataFrame:
    return clean.orders(t, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date", *columns).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )


def delivery_estimate_gap_by_month(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    gap = T.fractional_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return (
        _delivered(t, "order_purchase_timestamp")
        .select(T.month_start("order_purchase_timestamp").alias("month"), gap.alias("gap"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.avg("gap").alias("avg_gap_days"),
            F.count(F.when(F.col("gap") < 0, 1)).alias("n_late"),
        )
    )


def order_totals(spark: SparkSession, source) -> DataFrame:
    """Per current order: items, goods value, freight, amount paid and payments."""
    t = as_tables(spark, source)
    per_items = clean.items(t, "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("items_price"),
        F.sum(cents("freight_value")).alias("items_freight"),
    )
    per_pay = clean.payments(t, "payment_value").groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("paid"), F.count(F.lit(1)).alias("n_payments")
    )
    orders = t.orders.select("order_id").distinct()
    joined = orders.join(per_items, "order_id", "left").join(per_pay, "order_id", "left")
    zero = F.lit(0.0)
    return joined.select(
        "order_id",
        F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        F.coalesce(F.col("items_price").cast("double"), zero).alias("items_price"),
        F.coalesce(F.col("items_freight").cast("double"), zero).alias("items_freight"),
        F.coalesce(F.col("paid").cast("double"), zero).alias("paid"),
        F.coalesce("n_payments", F.lit(0).cast("bigint")).alias("n_payments"),
    )


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Current orders with items whose payments differ from goods plus freight by more than a cent."""
    t = as_tables(spark, source)
    zero = F.lit(0).cast(CENTS)
    per_items = clean.items(t, "price", "freight_value").groupBy("order_id").agg(
        (F.coalesce(F.sum(cents("price")), zero) + F.coalesce(F.sum(cents("freight_value")), zero)).alias("due"),
        F.max(F.col("price").isNull() | F.col("freight_value").isNull()).alias("_item_null"),
    )
    per_pay = clean.payments(t, "payment_value").groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("paid"), F.max(F.col("payment_value").isNull()).alias("_pay_null")
    )
    orders = t.orders.select("order_id").distinct()
    joined = orders.join(per_items, "order_id", "inner").join(per_pay, "order_id", "left")
    paid = F.coalesce("paid", zero)
    return joined.where(F.abs(paid - F.col("due")) > F.lit(0.01)).select(
        "order_id",
        F.col("due").cast("double").alias("due"),
        paid.cast("double").alias("paid"),
        (paid - F.col("due")).cast("double").alias("difference"),
        (F.col("_item_null") | F.coalesce("_pay_null", F.lit(False))).alias("has_null"),
    )


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Orders, items, revenue and freight per purchase month (orders pre-aggregated first)."""
    t = as_tables(spark, source)
    per_order = _items_with_order(t, "price", "freight_value").groupBy("order_id", T.month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("revenue"),
        F.sum(cents("freight_value")).alias("freight"),
    )
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("freight").cast("double").alias("freight"),
    )


def order_status_counts(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    return clean.orders(t, "order_status").groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))


def delivery_time_by_state(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    days = T.fractional_days("order_purchase_timestamp", "order_delivered_customer_date")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    cust = t.customers.select("customer_id", "customer_state")
    return (
        _delivered(t, "customer_id", "order_purchase_timestamp")
        .join(cust, "customer_id", "left")
        .select("customer_state", days.alias("days"), late.alias("late"))
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
            F.count(F.when(F.col("late"), 1)).alias("n_late"),
        )
    )


def seller_late_rate(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    delivered = _delivered(t).select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
    )
    per_seller = (
        clean.items(t, "seller_id")
        .where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(delivered, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_items"), F.count(F.when(F.col("late"), 1)).alias("n_late"))
    )
    return per_seller.withColumn("late_rate", F.col("n_late") / F.col("n_items"))


def top_products_by_revenue(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest revenue (ties by product id)."""
    t = as_tables(spark, source)
    per_product = (
        clean.items(t, "product_id", "price")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(cents("price")).alias("revenue"), F.count(F.lit(1)).alias("n_items"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "product_id",
        F.col("revenue").cast("double").alias("revenue"),
        "n_items",
    )


def top_sellers_per_month(spark: SparkSession, source, k: int = 5) -> DataFrame:
    t = as_tables(spark, source)
    per = (
        _items_with_order(t, "seller_id", "price")
        .where(F.col("seller_id").isNotNull())
        .groupBy(T.month_start("order_purchase_timestamp").alias("month"), "seller_id")
        .agg(F.sum(cents("price")).alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "seller_id", F.col("revenue").cast("double").alias("revenue"))
    )


def basket_size_distribution(spark: SparkSession, source) -> DataFrame:
    t = as_tables(spark, source)
    sizes = clean.items(t, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("n").agg(F.count(F.lit(1)).alias("n_orders"))


def freight_share_by_category(spark: SparkSession, source) -> DataFrame:
    """Freight over goods plus freight per category; an item counts under each of its product's categories."""
    t = as_tables(spark, source)
    cats = (
        t.products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .distinct()
    )
    per = (
        clean.items(t, "product_id", "price", "freight_value")
        .select("product_id", "price", "freight_value")
        .join(cats, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(cents("freight_value")).alias("freight"),
            F.sum(cents("price")).alias("goods"),
        )
    )
    denom = F.coalesce("freight", F.lit(0).cast(CENTS)) + F.coalesce("goods", F.lit(0).cast(CENTS))
    share = F.when(denom != 0, F.col("freight").cast("double") / denom.cast("double"))
    return per.select(
        "product_category_name",
        "n_items",
        F.col("freight").cast("double").alias("freight"),
        F.col("goods").cast("double").alias("goods"),
        share.alias("freight_share"),
    )


def late_arrivals_report(spark: SparkSession, source, late_days: int = 30) -> DataFrame:
    """Rows landing more than ``late_days`` after their order's purchase, per table and landing month."""
    t = as_tables(spark, source)
    purchase = clean.orders(t, "order_purchase_timestamp").select("order_id", F.col("order_purchase_timestamp").alias("_purchase"))
    landed = (
        t.order_items.select(F.lit("order_items").alias("table_name"), "order_id", "landed_at")
        .unionByName(t.orders.select(F.lit("shop_orders").alias("table_name"), "order_id", "landed_at"))
        .unionByName(t.order_payments.select(F.lit("order_payments").alias("table_name"), "order_id", "landed_at"))
    )
    late = T.micros_between("_purchase", "landed_at") > F.lit(late_days * T.MICROS_PER_DAY)
    return (
        landed.join(purchase, "order_id", "inner")
        .groupBy("table_name", T.month_start("landed_at").alias("landed_month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"))
    )


def sample_orders_by_status(spark: SparkSession, source, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible stratified sample of current orders: ``fraction`` of each status, rounded, and at least one.

    Each order draws a number from a hash of its id and the seed, and the orders
    with the smallest draws are taken, so the sample does not depend on
    partitioning.  Draws are counted in 65,536 ranges first: only orders of the
    ranges that the sample reaches are ranked, range by range, so the dominant
    status never lands in one task.
    """
    t = as_tables(spark, source)
    orders = clean.orders(t)
    draw = F.xxhash64("order_id", F.lit(seed))
    drawn = orders.withColumns({"_draw": draw, "_range": F.shiftright(draw, 48)})
    in_status = Window.partitionBy("_status")
    counts = drawn.groupBy(F.col("order_status").alias("_status"), F.col("_range").alias("_in")).agg(F.count(F.lit(1)).alias("_n"))
    wanted = F.greatest(F.lit(1), F.round(F.sum("_n").over(in_status) * fraction))
    before = F.sum("_n").over(in_status.orderBy("_in")) - F.col("_n")
    reached = counts.withColumn("_take", wanted - before).where("_take > 0")
    same = F.col("order_status").eqNullSafe(F.col("_status")) & (F.col("_range") == F.col("_in"))
    ranked = Window.partitionBy("order_status", "_range").orderBy("_draw", "order_id")
    kept = drawn.join(reached, same).withColumn("_rank", F.row_number().over(ranked)).where("_rank <= _take")
    return kept.select(*orders.columns)


def frequent_product_sets(spark: SparkSession, source) -> DataFrame:
    """Every set of two or more products bought together in enough orders."""
    from ..operators import itemsets

    t = as_tables(spark, source)
    bask = itemsets.baskets(clean.items(t, "product_id")).persist()
    n = bask.count()
    return itemsets.frequent_sets(bask, itemsets.support_threshold(n), n)


# Default ad-hoc question over the published tables: revenue by category with
# the item x payment fan-out undone, next to the silver item count.
DEFAULT_GOLD_SQL = """
SELECT s.product_category_name, count(*) AS n_items,
       CAST(sum(CAST(s.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT order_id, order_item_id, product_category_name, price FROM {gold}.sales) s
GROUP BY s.product_category_name
"""


def run_sql(spark: SparkSession, text: str, gold_db: str, silver_db: str) -> DataFrame:
    """Run user SQL where ``{gold}`` and ``{silver}`` name the published databases."""
    return spark.sql(text.replace("{gold}", gold_db).replace("{silver}", silver_db))


def gold_sql(spark: SparkSession, source, text: str = DEFAULT_GOLD_SQL) -> DataFrame:
    """Publish silver and gold from the source tables, then answer ``text`` over them."""
    from ..session import new_work_dir, unique_name
    from . import jobs

    silver_db, gold_db = unique_name("silver"), unique_name("gold")
    if isinstance(source, str) and not source.startswith("db:"):
        jobs.register_folder(spark, source, silver_db)
    else:
        silver_db = source[3:]
    jobs.silver_to_gold(spark, silver_db, new_work_dir(spark, "gold"), gold_db=gold_db)
    return run_sql(spark, text, gold_db, silver_db)
