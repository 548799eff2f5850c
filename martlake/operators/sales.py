"""The gold ``sales`` table: order items joined with their order, product, customer and payments.

Join rules (all left outer equi-joins, one copy of each key):

* items drive the join; every item row survives, an order without items vanishes
* an item is paired with **every** row of its order in ``orders``, of its
  product in ``products`` and of its order in ``order_payments``; the customer
  comes through the matched order's ``customer_id``
* null keys never match; unmatched sides give nulls; equal rows are legitimate

Physical plan: the customer join is pushed below the item join
(``items ⟕ (orders ⟕ customers)`` is equivalent because the customer key comes
only from orders), and both ``order_id`` joins run on one hash partitioning of
the item rows, so items are shuffled once.  Products are joined before the
payment fan-out; Spark broadcasts them only while its size threshold holds,
and otherwise falls back to a sort-merge join whose hot product partition is
split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.tables import Tables

# Columns each input contributes to gold, in the order the build selects them.
ITEM_FIELDS = ["order_id", "order_item_id", "product_id", "shipping_limit_date", "price", "freight_value"]
ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
PRODUCT_FIELDS = ["product_id", "product_category_name"]
CUSTOMER_FIELDS = ["customer_id", "customer_unique_id", "customer_city"]
PAYMENT_FIELDS = ["order_id", "payment_type", "payment_value"]

FIELDS = {
    "order_items": ITEM_FIELDS,
    "orders": ORDER_FIELDS,
    "products": PRODUCT_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "order_payments": PAYMENT_FIELDS,
}

# The sixteen gold columns, in gold order.
SALES_COLUMNS = [
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "payment_type",
    "payment_value",
    "customer_unique_id",
    "customer_city",
    "order_item_id",
    "product_category_name",
    "shipping_limit_date",
    "price",
    "freight_value",
]


def select_fields(df: DataFrame, table: str) -> DataFrame:
    """Narrow one input table to the columns the gold build uses."""
    return df.select(*FIELDS[table])


def join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add status, the five order times and customer_id to each item (left join on order_id)."""
    return items.join(orders, "order_id", "left")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category to each item (left join on product_id)."""
    return items.join(products, "product_id", "left")


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add person id and city through the order's customer_id (left join on customer_id)."""
    return orders.join(customers, "customer_id", "left")


def join_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Pair each item with every payment of its order (many-to-many left join on order_id)."""
    return items.join(payments, "order_id", "left")


def sales_joined(t: Tables) -> DataFrame:
    """All joined columns of gold before the final projection (keys still present)."""
    items = select_fields(t.order_items, "order_items")
    orders = select_fields(t.orders, "orders")
    products = select_fields(t.products, "products")
    customers = select_fields(t.customers, "customers")
    payments = select_fields(t.order_payments, "order_payments")

    orders_with_customer = join_customers(orders, customers)
    items_with_product = join_products(items, products)
    with_order = join_orders(items_with_product, orders_with_customer)
    return join_payments(with_order, payments)


def sales_projection(joined: DataFrame) -> DataFrame:
    """Narrow joined rows to gold's sixteen columns in gold order."""
    return joined.select(*SALES_COLUMNS)


def build_sales(t: Tables) -> DataFrame:
    """The gold sales rows (lazy)."""
    return sales_projection(sales_joined(t))
