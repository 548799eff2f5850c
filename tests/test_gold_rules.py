"""Hand-sized cases of the gold join rules, built in memory.

All ids, cities and amounts below are made up for the tests.
"""

import datetime as dt

from martlake.operators.sales import SALES_COLUMNS, build_sales
from martlake.sources.tables import from_frames

T0 = dt.datetime(2023, 1, 2, 3, 4, 5)

ITEMS = "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double, landed_at timestamp_ntz"
ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, landed_at timestamp_ntz"
PRODUCTS = "product_id string, product_category_name string, product_weight_g double, product_photos_qty bigint"
CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
PAYMENTS = "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value double, landed_at timestamp_ntz"


def item(order, n, product="p1", price=10.0):
    return (order, n, product, "s1", T0, price, 1.0, T0)


def order(order_id, customer="c1"):
    return (order_id, customer, "delivered", T0, T0, T0, T0, T0, T0)


def pay(order_id, seq, value=11.0):
    return (order_id, seq, "voucher", 1, value, T0)


def build(spark, items, orders, payments, products=None, customers=None):
    products = products if products is not None else [("p1", "toys", 1.0, 1)]
    customers = customers if customers is not None else [("c1", "u1", "01234", "são paulo", "SP")]
    t = from_frames(
        spark,
        order_items=spark.createDataFrame(items, ITEMS),
        orders=spark.createDataFrame(orders, ORDERS),
        order_payments=spark.createDataFrame(payments, PAYMENTS),
        products=spark.createDataFrame(products, PRODUCTS),
        customers=spark.createDataFrame(customers, CUSTOMERS),
    )
    return build_sales(t).collect()


def test_columns_in_gold_order(spark):
    rows = build(spark, [item("A", 1)], [order("A")], [pay("A", 1)])
    assert list(rows[0].asDict().keys()) == SALES_COLUMNS


def test_one_item_one_payment(spark):
    assert len(build(spark, [item("A", 1)], [order("A")], [pay("A", 1)])) == 1


def test_items_times_payments_keep_equal_rows(spark):
    rows = build(spark, [item("B", 1), item("B", 2)], [order("B")], [pay("B", 1), pay("B", 2), pay("B", 3, 5.0)])
    assert len(rows) == 6
    assert len({tuple(r) for r in rows}) == 4


def test_item_without_payment_keeps_null_payment(spark):
    rows = build(spark, [item("C", 1)], [order("C")], [])
    assert len(rows) == 1 and rows[0]["payment_type"] is None and rows[0]["payment_value"] is None


def test_item_without_order_keeps_payment(spark):
    rows = build(spark, [item("D", 1)], [], [pay("D", 1)])
    assert len(rows) == 1
    r = rows[0]
    assert r["order_id"] == "D" and r["payment_value"] == 11.0
    assert r["order_status"] is None and r["customer_unique_id"] is None


def test_unknown_product_and_customer(spark):
    rows = build(spark, [item("E", 1, product="zz")], [order("E", customer="nobody")], [pay("E", 1)])
    assert len(rows) == 1 and rows[0]["product_category_name"] is None and rows[0]["customer_city"] is None


def test_order_without_items_vanishes(spark):
    assert build(spark, [], [order("F")], [pay("F", 1)]) == []


def test_duplicate_product_rows_multiply(spark):
    products = [("p1", "toys", 1.0, 1), ("p1", "Toys ", 1.0, 1)]
    assert len(build(spark, [item("G", 1)], [order("G")], [pay("G", 1)], products=products)) == 2


def test_null_keys_never_match(spark):
    rows = build(spark, [item(None, 1)], [order("X")], [pay(None, 1)])
    assert len(rows) == 1 and rows[0]["payment_type"] is None and rows[0]["order_status"] is None
