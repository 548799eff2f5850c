"""CSV export folders: names with spaces, new columns and tables, and what a crawl registers."""

import os
from collections import Counter

import pytest
from martlake.sources import catalog, paths

# made-up exports: the second customers file has its columns in another order and a new one
FILES = {
    "customers/2024/a b+c%20.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,01001,São Paulo,SP\nbad,row\n",
    "customers/2024/b.csv": "customer_city,customer_id,customer_unique_id,customer_state,customer_zip_code_prefix,loyalty\nRio,c2,u2,RJ,02002,gold\n",
    "orders/o.csv": "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,delivered,2023-12-01 10:00:00\no2,c2,shipped,2023-12-02 10:00:00\n",
    "order_items/i.csv": "order_id,order_item_id,product_id,price,freight_value\no1,1,p1,10.5,1\no2,1,p1,3,2\n",
    "order_payments/p.csv": "order_id,payment_sequential,payment_type,payment_value\no1,1,voucher,11.5\n",
    "products/p.csv": "product_id,product_category_name\np1,toys\n",
    "sellers/s.csv": "seller_id,rating\ns1,5\n",
}


@pytest.fixture()
def layer(scratch):
    root = f"{scratch}/lake one/bronze"
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    return root


def rows(df):
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


def test_sql_may_hold_braces(spark):
    from martlake.plans.reports import run_sql

    assert run_sql(spark, "select 'aa' rlike 'a{2}' as twice", "g", "s").first()["twice"]
