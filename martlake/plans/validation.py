"""Checking silver before gold is built.

Every rule is a column expression, so one pass over a table finds all rules that
each row breaks.  Sound rows go to the validated table, the others to its
quarantine with the names of the rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import write_parquet
from ..sources.tables import Tables, as_tables

BROKEN = "broken_rules"
#: Line number of each table's rows within their order.
LINE = {"order_items": "order_item_id", "shop_orders": None, "order_payments": "payment_sequential"}


def _known(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``keys`` has the row's ``key``."""
    held = keys.select(F.col(key).alias(f"_{flag}")).where(f"_{flag} is not null").distinct()
    return rows.join(held, F.col(key) == F.col(f"_{flag}"), "left").withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")


def _amount_rules(*amounts: str) -> dict[str, Column]:
    some = lambda test: reduce(lambda a, b: a | b, map(test, amounts))
    return {"missing_value": some(lambda c: F.col(c).isNull()), "negative_value": some(lambda c: F.coalesce(F.col(c) < 0, F.lit(False)))}


def _steps_in_order(*times: str) -> Column:
    """Whether no known time is earlier than one before it."""
    known = F.filter(F.array(*times), lambda x: x.isNotNull())
    return known == F.array_sort(known)


def checked(t: Tables) -> dict[str, DataFrame]:
    """The distinct rows of each checked table with the names of the rules that they break, in ascending order."""
    orders = t.orders.select("order_id")
    items = _known(_known(t.order_items.distinct(), orders, "order_id", "has_order"), t.products, "product_id", "has_product")
    headers = _known(t.orders.distinct(), t.customers, "customer_id", "has_customer")
    payments = _known(t.order_payments.distinct(), orders, "order_id", "has_order")
    steps = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    undelivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()
    rules = {
        "order_items": (items, {"missing_order": ~F.col("has_order"), "missing_product": ~F.col("has_product")} | _amount_rules("price", "freight_value")),
        "shop_orders": (headers, {"missing_customer": ~F.col("has_customer"), "time_order": ~_steps_in_order(*steps), "missing_delivery": undelivered}),
        "order_payments": (payments, {"missing_order": ~F.col("has_order")} | _amount_rules("payment_value")),
    }
    return {
        table: rows.withColumn(BROKEN, F.array_compact(F.array(*[F.when(broken, name) for name, broken in sorted(named.items())]))).drop("has_order", "has_product", "has_customer")
        for table, (rows, named) in rules.items()
    }


def validate_silver(spark: SparkSession, t: Tables, root: str, database: str) -> DataFrame:
    """Write each table's sound rows as ``<table>`` and the others as ``<table>_quarantine``; returns a list of the latter.

    Both come from one write, divided by whether the row is sound.
    """
    listed = []
    for table, rows in checked(t).items():
        path = write_parquet(rows.withColumn("sound", F.size(BROKEN) == 0), f"{root}/{table}", partition_by=["sound"])
        columns = rows.drop(BROKEN).schema
        catalog.register_table(spark, database, table, f"{path}/sound=true", schema=columns)
        catalog.register_table(spark, database, f"{table}_quarantine", f"{path}/sound=false", schema=rows.schema)
        line = F.col(LINE[table]) if LINE[table] else F.lit(None)
        aside = catalog.read_table(spark, database, f"{table}_quarantine")
        listed.append(aside.select(F.lit(table).alias("table_name"), "order_id", line.cast("bigint").alias("line_no"), "landed_at", BROKEN))
    return reduce(DataFrame.union, listed)


def silver_validation(spark: SparkSession, source) -> DataFrame:
    """Rows of items, orders and payments that break a rule, with the rules that they break."""
    return validate_silver(spark, as_tables(spark, source), new_work_dir(spark, "validated"), unique_name("validated"))
