"""Cleaning the raw exports into their analysis form.

* items    – the distinct rows of ``order_items`` (re-exports removed)
* orders   – the latest exported version of each order, by ``landed_at``
* payments – the distinct rows of ``order_payments``

All three are single aggregations keyed by the table's identity, so Spark
combines map-side before the shuffle and no key can pile up in one task.

Callers name the columns they use.  Rows of one key are copies of each other,
so comparing the key and those columns finds the same rows as comparing all,
and only they are read and shuffled.  Without names, all columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")


def _narrow(df: DataFrame, key: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """``df`` with its key and ``columns`` alone, or as it is if none are named."""
    return df.select(*dict.fromkeys((*key, *columns))) if columns else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats, comparing every column with nulls equal."""
    return df.distinct()


def latest_version(df: DataFrame, key: str = "order_id", version: str = "landed_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Implemented as ``max(struct(version, ...))`` per key, a sort aggregation
    with partial (map-side) combining; rows that tie on the version are equal
    copies, and the struct ordering makes the pick deterministic anyway.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others])).alias("_latest")
    return (
        df.groupBy(key)
        .agg(packed)
        .select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])
    )


def items(t: Tables, *columns: str) -> DataFrame:
    return distinct_rows(_narrow(t.order_items, ITEM_KEY, columns))


def orders(t: Tables, *columns: str) -> DataFrame:
    return latest_version(_narrow(t.orders, ("order_id", "landed_at"), columns))


def payments(t: Tables, *columns: str) -> DataFrame:
    return distinct_rows(_narrow(t.order_payments, PAYMENT_KEY, columns))


def customers(t: Tables) -> DataFrame:
    return t.customers


def purchases_with_person(t: Tables, *columns: str) -> DataFrame:
    """Current orders, with the named ``columns``, joined to the person (``customer_unique_id``) and state of their customer.

    Orders whose customer row is missing are dropped (inner join); customer_id
    is unique in ``customers``, so the join never multiplies orders.
    """
    cust = t.customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    return orders(t, "customer_id", *columns).join(cust, "customer_id", "inner")
