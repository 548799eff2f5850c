"""How many items of each product will sell in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import write_parquet
from ..sources.tables import Tables, as_tables

#: Months that a product's share of all sales is taken from.
SHARE_MONTHS = 12
#: Months whose sales, compared with the same ones a year before, give the growth.
GROWTH_MONTHS = 6


def monthly_items(t: Tables, cutoff: str) -> DataFrame:
    """Items sold per product and month in orders purchased before ``cutoff``."""
    early = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    orders = clean.orders(t, "order_purchase_timestamp").where(early).select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    items = clean.items(t, "product_id").where("product_id is not null")
    return items.join(orders, "order_id").groupBy("product_id", "month").agg(F.count("*").alias("items"))


def fit_demand(sold: DataFrame, start: str, months: int) -> tuple[DataFrame, DataFrame]:
    """The model: each product's share of all sales, and the sales expected in each of ``months`` from ``start``.

    A month sells what the same month sold a year before, times the growth since.
    Where a year before has no sales, the mean of the latest months stands in.
    """
    first = F.lit(start).cast("date")
    recent = F.col("month") >= F.add_months(first, -SHARE_MONTHS)
    counts = sold.groupBy("product_id").agg(F.coalesce(F.sum(F.when(recent, F.col("items"))), F.lit(0)).alias("items"))
    total = F.broadcast(counts.agg(F.greatest(F.sum("items"), F.lit(1)).alias("total")))
    shares = counts.crossJoin(total).select("product_id", (F.col("items") / F.col("total")).alias("share"))
    by_month = sold.groupBy("month").agg(F.sum("items").alias("items"))
    within = lambda back: F.sum(F.when((F.col("month") >= F.add_months(first, -back - GROWTH_MONTHS)) & (F.col("month") < F.add_months(first, -back)), F.col("items")))
    level = by_month.agg(F.coalesce(within(0), F.lit(0)).alias("now"), within(12).alias("then"))
    ahead = sold.sparkSession.range(months).select(F.add_months(first, F.col("id").cast("int")).alias("month"))
    before = by_month.select(F.add_months("month", 12).alias("month"), F.col("items").alias("year_ago"))
    seasonal = F.col("year_ago") * F.col("now") / F.col("then")
    expected = ahead.join(before, "month", "left").crossJoin(F.broadcast(level)).select("month", F.coalesce(seasonal, F.col("now") / GROWTH_MONTHS).alias("expected"))
    return shares, expected


def product_demand_forecast(spark: SparkSession, source, start: str = "2023-07-01", months: int = 6) -> DataFrame:
    """Items expected to sell of every known product in each of ``months`` from ``start``.

    Learns only from orders purchased before ``start``; the model is saved as two tables.
    """
    sold = monthly_items(as_tables(spark, source), start).checkpoint()
    database, root = catalog.ensure_database(spark, unique_name("model")), new_work_dir(spark, "demand")
    for name, rows in zip(("shares", "months"), fit_demand(sold, start, months)):
        catalog.register_table(spark, database, name, write_parquet(rows, f"{root}/{name}"))
    shares, expected = (catalog.read_table(spark, database, n) for n in ("shares", "months"))
    each = shares.crossJoin(F.broadcast(expected))  # a few months
    return each.select("product_id", "month", (F.col("share") * F.col("expected")).alias("expected_items"))
