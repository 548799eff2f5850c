"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from martlake.operators.sales import build_sales
from martlake.plans import files, gold, reports
from martlake.sources.tables import as_tables
from tests.frames import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_prunes_columns_and_stays_in_the_jvm(spark):
    plan = physical(build_sales(as_tables(spark, data_dir("sf0.01"))))
    assert "EvalPython" not in plan
    assert "seller_id" not in plan and "landed_at" not in plan


def test_gold_shuffles_items_once_per_key(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = physical(build_sales(as_tables(spark, data_dir("sf0.01"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 7


def test_status_partitions_are_pruned(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('sf0.01')}/shop_orders.parquet")
    path = f"{scratch}/by_status"
    files.write_orders_by_status(orders, path)
    back = spark.read.parquet(path).where(F.col("order_status") == "canceled")
    plan = physical(back)
    assert "PartitionFilters: [isnotnull(order_status" in plan and "(order_status#" in plan
    assert back.count() == orders.where(F.col("order_status") == "canceled").count()


def test_month_partitions_are_pruned(spark, scratch):
    sales = build_sales(as_tables(spark, data_dir("sf0.01")))
    path = f"{scratch}/by_month"
    gold.write_partitioned_by_month(sales, path)
    one = gold.read_month(spark, path, "2023-05")
    assert "PartitionFilters" in physical(one)
    want = sales.where(F.date_format("order_purchase_timestamp", "yyyy-MM") == "2023-05").count()
    assert one.count() == want > 0


def test_reports_read_only_their_columns(spark):
    folder = data_dir("sf0.01")
    statuses = physical(reports.order_status_counts(spark, folder))
    assert "order_status" in statuses and "customer_id" not in statuses and "order_purchase_timestamp" not in statuses
    baskets = physical(reports.basket_size_distribution(spark, folder))
    assert "order_item_id" in baskets and "price" not in baskets and "seller_id" not in baskets
