"""Published versions: what a refresh replaces, what it leaves, and what a failed one changes."""

import os

import pytest
from pyspark.sql import functions as F

from martlake.operators.sales import build_sales
from martlake.plans import people
from martlake.sources.tables import as_tables
from tests.frames import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_recommendations_reach_later_purchases(spark):
    t = as_tables(spark, data_dir("sf0.1"))
    found = people.product_recommendations(spark, data_dir("sf0.1")).persist()
    bought = people.purchases(t).persist()
    early, later = bought.where("bought_at < '2023-07-01'"), bought.where("bought_at >= '2023-07-01'")
    assert found.join(early, ["customer_unique_id", "product_id"], "left_semi").isEmpty()
    per_person = found.groupBy("customer_unique_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"), F.max("rank").alias("r"))
    assert per_person.where("n != 10 or d != 10 or r != 10").isEmpty()
    assert per_person.count() == early.select("customer_unique_id").distinct().count()
    popular = people.fit_recommendations(early)[0]
    plain = people.recommend(early, popular, spark.createDataFrame([], "after string, product_id string, lift double"))
    reached = lambda r: later.join(r, ["customer_unique_id", "product_id"], "left_semi").select("customer_unique_id").distinct().count()
    print(reached(found), reached(plain))
    assert reached(found) >= 0.9 * reached(plain) > 0


def test_recommendations_for_people_who_bought_nearly_everything(spark):
    # made-up purchases
    bought = [("a", f"p{i:02d}", i) for i in range(25)] + [("b", f"p{i:02d}", i) for i in range(12, 28)] + [("c", "p00", 1)]
    table = spark.createDataFrame(bought, "customer_unique_id string, product_id string, bought_at long").withColumn("bought_at", F.timestamp_seconds("bought_at"))
    found = people.recommend(table, *people.fit_recommendations(table)).groupBy("customer_unique_id").count()
    assert dict(found.collect()) == {"a": 3, "b": 10, "c": 10}


def test_recommendations_are_not_shuffled_one_by_one(spark):
    # made-up purchases
    table = spark.range(60).selectExpr("concat('a', id % 9) AS customer_unique_id", "concat('p', id) AS product_id", "timestamp_seconds(id) AS bought_at")
    plan = people.recommend(table, *people.fit_recommendations(table))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate inline")[0]
