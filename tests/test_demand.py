"""Demand forecasts against what was really sold later."""

from pyspark.sql import functions as F

from martlake.plans import demand
from martlake.sources.tables import as_tables
from tests.frames import data_dir


def test_forecast_beats_repeating_the_last_month(spark):
    folder = data_dir("sf0.1")
    found = demand.product_demand_forecast(spark, folder)
    sold = demand.monthly_items(as_tables(spark, folder), "2024-01-01").persist()
    june = sold.where("month = '2023-06-01'").select("product_id", F.col("items").alias("june"))
    rows = found.join(sold, ["product_id", "month"], "left").join(june, "product_id", "left").fillna(0, ["items", "june"])
    square = lambda c: F.sum(F.pow(F.col(c) - F.col("items"), 2)).alias(c)
    sums = rows.agg(square("expected_items"), square("june"), F.sum("items").alias("items"), F.count("*").alias("n"), F.min("expected_items").alias("least")).first()
    assert sums["items"] >= 5000 and sums["expected_items"] <= 0.8 * sums["june"], sums
    assert sums["least"] >= 0 and sums["n"] == 6 * sold.where("month < '2023-07-01'").select("product_id").distinct().count()


def test_forecast_follows_season_and_growth(spark):
    # made-up sales: twice as much each year, and ten times as much in July
    rows = [("p", f"{y}-{m:02d}-01", (10 if m == 7 else 1) * 2 ** (y - 2021) * 6) for y in (2021, 2022, 2023) for m in range(1, 13) if (y, m) < (2023, 7)]
    sold = spark.createDataFrame(rows, "product_id string, month string, items long").withColumn("month", F.to_date("month"))
    shares, months = demand.fit_demand(sold, "2023-07-01", 2)
    assert [r["expected"] for r in months.orderBy("month").collect()] == [240.0, 24.0] and shares.first()["share"] == 1.0
    shares, months = demand.fit_demand(sold.limit(0), "2023-07-01", 2)
    assert shares.count() == 0 and [r["expected"] for r in months.collect()] == [0.0, 0.0]
