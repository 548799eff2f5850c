"""Held-out quality of the predictive models and shape of the descriptive ones."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from martlake.plans import models
from martlake.sources.tables import from_frames
from tests.frames import data_dir


def test_late_delivery_model_auc(spark):
    folder = data_dir("sf0.01")
    scored = models.late_delivery_model(spark, folder)
    labels = models.delivered_orders_with_label(spark, folder).select("order_id", "late")
    joined = scored.join(labels, "order_id")
    later = models.delivered_orders_with_label(spark, folder).where(
        F.col("order_purchase_timestamp") >= F.lit(models.TRAIN_CUTOFF).cast("timestamp_ntz")
    )
    assert joined.count() == later.count() == scored.count()
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(joined)
    assert auc >= 0.70


def test_segments_cover_every_person_once(spark):
    folder = data_dir("sf0.01")
    seg = models.customer_segments_kmeans(spark, folder)
    assert seg.count() == seg.select("customer_unique_id").distinct().count() > 0
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_forecast_extends_past_the_data(spark):
    rows = models.monthly_revenue_forecast(spark, data_dir("sf0.01")).collect()
    future = [r for r in rows if r["is_forecast"]]
    assert len(future) == 6 and all(r["forecast_revenue"] >= 0 for r in future)
    assert max(r["month"] for r in rows if not r["is_forecast"]) < min(r["month"] for r in future)


def test_anomaly_scores_every_payment(spark):
    folder = data_dir("sf0.01")
    scores = models.payment_anomaly_scores(spark, folder)
    pays = spark.read.parquet(f"{folder}/order_payments.parquet").distinct()
    assert scores.count() == pays.count()
    assert scores.where(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0


def test_combined_categories_add_no_features(spark):
    # made-up orders, each with another combination of eight categories
    orders = [("SP", [f"c{i}" for i in range(8) if k >> i & 1], float(k)) for k in range(1, 256)]
    table = spark.createDataFrame(orders, "state string, order_categories array<string>, n_items double")
    stages = models._classifier_pipeline("late", ["n_items"]).getStages()[:-1]
    assert Pipeline(stages=stages).fit(table).transform(table).first()["features"].size <= 12


@pytest.mark.parametrize("model", ["late_delivery_model", "repeat_purchase_model", "customer_segments_kmeans"])
def test_models_read_prepared_rows(spark, model):
    # a made-up shop with an order every third day
    day = lambda n: f"timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(cast({n} AS int))"
    ids = spark.range(120)
    shop = from_frames(
        spark,
        orders=ids.selectExpr("concat('o', id) AS order_id", "concat('c', id) AS customer_id", "'delivered' AS order_status", f"{day('3 * id')} AS order_purchase_timestamp",
                              f"{day('3 * id + id % 9')} AS order_delivered_customer_date", f"{day('3 * id + 6')} AS order_estimated_delivery_date", f"{day('3 * id')} AS landed_at"),
        customers=ids.selectExpr("concat('c', id) AS customer_id", "concat('p', id * id % 23) AS customer_unique_id", "'01000' AS customer_zip_code_prefix", "'x' AS customer_city", "'SP' AS customer_state"),
        order_items=ids.selectExpr("concat('o', id) AS order_id", "1L AS order_item_id", "concat('x', id % 7) AS product_id", "'s' AS seller_id", "double(id) AS price", "1D AS freight_value"),
        order_payments=ids.selectExpr("concat('o', id) AS order_id", "1L AS payment_sequential", "1L AS payment_installments", "double(id + 1) AS payment_value"),
        products=spark.range(7).selectExpr("concat('x', id) AS product_id", "concat('c', id % 3) AS product_category_name"),
    )
    found = getattr(models, model)(spark, shop)
    assert found.count() > 0
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
