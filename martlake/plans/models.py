"""Predictive and descriptive models on the order data, trained with Spark ML.

* ``late_delivery_model`` – gradient-boosted trees on purchase-time features;
  trained on orders purchased before the cut-off, saved, reloaded and used to
  score later delivered orders
* ``repeat_purchase_model`` – whether a person orders again within 90 days
  of a purchase, trained on purchases whose 90-day window closed before the
  cut-off
* ``customer_segments_kmeans`` – k-means segments of people on log-scaled,
  standardised recency / frequency / monetary value
* ``monthly_revenue_forecast`` – trend plus month-of-year regression on the
  monthly revenue series, projected past the last month
* ``payment_anomaly_scores`` – how far each payment sits from what is usual
  for its payment type, given the order's goods, freight and payment pattern
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import time as T
from ..operators import clean
from ..operators.features import order_features
from ..session import new_work_dir
from ..sources.parquet import stored
from ..sources.tables import as_tables
from . import reports

TRAIN_CUTOFF = "2023-07-01 00:00:00"
REPEAT_WINDOW_DAYS = 90
SEED = 7

_NUMERIC = [
    "n_items",
    "goods",
    "freight",
    "n_sellers",
    "n_products",
    "promised_days",
    "zip_number",
    "purchase_month_of_year",
    "purchase_weekday",
    "purchase_hour",
]


def _classifier_pipeline(label: str, numeric: list[str]) -> Pipeline:
    """Boosted trees on the numbers, the state and the categories of an order.

    Each category is a feature of its own.  Combinations of categories grow
    with the orders, and the trees hold every feature of every order.
    """
    indexer = StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["state_ix"], outputCols=["state_oh"], handleInvalid="keep")
    categories = CountVectorizer(inputCol="order_categories", outputCol="categories_oh", binary=True)
    assembler = VectorAssembler(inputCols=[*numeric, "state_oh", "categories_oh"], outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=4, seed=SEED)
    return Pipeline(stages=[indexer, encoder, categories, assembler, gbt])


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols)


def delivered_orders_with_label(spark: SparkSession, source) -> DataFrame:
    """Delivered orders with a delivery time, purchase-time features and the late label."""
    t = as_tables(spark, source)
    feats = order_features(t).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double")
    return _fill(feats.withColumn("late", late), _NUMERIC)


def late_delivery_model(spark: SparkSession, source, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """p_late for delivered orders purchased on or after ``cutoff``, from a model trained before it."""
    data = delivered_orders_with_label(spark, source)
    data = stored(data.select("order_id", "order_purchase_timestamp", "late", "state", "order_categories", *_NUMERIC), "delivered-orders")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = data.where(F.col("order_purchase_timestamp") < cut)
    score = data.where(F.col("order_purchase_timestamp") >= cut)
    model = _classifier_pipeline("late", _NUMERIC).fit(train)
    path = new_work_dir(spark, "late-delivery-model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_late"))


def purchases_with_repeat_label(spark: SparkSession, source) -> DataFrame:
    """Each purchase of a known person with features and whether they buy again within 90 days."""
    t = as_tables(spark, source)
    feats = order_features(t).where(F.col("customer_unique_id").isNotNull())
    paid = clean.payments(t, "payment_value", "payment_installments").groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("paid"),
        F.max("payment_installments").cast("double").alias("max_installments"),
        F.count(F.lit(1)).cast("double").alias("n_payments"),
    )
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    with_hist = (
        feats.join(paid, "order_id", "left")
        .withColumn("_next", F.lead("order_purchase_timestamp").over(w))
        .withColumn("_prev", F.lag("order_purchase_timestamp").over(w))
        .withColumn("prior_orders", (F.row_number().over(w) - 1).cast("double"))
    )
    gap = T.fractional_days("order_purchase_timestamp", "_next")
    label = (F.col("_next").isNotNull() & (gap <= REPEAT_WINDOW_DAYS)).cast("double")
    return _fill(
        with_hist.withColumn("repeat", label).withColumn(
            "days_since_prev", F.coalesce(T.fractional_days("_prev", "order_purchase_timestamp"), F.lit(-1.0))
        ),
        _NUMERIC + ["paid", "max_installments", "n_payments"],
    )


_REPEAT_NUMERIC = _NUMERIC + ["paid", "max_installments", "n_payments", "prior_orders", "days_since_prev"]


def repeat_purchase_model(spark: SparkSession, source, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """p_repeat for purchases on or after ``cutoff``; trained on purchases whose window closed before it."""
    data = purchases_with_repeat_label(spark, source)
    data = stored(data.select("order_id", "customer_unique_id", "order_purchase_timestamp", "repeat", "state", "order_categories", *_REPEAT_NUMERIC), "purchases")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    window_closed = T.fractional_days("order_purchase_timestamp", cut) >= REPEAT_WINDOW_DAYS
    train = data.where(window_closed)
    score = data.where(F.col("order_purchase_timestamp") >= cut)
    model = _classifier_pipeline("repeat", _REPEAT_NUMERIC).fit(train)
    path = new_work_dir(spark, "repeat-purchase-model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(score)
    return scored.select(
        "order_id", "customer_unique_id", vector_to_array("probability")[1].alias("p_repeat")
    )


def customer_segments_kmeans(spark: SparkSession, source, k: int = 4) -> DataFrame:
    """k-means segment of every person with delivered orders, on scaled RFM values."""
    rfm = reports.customer_rfm(spark, source).fillna(0.0, subset=["monetary"])
    logged = stored(rfm, "people").select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p("monetary").alias("_m"),
    )
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    return model.transform(logged).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("bigint")
    )


def monthly_revenue_forecast(spark: SparkSession, source, horizon: int = 6) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month with data.

    The monthly series (one row per month) is fitted with a linear trend plus
    month-of-year effects; the fitted series is returned too, marked by
    ``is_forecast``, so the forecast can be read against history.
    """
    monthly = reports.monthly_revenue(spark, source).select("month", "revenue")
    first = monthly.agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    idx = F.months_between("month", "m0").cast("double")
    history = monthly.join(first).select("month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), idx.alias("t"))
    future = first.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "m0", "m1"
    ).select(F.add_months("m1", F.col("h")).alias("month"), F.lit(None).cast("double").alias("revenue"), F.months_between(F.add_months("m1", F.col("h")), "m0").cast("double").alias("t"))
    series = history.unionByName(future).withColumn("moy", F.month("month").cast("string"))
    indexer = StringIndexer(inputCol="moy", outputCol="moy_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["moy_ix"], outputCols=["moy_oh"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t", "moy_oh"], outputCol="features")
    reg = LinearRegression(labelCol="revenue", featuresCol="features", regParam=0.1)
    fitted = Pipeline(stages=[indexer, encoder, assembler, reg]).fit(history.withColumn("moy", F.month("month").cast("string")))
    out = fitted.transform(series)
    return out.select(
        "month",
        F.col("revenue").alias("actual_revenue"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
        F.col("revenue").isNull().alias("is_forecast"),
    )


def payment_anomaly_scores(spark: SparkSession, source) -> DataFrame:
    """Anomaly score of each payment: distance from the usual pattern of its payment type.

    Features: log payment value, log of the order's paid-to-due ratio, the
    payment's share of the order's total paid, installments, and the number of
    payments of the order.  Each feature is standardised by the mean and
    standard deviation of its payment type (one map-side combined
    aggregation), and the score is the root mean square of the z-scores.
    """
    t = as_tables(spark, source)
    pays = clean.payments(t, "payment_type", "payment_value", "payment_installments")
    due = clean.items(t, "price", "freight_value").groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0.0)) + F.coalesce(F.sum("freight_value"), F.lit(0.0))).alias("due")
    )
    per_order = pays.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("order_paid"), F.count(F.lit(1)).alias("order_payments")
    )
    rows = pays.join(per_order, "order_id").join(due, "order_id", "left")
    value = F.coalesce("payment_value", F.lit(0.0))
    feats = rows.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_value",
        F.log1p(F.greatest(value, F.lit(0.0))).alias("f_value"),
        F.log((F.col("order_paid") + 1.0) / (F.coalesce("due", F.lit(0.0)) + 1.0)).alias("f_ratio"),
        (value / F.greatest(F.col("order_paid"), F.lit(0.01))).alias("f_share"),
        F.col("payment_installments").cast("double").alias("f_installments"),
        F.col("order_payments").cast("double").alias("f_payments"),
    )
    names = ["f_value", "f_ratio", "f_share", "f_installments", "f_payments"]
    stats = feats.groupBy("payment_type").agg(
        *[F.avg(n).alias(f"mu_{n}") for n in names], *[F.stddev_pop(n).alias(f"sd_{n}") for n in names]
    )
    z = [
        F.when(F.col(f"sd_{n}") > 0, (F.col(n) - F.col(f"mu_{n}")) / F.col(f"sd_{n}")).otherwise(F.lit(0.0))
        for n in names
    ]
    score = F.sqrt(sum(F.pow(F.coalesce(c, F.lit(0.0)), 2) for c in z) / F.lit(float(len(names))))
    # one row per payment type, of which the order system has five
    return feats.join(F.broadcast(stats), "payment_type", "left").select(
        "order_id", "payment_sequential", "payment_type", "payment_value", score.alias("anomaly_score")
    )
