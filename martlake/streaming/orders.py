"""Structured Streaming jobs over the order, item and payment export streams.

Every job reads a folder of Parquet files that grows as exports land, keeps
its progress and state in a checkpoint (so a stopped job resumes where it
stopped and never applies a row twice), and writes through an idempotent
sink: either Spark's exactly-once file sink or ``foreachBatch`` writing into
a folder named after the batch id with overwrite, so a replayed batch
replaces its own output.

* ``latest_order_status`` – state holds each order's newest version (by
  landed_at); improved versions are upserted into the current-orders log,
  whose latest row per order is the current-orders table
* ``daily_orders`` – distinct orders per purchase day; repeats and versions
  are removed by de-duplication on (order, day), exact however late a row lands
* ``dedupe_items`` – drops re-exported item rows before they reach silver
* ``order_balances`` – amount due and paid per order from two streams
* ``late_delivery_alerts`` – one alert per order, from its first late
  delivered version, with a custom stateful operator
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..functions import time as T
from ..functions.money import CENTS
from ..sources.parquet import write_parquet

# State keeps a row per order for good, so it lives on disk and not in the executors' heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def _batch_log(path: str):
    """foreachBatch sink: each batch's rows in ``<path>/batch_id=<id>``, replay-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{path}/batch_id={batch_id}")

    return write


def latest_order_status(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, log_path: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Keep the newest version of every order (state) and upsert improvements into ``log_path``."""
    orders = _source(spark, source, schema, max_files)
    others = [c for c in orders.columns if c not in ("order_id", "landed_at")]
    latest = orders.groupBy("order_id").agg(
        F.max(F.struct("landed_at", *others)).alias("v")
    ).select("order_id", "v.*")
    writer = latest.writeStream.outputMode("update").foreachBatch(_batch_log(log_path))
    return _run(writer, checkpoint, available_now)


def current_orders(spark: SparkSession, log_path: str, columns: list[str]) -> DataFrame:
    """The current-orders table: the newest upserted version of each order."""
    log = spark.read.parquet(log_path)
    others = [c for c in columns if c not in ("order_id", "landed_at")]
    return log.groupBy("order_id").agg(F.max(F.struct("landed_at", *others)).alias("v")).select(
        "order_id", "v.*"
    ).select(*columns)


def daily_orders(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, out_path: str,
    available_now: bool = True, max_files: int | None = None, late_landing: str | None = None,
) -> StreamingQuery:
    """Distinct orders per purchase day, rewritten whole after every batch (one row per day).

    Versions and repeats are removed by de-duplicating (order_id, day).  By
    default the de-duplication state keeps every key, which is exact however
    late a version lands; ``late_landing`` (e.g. ``"180 days"``) bounds the
    state with a watermark on purchase time, counting every row that lands
    within that delay of its purchase.
    """
    orders = _source(spark, source, schema, max_files).withColumn("day", T.day_of("order_purchase_timestamp"))
    if late_landing:
        orders = (
            orders.withColumn("_event_time", F.col("order_purchase_timestamp").cast("timestamp"))
            .withWatermark("_event_time", late_landing)
            .dropDuplicates(["order_id", "day", "_event_time"])
        )
    else:
        orders = orders.dropDuplicates(["order_id", "day"])
    per_day = orders.groupBy("day").agg(F.count(F.lit(1)).alias("n_orders"))
    writer = per_day.writeStream.outputMode("complete").foreachBatch(_batch_log(out_path))
    return _run(writer, checkpoint, available_now)


def daily_orders_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The final per-day counts: the complete result of the last batch."""
    log = spark.read.parquet(out_path)
    last = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, "batch_id").select("day", "n_orders")


def dedupe_items(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, silver_path: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Pass each (order_id, order_item_id) once into append-only silver Parquet."""
    items = _source(spark, source, schema, max_files).dropDuplicates(["order_id", "order_item_id"])
    writer = items.writeStream.format("parquet").outputMode("append").option("path", silver_path)
    return _run(writer, checkpoint, available_now)


def order_balances(
    spark: SparkSession, items_source: str, items_schema: StructType, payments_source: str,
    payments_schema: StructType, checkpoint: str, log_path: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Amount due (items) and paid (payments) per order from two de-duplicated streams."""
    zero = F.lit(0).cast(CENTS)
    items = (
        _source(spark, items_source, items_schema, max_files)
        .dropDuplicates(["order_id", "order_item_id"])
        .select(
            "order_id",
            (F.coalesce(F.col("price").cast(CENTS), zero) + F.coalesce(F.col("freight_value").cast(CENTS), zero)).alias("due"),
            zero.alias("paid"),
        )
    )
    pays = (
        _source(spark, payments_source, payments_schema, max_files)
        .dropDuplicates(["order_id", "payment_sequential"])
        .select("order_id", zero.alias("due"), F.coalesce(F.col("payment_value").cast(CENTS), zero).alias("paid"))
    )
    totals = items.unionByName(pays).groupBy("order_id").agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_log(log_path))
    return _run(writer, checkpoint, available_now)


def order_balances_result(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest totals per order from the balance log."""
    log = spark.read.parquet(log_path)
    w = Window.partitionBy("order_id").orderBy(F.col("batch_id").desc())
    last = log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return last.select(
        "order_id",
        F.col("due").cast("double").alias("due"),
        F.col("paid").cast("double").alias("paid"),
        (F.col("paid") - F.col("due")).cast("double").alias("balance"),
    )


ALERT_SCHEMA = "order_id string, delay_days double"
ALERT_STATE = "alerted boolean"


def _alert_once(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest-landed late delivery of an order unless it already alerted."""
    if state.exists:
        return
    batch = pd.concat(list(rows), ignore_index=True)
    if batch.empty:
        return
    first = batch.sort_values(["landed_at"], kind="stable").iloc[0]
    state.update((True,))
    yield pd.DataFrame({"order_id": [key[0]], "delay_days": [float(first["delay_days"])]})


def late_delivery_alerts(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, alerts_path: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """One alert per order when a delivered version shows delivery after the promised date."""
    late = (
        _source(spark, source, schema, max_files)
        .where(
            (F.col("order_status") == "delivered")
            & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        )
        .select(
            "order_id",
            "landed_at",
            T.fractional_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
        )
    )
    alerts = late.groupBy("order_id").applyInPandasWithState(
        _alert_once, ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", alerts_path)
    return _run(writer, checkpoint, available_now)
