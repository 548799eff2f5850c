"""Stratified sampling bounds and streaming restarts on small inputs (orders and items made up for the tests)."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from martlake.plans import reports
from martlake.sources.tables import from_frames
from martlake.streaming import orders as S
from tests.test_gold_rules import ITEMS, ORDERS


def test_sample_is_stratified_reproducible_and_nonempty(spark):
    rows = []
    for status, n in (("delivered", 20000), ("canceled", 700), ("created", 3)):
        for i in range(n):
            t = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=i)
            rows.append((f"{status}-{i}", "c", status, t, None, None, None, t, t))
    t = from_frames(spark, orders=spark.createDataFrame(rows, ORDERS))
    a = reports.sample_orders_by_status(spark, t, seed=5)
    b = reports.sample_orders_by_status(spark, t, seed=5)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    counts = {r["order_status"]: r["count"] for r in a.groupBy("order_status").count().collect()}
    for status, n in (("delivered", 20000), ("canceled", 700), ("created", 3)):
        k = counts.get(status, 0)
        assert k >= 1 and abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
        assert k == max(1, round(0.01 * n))


def test_item_stream_survives_restart_without_duplicates(spark, scratch):
    t0 = dt.datetime(2023, 1, 1)
    batches = [
        [("o1", 1, "p", "s", t0, 1.0, 1.0, t0), ("o1", 1, "p", "s", t0, 1.0, 1.0, t0)],
        [("o2", 1, "p", "s", t0, 2.0, 1.0, t0)],
        [("o1", 1, "p", "s", t0, 1.0, 1.0, t0), ("o3", 1, "p", "s", t0, 3.0, 1.0, t0)],
    ]
    schema = spark.createDataFrame([], ITEMS).schema
    src, silver, cp = f"{scratch}/in", f"{scratch}/silver", f"{scratch}/cp"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ITEMS).write.parquet(f"{src}/part-{i}")
        S.dedupe_items(spark, src, schema, cp, silver).awaitTermination()
    S.dedupe_items(spark, src, schema, cp, silver).awaitTermination()  # idle run after a restart
    got = sorted((r["order_id"], r["order_item_id"]) for r in spark.read.parquet(silver).collect())
    assert got == [("o1", 1), ("o2", 1), ("o3", 1)]
    assert os.path.isdir(cp)


def test_current_orders_ignore_older_versions_arriving_late(spark, scratch):
    t0 = dt.datetime(2023, 1, 1)
    newer = ("o1", "c", "delivered", t0, None, None, t0, t0, t0 + dt.timedelta(days=5))
    older = ("o1", "c", "shipped", t0, None, None, None, t0, t0 + dt.timedelta(days=1))
    schema = spark.createDataFrame([], ORDERS).schema
    src, log, cp = f"{scratch}/in", f"{scratch}/log", f"{scratch}/cp"
    for i, row in enumerate([newer, older]):
        spark.createDataFrame([row], ORDERS).write.parquet(f"{src}/part-{i}")
        S.latest_order_status(spark, src, schema, cp, log).awaitTermination()
    current = S.current_orders(spark, log, [f.name for f in schema]).collect()
    assert [(r["order_id"], r["order_status"]) for r in current] == [("o1", "delivered")]
