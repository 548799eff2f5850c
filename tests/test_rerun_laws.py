"""Re-running a publishing job replaces its output instead of duplicating it."""

from martlake.plans import jobs
from martlake.session import unique_name
from tests.frames import data_dir


def test_bronze_to_silver_twice_gives_the_same_silver(spark, scratch):
    bronze = unique_name("bronze")
    jobs.register_folder(spark, data_dir("sf0.001"), bronze)
    silver = unique_name("silver")
    first = {r.table_name: r.n_rows for r in jobs.bronze_to_silver(spark, bronze, scratch, silver_db=silver).collect()}
    second = {r.table_name: r.n_rows for r in jobs.bronze_to_silver(spark, bronze, scratch, silver_db=silver).collect()}
    assert first == second
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/order_items.parquet")
    back = spark.table(f"{silver}.order_items")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_silver_to_gold_twice_replaces_gold(spark, scratch):
    silver = unique_name("silver")
    jobs.register_folder(spark, data_dir("sf0.001"), silver)
    gold_db = unique_name("gold")
    n1 = jobs.silver_to_gold(spark, silver, scratch, gold_db=gold_db).count()
    n2 = jobs.silver_to_gold(spark, silver, scratch, gold_db=gold_db).count()
    assert n1 == n2 > 0
