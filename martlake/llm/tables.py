"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import shared_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored rows."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    ids = keys.select(F.col("doc_id").alias("_wanted_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_wanted_id"], how)
