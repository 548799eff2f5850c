"""Prepare a training corpus: each stage works on the documents its predecessor kept.

A stage is a function of the session, the documents so far and the folder of
the other tables (labels, benchmark).  Each stage's result is written as Parquet
and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.llm.decontaminate import drop_contaminated
from martlake.llm.secrets import redact_secrets
from martlake.llm.sentencepiece import encode_stage
from martlake.llm.simhash import keep_one_per_group
from martlake.llm.toxicity import drop_toxic
from martlake.session import new_work_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return the tokens."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
