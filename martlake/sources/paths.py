"""Folders in any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has ``path``; a plain path means its default file system."""
    store, located = _located(spark, path)
    return store.exists(located)


def folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders right below ``root``, without hidden ones; none if it doesn't exist."""
    store, located = _located(spark, root)
    if not store.exists(located):
        return []
    names = [s.getPath().getName() for s in store.listStatus(located) if s.isDirectory()]
    return sorted(n for n in names if n[0] not in "_.")


def first_line(spark: SparkSession, path: str, suffix: str) -> str:
    """The first line of one file at or below ``path`` whose name ends with ``suffix``; empty if there is none."""
    store, located = _located(spark, path)
    files = store.listFiles(located, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(suffix) and file.getName()[0] not in "_.":
            java = spark.sparkContext._jvm.java.io
            reader = java.BufferedReader(java.InputStreamReader(store.open(file), "UTF-8"))
            try:
                return reader.readLine() or ""
            finally:
                reader.close()
    return ""


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller created in this run."""
    store, located = _located(spark, path)
    store.delete(located, True)
