"""The raw (bronze) tables of the order system and how to reach them.

A :class:`Tables` bundles lazy DataFrames for the five order-system tables and
the landing-file inventory.  It can be built from a folder of Parquet tables,
from a catalog database, or from DataFrames a caller already holds; every job
and report accepts any of these through :func:`as_tables`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Logical table -> physical name in an export folder.  The order headers table
# is exported as ``shop_orders``; its CSV export folder is called ``orders``.
PHYSICAL_NAMES = {
    "order_items": "order_items",
    "orders": "shop_orders",
    "order_payments": "order_payments",
    "customers": "customers",
    "products": "products",
    "landing_files": "landing_files",
}

# The five tables the gold build reads, in their logical names.
SOURCE_TABLES = ("order_items", "orders", "products", "customers", "order_payments")


class Tables:
    """Lazy handles on the raw tables, by logical name (``orders`` is the order headers)."""

    def __init__(self, spark: SparkSession, frames: dict, origin: str | None = None):
        self.spark = spark
        self._frames: dict[str, DataFrame | Callable[[], DataFrame]] = dict(frames)
        self.origin = origin

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise ValueError(f"table {name!r} is not available from {self.origin or 'this source'}")
        frame = self._frames[name]
        if callable(frame) and not isinstance(frame, DataFrame):
            frame = frame()
            self._frames[name] = frame
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in PHYSICAL_NAMES:
            raise AttributeError(name)
        return self.get(name)

    def has(self, name: str) -> bool:
        return name in self._frames

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, merged, self.origin)


def parquet_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{PHYSICAL_NAMES.get(name, name)}.parquet"


def from_folder(spark: SparkSession, root: str) -> Tables:
    """Tables stored as ``<root>/<physical name>.parquet``, opened on first use."""
    frames = {
        name: (lambda p=parquet_path(root, name): spark.read.parquet(p)) for name in PHYSICAL_NAMES
    }
    return Tables(spark, frames, origin=root)


def from_database(spark: SparkSession, database: str, names: dict[str, str] | None = None) -> Tables:
    """Tables registered in a catalog database.

    Each logical table is found under ``names[logical]`` when given, else under
    its logical name, else under its export name (``shop_orders`` for orders).
    """
    frames = {}
    for logical, physical in PHYSICAL_NAMES.items():
        candidates = [names[logical]] if names and logical in names else [logical, physical]
        for name in candidates:
            if spark.catalog.tableExists(f"{database}.{name}"):
                frames[logical] = lambda t=f"`{database}`.`{name}`": spark.table(t)
                break
    return Tables(spark, frames, origin=f"database {database}")


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables from DataFrames the caller already holds."""
    return Tables(spark, frames, origin="frames")


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path, ``db:<database>`` or a :class:`Tables` and return Tables."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, str) and source.startswith("db:"):
        return from_database(spark, source[3:])
    if isinstance(source, str):
        return from_folder(spark, source)
    raise TypeError(f"cannot read tables from {source!r}")
