"""Reading a folder of raw marketplace tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vendora.lazy import LazyTables

# The eight raw exports, by table name.
RAW_TABLES = (
    "customers",
    "market_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES) -> LazyTables:
    """Several tables of ``folder`` by name, each opened when first used."""
    return LazyTables({name: (lambda name=name: read_table(spark, folder, name)) for name in names})
