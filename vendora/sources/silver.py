"""The silver layer: one Parquet folder per cleaned table, replaced on every write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vendora.sources.writes import write_counted


def silver_path(root: str, table: str) -> str:
    """Folder of one silver table."""
    return f"{root.rstrip('/')}/{table}"


def write_silver(df: DataFrame, root: str, table: str) -> int:
    """Replace a silver table with ``df``; readers see only the latest write.

    ``df`` must not read the table it replaces.  Returns the rows written.
    """
    return write_counted(df, silver_path(root, table), "overwrite")


def read_silver(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Silver tables by name."""
    return {table: spark.read.parquet(silver_path(root, table)) for table in tables}
