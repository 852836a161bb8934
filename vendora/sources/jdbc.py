"""Exporting warehouse tables to a database over JDBC.

The database's JDBC driver must be on Spark's classpath; ``properties``
carries user, password and driver class.  Spark writes each partition over
its own connection, so ``numPartitions`` in ``properties`` bounds the number
of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table with the rows of ``df`` (same column names)."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties)


def append_staging_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append ``df`` to ``<table>_staging``, keeping its rows; an append, not an upsert."""
    df.write.mode("append").jdbc(url, f"{table}_staging", properties=properties)


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table back."""
    return spark.read.jdbc(url, table, properties=properties)
