"""Load audit: rows and bytes written per table, as a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.frames import literal_rows

AUDIT_SCHEMA = "layer string, table_name string, row_count bigint, bytes bigint"


@dataclass
class WrittenTable:
    """One table written by a load: its layer, name, folder and row count."""

    layer: str
    table_name: str
    path: str
    row_count: int


def load_audit(spark: SparkSession, written: list[WrittenTable]) -> DataFrame:
    """One row per written table: layer, name, rows written and data bytes.

    Row counts come from the writes themselves.  Bytes are the total size of
    the Parquet data files in each written folder, listed folder by folder and
    labelled by the table's place in the list, so any spelling of a path works.
    File contents are not read.
    """
    counts = literal_rows(
        spark,
        [(i, w.layer, w.table_name, w.row_count) for i, w in enumerate(written)],
        "place int, layer string, table_name string, row_count bigint",
    )
    if not written:
        return counts.select("layer", "table_name", "row_count", F.lit(0).cast("bigint").alias("bytes"))
    files = [
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(w.path)
        .select(F.lit(i).alias("place"), "length")
        for i, w in enumerate(written)
    ]
    sizes = reduce(DataFrame.unionByName, files).groupBy("place").agg(F.sum("length").alias("bytes"))
    return counts.join(sizes, "place", "left").select("layer", "table_name", "row_count", "bytes")
