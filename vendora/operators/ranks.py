"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, column: str, bucket: Column, name: str) -> DataFrame:
    """Each different value of ``column`` and, as ``name``, how many rows have a smaller one.

    ``bucket`` is a whole number that never falls as the value rises.  Values are
    ordered inside their buckets, and only the buckets' totals are added up in
    one place.  NULLs are left out.
    """
    first = Window.unboundedPreceding
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", bucket)
    inside = counts.withColumn("_inside", F.sum("_n").over(Window.partitionBy("_bucket").orderBy(column).rowsBetween(first, -1)))
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(first, -1))
    joined = inside.join(totals.select("_bucket", before.alias("_before")), "_bucket")
    below = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return joined.select(column, below.alias(name))
