"""Medians and median imputation.

The exact lower median is the smallest value with at least half of the
values at or below it.  One method serves tables of every size, see
``median_value``.

``approx_median`` uses the Greenwald-Khanna sketch of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.functions._columns import quote_name

# Rank accuracy of the approximate median: the relative rank error is
# 1 / APPROX_ACCURACY, far inside a 1% tolerance.
APPROX_ACCURACY = 10_000

# Buckets per doubling of the value: one spans less than 0.01 percent of its values' size.
BUCKETS_PER_DOUBLING = 1 << 13


def _valid_values(column: str) -> Column:
    """The column as double with NaN turned into NULL."""
    value = F.col(quote_name(column)).cast("double")
    return F.when(~F.isnan(value), value)


def _bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    size = F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING) + 1100 * BUCKETS_PER_DOUBLING
    size = F.when(F.abs(value) == float("inf"), 2200 * BUCKETS_PER_DOUBLING).otherwise(size)
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size).cast("double")


def _locate(counts: DataFrame, key: Column) -> Column:
    """The key that holds the place wanted in key order, and the place among that key's values.

    ``counts`` has the place in ``_place``; NULL stands for the lower middle.  NULL keys don't count.
    """
    totals = counts.groupBy(key.alias("_key")).agg(F.sum("_n").alias("_in_key"), F.max("_place").alias("_place"))
    row = totals.where(F.col("_key").isNotNull()).agg(
        F.sort_array(F.collect_list(F.struct("_key", "_in_key"))).alias("_keys"),
        F.coalesce(F.max("_place"), F.floor((F.sum("_in_key") + 1) / 2)).alias("_place"),
    )
    start = F.struct(F.col("_place").alias("place"), F.lit(None).cast("double").alias("key"))

    def step(state: Column, entry: Column) -> Column:
        here = F.struct(state["place"].alias("place"), entry["_key"].alias("key"))
        later = F.struct((state["place"] - entry["_in_key"]).alias("place"), F.lit(None).cast("double").alias("key"))
        return F.when(state["key"].isNotNull(), state).when(state["place"] <= entry["_in_key"], here).otherwise(later)

    return row.select(F.aggregate("_keys", start, step)).scalar()


def median_value(df: DataFrame, column: str) -> Column:
    """A scalar column holding the exact lower median of ``column``.

    NULL and NaN values are ignored; with no value the median is NULL.  It is a
    scalar subquery: nothing runs before the query that uses it.

    Every value is counted once, and both steps read the same counts.  The
    first finds the narrow bucket of values that holds the median, the second
    the value in it, so no task meets all different values.
    """
    values = df.select(_valid_values(column).alias("_value")).where(F.col("_value").isNotNull())
    counts = values.groupBy("_value").agg(F.count(F.lit(1)).alias("_n"))
    bucket = _bucket(F.col("_value"))
    chosen = _locate(counts.withColumn("_place", F.lit(None).cast("long")), bucket)
    within = counts.withColumn("_at", chosen).withColumn("_place", F.col("_at.place"))
    # a condition inside the key, not a filter: a filter would be pushed below the shared counts
    return _locate(within, F.when(bucket == F.col("_at.key"), F.col("_value")))["key"]


def lower_median(df: DataFrame, column: str) -> DataFrame:
    """One row with the exact lower median of ``column`` as ``median``."""
    return df.sparkSession.range(1).select(median_value(df, column).alias("median"))


def approx_median(df: DataFrame, column: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: ``median`` within 1/accuracy rank error and ``n_values``.

    The median is always a value of the column.  NULL and NaN are ignored.
    """
    values = df.select(_valid_values(column).alias("_value"))
    return values.agg(
        F.percentile_approx("_value", 0.5, accuracy).alias("median"),
        F.count("_value").alias("n_values"),
    )


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Replace NULL and NaN in ``column`` by its exact lower median, as double.

    Rows and other columns are unchanged; an all-NULL column stays NULL.
    """
    return df.withColumn(column, F.coalesce(_valid_values(column), median_value(df, column)))
