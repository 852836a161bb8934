"""How many different buyers ordered between any two dates.

A buyer with orders on several days counts once, so daily numbers can't be added.
Each day keeps a small mergeable summary of its buyers instead (a HyperLogLog
sketch, 16 KB at most).  A range of dates is answered from the summaries alone,
whole months from summaries merged once.  The error stays well below 5 percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.folders import path_exists
from vendora.scratch import materialize
from vendora.sources.switch import finish_moves, move_together, stage_rows, staging_folder, table_moves

DAILY_BUYERS = "daily_buyers"
#: 2 ** 14 registers: about 0.7 percent of standard error.
SKETCH_SIZE = 14


def daily_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One summary of the buyers of each purchase date."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    buyers = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return buyers.groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"))


def store_daily_summaries(spark: SparkSession, summaries: DataFrame, root: str) -> None:
    """Add the summaries of a batch of orders to the stored ones.

    New days are added and other days left alone.  A day that is stored already
    is merged, so late orders count and orders given twice change nothing.
    """
    finish_moves(spark, root)
    staged, summaries = staging_folder(root), materialize(summaries, "daily-buyers")
    if not path_exists(spark, f"{root}/{DAILY_BUYERS}"):
        summaries.write.parquet(f"{staged}/{DAILY_BUYERS}")
        moves = table_moves(root, staged, [DAILY_BUYERS])
    else:
        days = summaries.select("day")
        stored = spark.read.parquet(f"{root}/{DAILY_BUYERS}").join(days, "day", "left_semi")
        merged = stored.unionByName(summaries).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))
        moves = stage_rows(merged, root, DAILY_BUYERS, staged, days)
    move_together(spark, root, moves)


def _dates(first: Column, last: Column, unit: str) -> Column:
    """Structs of the unit and each date from first to last in its steps; none if last lies before first."""
    step = F.expr("interval 1 month" if unit == "month" else "interval 1 day")
    dates = F.when(first <= last, F.sequence(first, last, step)).otherwise(F.array().cast("array<date>"))
    return F.transform(dates, lambda day: F.struct(F.lit(unit).alias("unit"), day.alias("start")))


def buyers_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """About how many different buyers ordered in each range (first_day, last_day, both included)."""
    first, last = F.col("first_day"), F.col("last_day")
    month = lambda day: F.trunc(day, "month").cast("date")
    from_month = F.when(first == month(first), first).otherwise(F.add_months(month(first), 1))
    to_month = month(F.date_add(last, 1))  # the first month that the range does not hold whole
    whole = from_month < to_month
    edges = F.concat(_dates(first, F.date_sub(from_month, 1), "day"), _dates(to_month, last, "day"))
    parts = F.when(whole, F.concat(edges, _dates(from_month, F.add_months(to_month, -1), "month"))).otherwise(_dates(first, last, "day"))
    pieces = summaries.select(F.lit("day").alias("unit"), F.col("day").alias("start"), "buyers")
    by_month = summaries.groupBy(month(F.col("day")).alias("start")).agg(F.hll_union_agg("buyers").alias("buyers"))
    pieces = pieces.unionByName(by_month.withColumn("unit", F.lit("month")))
    wanted = ranges.select("first_day", "last_day", F.explode(parts).alias("part")).select("first_day", "last_day", "part.*")
    merged = wanted.join(pieces, ["unit", "start"]).groupBy("first_day", "last_day").agg(F.hll_union_agg("buyers").alias("merged"))
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("merged").alias("buyers"))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range from the first day of a month to the last day of the same or a later one, both with buyers."""
    months = summaries.agg(F.sort_array(F.collect_set(F.trunc("day", "month").cast("date"))).alias("months"))
    firsts = months.select("months", F.posexplode("months").alias("place", "first_day"))
    lasts = F.explode(F.slice("months", F.col("place") + 1, F.size("months")))
    return firsts.select("first_day", lasts.alias("_last")).select("first_day", F.last_day("_last").alias("last_day"))


def read_daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries."""
    return spark.read.parquet(f"{root}/{DAILY_BUYERS}")
