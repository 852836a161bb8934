"""Mixing sources to target weights along a training curriculum.

Each source has a weight that moves linearly from ``start_weight`` to
``end_weight`` over the training run.  The integral of the weight is the
source's share of all words.  A source gets at most ``MOST_REPEATS`` times its
own words; what it cannot use goes to the others by weight.

The documents of a source lie in random but repeatable order on an axis of
words, repeated as often as the source's target needs.  Inverting the
cumulative demand turns a place on that axis into a position from 0 to 1 in the
run, and sorting by position gives the order of training.

All of it runs as DataFrame operations.  Running totals are taken inside many
small buckets of a source, so a source with most of the corpus does not land in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3
BUCKETS = 1024


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_schedule(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights repeating over the sources by code point, NULL last.

    Every second source fades out to a third of its first weight and the others
    grow three-fold, with the listed weight as the mean of both ends.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double")
    grows = rank % 2 == 1
    ranked = sources.select("source").distinct().select("source", weight.alias("weight"), grows.alias("grows"))
    return ranked.select(
        "source",
        (F.col("weight") * F.when(F.col("grows"), 0.5).otherwise(1.5)).alias("start_weight"),
        (F.col("weight") * F.when(F.col("grows"), 1.5).otherwise(0.5)).alias("end_weight"),
    )


def source_targets(totals: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``target``, the words to take from each source, and ``drift`` of its weight.

    ``totals`` has (source, source_size).  Targets are ``level * weight``, cut
    at ``MOST_REPEATS`` times the source's size, with the level at which they
    add up to all words.  Sources are taken by the level at which they reach
    their cut; the level is that of the first source that does not.
    """
    plans = schedule.select(
        F.col("source").alias("planned"),
        ((F.col("start_weight") + F.col("end_weight")) / 2).alias("weight"),
        ((F.col("end_weight") - F.col("start_weight")) / (F.col("end_weight") + F.col("start_weight"))).alias("drift"),
    )
    most = F.col("source_size") * MOST_REPEATS
    joined = totals.join(plans, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
    joined = joined.withColumn("full_at", most / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    leveled = joined.withColumn("level", (F.sum("source_size").over(everything) - before) / weights_left)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return leveled.select(
        "source", "source_size", "drift", F.least(most.cast("double"), level * F.col("weight")).alias("target")
    )


def plan_mixture(documents: DataFrame, schedule: DataFrame | None = None) -> DataFrame:
    """Say how often each document is taken and where in the run.

    ``documents`` has doc_id, source and size (words); other columns pass
    through, and ones named like an added column are replaced.  Added are
    source_size, target, copies, taken (words, repeats counted) and positions,
    an array with a place from 0 to 1 for each copy.  A document is taken when
    its middle lies before the target, so a source misses its target by at most
    half a document.  Documents of a source without words are not taken.
    """
    added = ("source_size", "target", "copies", "taken", "positions", "bucket", "before", "drift", "planned", "half_bucket")
    documents = documents.drop(*added)
    schedule = cyclic_schedule(documents) if schedule is None else schedule
    order = F.xxhash64("doc_id")
    placed = documents.withColumn("bucket", F.pmod(order, F.lit(BUCKETS)).cast("int"))
    buckets = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), schedule)
    starts = starts.join(targets.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned")))
    starts = starts.drop("source").withColumnRenamed("bucket", "half_bucket")
    joined = placed.join(
        starts, (F.col("bucket") == F.col("half_bucket")) & F.col("source").eqNullSafe(F.col("planned"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "size")
    middle = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    reached = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))
    copies = F.greatest(F.lit(0), F.least(F.lit(MOST_REPEATS), F.coalesce(reached, F.lit(0)))).cast("int")

    def position(copy: Column) -> Column:
        demand = (copy * F.col("source_size") + F.col("middle")) / F.col("target")
        steady = 1 - F.col("drift")
        return 2 * demand / (steady + F.sqrt(steady * steady + 4 * F.col("drift") * demand))

    taken = joined.withColumn("middle", middle).withColumn("copies", copies)
    taken = taken.withColumn("taken", F.col("copies") * F.col("size"))
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    return taken.withColumn("positions", F.transform(numbers, position)).drop(
        "bucket", "before", "drift", "planned", "half_bucket", "middle"
    )


def training_order(planned: DataFrame) -> DataFrame:
    """One row for each taken copy, range-sorted by its place in the run.

    Adds ``position``; repeats of a document are rows of their own.
    """
    return planned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
