"""Groups of values that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.scratch import materialize


def group_linked(links: DataFrame) -> DataFrame:
    """Map each value of ``links`` (a, b) to the smallest value that a chain of links reaches: (value, first).

    Each round hands the smallest value known one link further and is stored, so
    a lost executor costs one round.  The number of rounds is the length of the
    longest chain; meant for links with short chains, such as spelling variants.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("first")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("first").alias("near"))
        step = labels.join(near, "a").select("a", F.least("first", "near").alias("first"), (F.col("near") < F.col("first")).alias("changed"))
        step = materialize(step, "labels")
        labels = step.drop("changed")
        if step.where("changed").isEmpty():
            return labels.withColumnRenamed("a", "value")
