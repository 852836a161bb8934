"""Connected components of a large graph, by repeated star contraction.

Each round points every vertex and its neighbours at the smallest vertex among
them, first for larger neighbours, then for smaller ones.  The number of rounds
grows with the logarithm of the graph, and no task or driver holds a component.
Each round is stored in the shared checkpoint folder, so a lost executor costs
one round at most.  Both sides of every join are stored tables: Spark can split
the rows of a vertex with very many neighbours between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each vertex of ``links`` (a, b) to the smallest vertex it reaches: (vertex, component).

    Only vertices that are not the smallest of their component are returned.
    """
    state, before = materialize(_downward(links, "a", "b"), "links"), None
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        sides = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(sides.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        larger = _downward(sides.filter("b > a").join(lowest, "a"), "b", "low")
        larger = materialize(larger, "links")
        lowest = materialize(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = materialize(_downward(smaller.unionByName(lowest.withColumnRenamed("low", "b")), "a", "b"), "links")
    return state.select(F.col("a").alias("vertex"), F.col("b").alias("component"))


def _downward(links: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct links, each from its larger end to its smaller one."""
    ends = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    return ends.filter("a != b").distinct()
