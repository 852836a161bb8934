"""Lookups and star joins.

Join strategies are left to Spark.  With adaptive execution a join side
whose measured size is under the broadcast threshold is broadcast at run
time; larger sides are shuffle-joined, and skewed join keys are split into
several tasks.  No side is broadcast without such a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions._columns import quote_name

def lookup_translate(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_value: str,
    output: str | None = None,
) -> DataFrame:
    """Replace ``column`` by its value in a lookup table.

    Matching is exact (case, spaces and accents matter).  A row whose value
    has no lookup entry, or is NULL, gets NULL; a value listed twice in the
    lookup yields the row twice.  The translated value becomes the last
    column, named ``output`` (default: ``column``).

    No broadcast is forced: Spark broadcasts the lookup when its measured
    size is under the broadcast threshold (statically from file sizes, or at
    run time by adaptive execution) and shuffle-joins it otherwise.
    """
    output = output or column
    pairs = lookup.select(
        F.col(quote_name(lookup_key)).alias("_lookup_key"),
        F.col(quote_name(lookup_value)).alias("_lookup_value"),
    )
    joined = df.join(
        pairs,
        F.col(quote_name(column)) == F.col("_lookup_key"),
        "left",
    )
    kept = [quote_name(c) for c in df.columns if c not in (column, output)]
    return joined.select(*kept, F.col("_lookup_value").alias(output))
