"""Deduplication.

Both operators are built from aggregations, so Spark combines repeats inside
each input partition before the shuffle.  A key or a group of copies that
holds a third of the table therefore reaches the shuffle as one row per
partition and cannot overload a single task, unlike a window over the key.

A stored table is cheap to read again.  With ``stored`` the hashes of its keys
are counted first, and only rows whose key may occur more than once are
shuffled; all others are passed on where they lie.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.functions._columns import quote_name
from vendora.operators.likely import mark_likely


def first_row_order(columns: Iterable[str]) -> Column:
    """A struct that orders rows by ``columns`` ascending with NULLs last.

    Text compares by code point, numbers by value.  Each value is preceded by
    its NULL flag, so a NULL sorts after every value of its column.
    """
    fields = []
    for i, name in enumerate(columns):
        column = F.col(quote_name(name))
        fields.append(column.isNull().alias(f"null_{i}"))
        fields.append(column.alias(f"value_{i}"))
    return F.struct(*fields)


# Bits of the key hashes that are counted: few enough to be short, many enough to seldom meet.
_HASH_BITS = 40


def _alone_and_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs once for certain, and all others."""
    hashed = df.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*[quote_name(k) for k in keys]), 64 - _HASH_BITS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = mark_likely(hashed, repeated, ["_hash"])
    columns = [quote_name(c) for c in df.columns]
    return marked.where("not likely").select(*columns), marked.where("likely").select(*columns)


def dedup_by_key(df: DataFrame, keys: Iterable[str], stored: bool = False) -> DataFrame:
    """Keep one row per key value: the first by the other columns in table order.

    NULL key values count as one value.  The kept row is the one first in
    ascending order of the remaining columns (NULLs last), so the result does
    not depend on row order or partitioning.  Columns and types are unchanged.

    It is one aggregation: the input is read once, and repeats are combined
    inside each partition before the shuffle.  With ``stored`` the input is read
    three times, and only rows whose key may be repeated are aggregated.
    """
    keys = list(keys)
    if stored:
        alone, repeated = _alone_and_repeated(df, keys)
        return alone.unionByName(dedup_by_key(repeated, keys))
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    first = df.groupBy(*[quote_name(k) for k in keys]).agg(F.min(first_row_order(others)).alias("_first"))
    position = {name: i for i, name in enumerate(others)}
    return first.select(
        *[
            F.col(quote_name(c)) if c in keys else F.col("_first").getField(f"value_{position[c]}").alias(c)
            for c in df.columns
        ]
    )


def dedup_rows(df: DataFrame, stored: bool = False) -> DataFrame:
    """Remove exact repeated rows; NULLs compare as equal.  ``stored`` is as in ``dedup_by_key``."""
    if stored:
        alone, repeated = _alone_and_repeated(df, df.columns)
        return alone.unionByName(repeated.distinct())
    return df.distinct()
