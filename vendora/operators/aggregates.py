"""Grouped totals, distinct counts and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions._columns import quote_name


def grouped_sum_count(
    df: DataFrame,
    keys: Iterable[str],
    measure: str,
    sum_name: str = "total",
    count_name: str = "n_rows",
) -> DataFrame:
    """Sum of ``measure`` (NULLs ignored) and row count per key combination.

    NULL key values form their own group.  Spark adds the partial sums inside
    each partition before the shuffle, so a hot key costs one row per
    partition in the exchange.
    """
    return df.groupBy(*[quote_name(k) for k in keys]).agg(
        F.sum(quote_name(measure)).alias(sum_name),
        F.count(F.lit(1)).alias(count_name),
    )


def count_distinct(
    df: DataFrame,
    keys: Iterable[str],
    column: str,
    distinct_name: str = "distinct_values",
    count_name: str = "n_rows",
) -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values and rows per group.

    Spark first groups by key and value, so the shuffle spreads one hot
    group over many tasks before the final count.
    """
    return df.groupBy(*[quote_name(k) for k in keys]).agg(
        F.countDistinct(quote_name(column)).alias(distinct_name),
        F.count(F.lit(1)).alias(count_name),
    )


def profile_columns(tables: Mapping[str, DataFrame], skip: Iterable[str] = ()) -> DataFrame:
    """Filled rows and distinct values of every column of several tables, those in ``skip`` excepted.

    One row per table and column, for empty tables too.  The distinct counts
    are exact: each value is first reduced to one row per partition.
    """
    skipped, profiles = set(skip), None
    for name, table in tables.items():
        columns = [c for c in table.columns if c not in skipped]
        filled = [F.count(quote_name(c)).alias(f"filled_{i}") for i, c in enumerate(columns)]
        distinct = [F.countDistinct(quote_name(c)).alias(f"distinct_{i}") for i, c in enumerate(columns)]
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"filled_{i}").alias("filled"),
                F.col(f"distinct_{i}").alias("distinct_values"),
            )
            for i, c in enumerate(columns)
        ]
        profile = table.agg(*filled, *distinct).select(F.inline(F.array(*entries)))
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles


def top_k(df: DataFrame, k: int, measure: str, name: str, rank: str | None = "rank") -> DataFrame:
    """First ``k`` rows by ``measure`` descending (NULL first), ties by ``name``.

    Spark keeps the best ``k`` rows of each partition and merges them, so
    no full sort happens.  With ``rank`` set, rows are numbered 1 to k.
    """
    order: list[Column] = [F.col(quote_name(measure)).desc_nulls_first(), F.col(quote_name(name)).asc_nulls_last()]
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *[quote_name(c) for c in df.columns])
