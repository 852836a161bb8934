"""Row filters and typed casts applied to whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, TimestampNTZType, TimestampType

from vendora.functions._columns import quote_name
from vendora.functions.parse import double_from_text, timestamp_from_text


def drop_null_keys(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows where any listed column (default: any column) is NULL or NaN.

    Every other row is kept unchanged, repeats included.  The test is written
    as plain ``IS NOT NULL`` predicates (and ``NOT isnan`` for floating
    columns), which Catalyst pushes into the Parquet scan.
    """
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    condition = F.lit(True)
    for name in names:
        column = F.col(quote_name(name))
        condition = condition & column.isNotNull()
        if isinstance(types[name], (FloatType, DoubleType)):
            condition = condition & ~F.isnan(column)
    return df.where(condition)


def cast_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the listed columns into doubles without ever failing a row.

    Text parses only when it is a plain decimal number (see
    ``double_from_text``); numeric columns are cast directly.  Columns absent
    from ``df`` are skipped.
    """
    casts = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in types:
            continue
        if isinstance(types[name], NumericType):
            casts[name] = F.col(quote_name(name)).cast("double")
        else:
            casts[name] = double_from_text(name)
    return df.withColumns(casts) if casts else df


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed time columns that exist into wall-clock timestamps.

    Missing columns are skipped without error.  Text must read
    ``YYYY-MM-DD HH:MM:SS`` and name a real time, otherwise it becomes NULL.
    All casts are applied in one projection.
    """
    casts = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in types:
            continue
        kind = types[name]
        if isinstance(kind, TimestampNTZType):
            continue
        if isinstance(kind, TimestampType):
            casts[name] = F.col(quote_name(name)).cast("timestamp_ntz")
        elif isinstance(kind, StringType):
            casts[name] = timestamp_from_text(name)
        else:
            casts[name] = timestamp_from_text(F.col(quote_name(name)).cast("string"))
    return df.withColumns(casts) if casts else df
