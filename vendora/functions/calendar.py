"""Dates and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendora.functions._columns import as_column


def timestamp_to_date(value: Column | str) -> Column:
    """Wall-clock date of a timestamp without time zone (23:59:59 stays on its day)."""
    return F.to_date(as_column(value))


def calendar_parts(value: Column | str) -> list[Column]:
    """Year, month, quarter and weekday (Sunday 1 to Saturday 7) as smallints.

    Dates follow the proleptic Gregorian calendar.
    """
    day = as_column(value)
    return [
        F.year(day).cast("smallint").alias("year"),
        F.month(day).cast("smallint").alias("month"),
        F.quarter(day).cast("smallint").alias("quarter"),
        F.dayofweek(day).cast("smallint").alias("day_of_week"),
    ]
