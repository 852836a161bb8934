"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return ``value`` as a Column; strings name a column (dots allowed)."""
    if isinstance(value, Column):
        return value
    return F.col(quote_name(value))


def quote_name(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
