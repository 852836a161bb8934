"""Exact money totals.

Money is stored as double, but totals are summed as decimals so that the
order in which partitions are combined cannot move a cent, then rounded to
two places with halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendora.functions._columns import as_column

# Scale at which stored doubles are taken as exact amounts before summing.
SUM_TYPE = "decimal(38,6)"
# Type of a rounded money total.
TOTAL_TYPE = "decimal(38,2)"


def round_money(value: Column | str) -> Column:
    """Round a decimal amount to two places, halves away from zero."""
    return F.round(as_column(value), 2).cast(TOTAL_TYPE)


def money_total(value: Column | str) -> Column:
    """Aggregate: exact sum of an amount column, rounded to cents.

    NULL amounts and ones too large for an exact amount are ignored; the total is NULL when every amount is NULL.
    """
    return round_money(F.sum(as_column(value).try_cast(SUM_TYPE)))
