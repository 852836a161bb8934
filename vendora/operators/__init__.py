"""Generic DataFrame operators.

Each takes and returns DataFrames and works on any table, not only the sales
model.  They are compositions of built-in Spark operators planned by
Catalyst; the ones that must shuffle say on which keys and how skew is
handled.
"""

from vendora.operators.aggregates import count_distinct, grouped_sum_count, profile_columns, top_k
from vendora.operators.dedup import dedup_by_key, dedup_rows, first_row_order
from vendora.operators.joins import lookup_translate
from vendora.operators.keys import (
    align_to_target,
    anti_join_new_rows,
    append_rows,
    assign_surrogate_keys,
)
from vendora.operators.median import approx_median, impute_median, lower_median
from vendora.operators.nulls import cast_doubles, drop_null_keys, parse_timestamps

__all__ = [
    "align_to_target",
    "anti_join_new_rows",
    "append_rows",
    "approx_median",
    "assign_surrogate_keys",
    "cast_doubles",
    "count_distinct",
    "dedup_by_key",
    "dedup_rows",
    "drop_null_keys",
    "first_row_order",
    "grouped_sum_count",
    "impute_median",
    "lookup_translate",
    "lower_median",
    "parse_timestamps",
    "profile_columns",
    "top_k",
]
