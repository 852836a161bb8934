"""Column expressions used by the cleaners and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from vendora.functions.calendar import calendar_parts, timestamp_to_date
from vendora.functions.money import money_total, round_money
from vendora.functions.parse import (
    PLAIN_DECIMAL_PATTERN,
    TIMESTAMP_TEXT_PATTERN,
    double_from_text,
    timestamp_from_text,
)
from vendora.functions.text import standardize_upper

__all__ = [
    "PLAIN_DECIMAL_PATTERN",
    "TIMESTAMP_TEXT_PATTERN",
    "calendar_parts",
    "double_from_text",
    "money_total",
    "round_money",
    "standardize_upper",
    "timestamp_from_text",
    "timestamp_to_date",
]
