"""Parsing of exported text into typed values.

Exports carry money and times as text, some of it junk.  Parsing never fails
a job: text that is not in the expected form becomes NULL.  Spark's ANSI
casts would raise on such text, so the text is first checked against a
pattern and only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendora.functions._columns import as_column

# A plain decimal number such as 129.90, -5 or .5, with optional white space
# around it.  Thousands separators, decimal commas, currency signs, exponents
# and words such as NaN do not match.
PLAIN_DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Wall-clock time written as YYYY-MM-DD HH:MM:SS.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def double_from_text(value: Column | str) -> Column:
    """Parse text holding a plain decimal number into a double.

    Other text (``free``, ``12,50``, ``R$ 10,00``, ``-``, empty) and NULL give
    NULL.  Surrounding white space is ignored.
    """
    number = F.regexp_extract(as_column(value).cast("string"), PLAIN_DECIMAL_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def timestamp_from_text(value: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a timestamp without time zone.

    Text of another shape, or naming a time that does not exist on the
    calendar (month 13, February 30, hour 99), gives NULL.  The result is a
    wall-clock time, so it does not depend on the session time zone.
    """
    text = as_column(value).cast("string")
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
