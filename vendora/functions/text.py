"""Text standardisation, and text as short bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendora.functions._columns import as_column

# Bytes of an id written as 32 hex digits.
_ID_BYTES = 16


def standardize_upper(value: Column | str) -> Column:
    """Upper-case text character by character (ã becomes Ã).

    No trimming, accent folding or Unicode normalisation happens, so
    ``SÃO X``, ``SAO X``, `` SÃO X`` and a decomposed spelling stay distinct
    values.  NULL stays NULL and applying it twice equals applying it once.
    """
    return F.upper(as_column(value))


def compact_text(value: Column | str) -> Column:
    """Text as bytes to join, group or shuffle by; different texts give different bytes.

    An id of 32 lower-case hex digits becomes the 16 bytes it stands for.  Other
    texts keep their UTF-8 bytes, with one more byte from 16 bytes on, so that
    they cannot be taken for such an id.  ``full_text`` gives the text back.
    """
    text = as_column(value)
    size, digits = F.octet_length(text), F.unhex(text)
    is_hex = (size == 2 * _ID_BYTES) & (F.lower(F.hex(digits)) == text)
    longer = F.concat(text.cast("binary"), F.unhex(F.lit("00")))
    return F.when(is_hex, digits).when(size < _ID_BYTES, text.cast("binary")).otherwise(longer)


def full_text(value: Column | str) -> Column:
    """The text that ``compact_text`` made ``value`` from."""
    data = as_column(value)
    size = F.octet_length(data)
    text = F.when(size < _ID_BYTES, data).otherwise(F.substring(data, F.lit(1), size - 1)).cast("string")
    return F.when(size == _ID_BYTES, F.lower(F.hex(data))).otherwise(text)
