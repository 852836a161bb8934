"""Reading headed CSV exports into typed DataFrames.

Exports quote text with doubled inner quotes, may break lines inside quoted
fields, may start with a byte-order mark and may end lines with CR LF.  A
field whose whole text is a NULL token (``NA``, ``null``), quoted or not, and
an empty field read as NULL.

Column types come either from a declared schema (by column name) or from one
aggregation pass over the whole file that checks, per column, whether every
value parses as bigint, double or boolean; otherwise the column stays text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vendora.folders import entry_names
from vendora.frames import literal_rows
from vendora.functions._columns import quote_name

# Field texts read as NULL, besides the empty field.
NULL_TOKENS = ("NA", "null")

# Inferred types, tried in this order.
_INFERRED = ("bigint", "double", "boolean")

_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_BYTE_ORDER_MARK = "﻿"


def _parses(value, kind: str):
    if kind == "boolean":
        return F.lower(F.trim(value)).isin("true", "false")
    if kind == "double":
        # the cast alone would also take type suffixes, as in 1d
        return value.rlike(_NUMBER_PATTERN) & value.try_cast(kind).isNotNull()
    return value.try_cast(kind).isNotNull()


def infer_column_types(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Type of each text column: bigint, double or boolean when every value parses, else string.

    One aggregation over the whole table; only one row of counts (three per
    column) reaches the driver.  A column without any value stays string.
    """
    columns = list(columns)
    if not columns:
        return {}
    counts = []
    for i, name in enumerate(columns):
        value = F.col(quote_name(name))
        counts.append(F.count(value).alias(f"n{i}"))
        for kind in _INFERRED:
            counts.append(F.count_if(value.isNotNull() & ~_parses(value, kind)).alias(f"{kind}{i}"))
    row = df.agg(*counts).first()
    types = {}
    for i, name in enumerate(columns):
        chosen = "string"
        if row[f"n{i}"]:
            for kind in _INFERRED:
                if row[f"{kind}{i}"] == 0:
                    chosen = kind
                    break
        types[name] = chosen
    return types


def _typed(value, kind):
    if isinstance(kind, StringType) or kind == "string":
        return value
    if kind == "boolean":
        return F.lower(F.trim(value)).try_cast("boolean")
    return value.try_cast(kind)


def read_csv_text(
    spark: SparkSession,
    path: str,
    null_tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool = True,
    pieces: bool = False,
) -> DataFrame:
    """All columns of a headed CSV export as text, NULL tokens turned into NULL.

    ``multi_line`` allows line breaks inside quoted fields; it makes each
    file one task, so large exports should be split into many files.  With
    ``pieces`` the files in the folder ``path`` are one CSV file cut between
    rows: in order of their names, with the header in the first one only.
    """
    options = {"multiLine": multi_line, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    files = [path]
    if pieces:
        files = [f"{path.rstrip('/')}/{name}" for name in sorted(entry_names(spark, path)) if name[0] not in "._"]
    raw = spark.read.options(header=True, **options).csv(files[0])
    if len(files) > 1:
        raw = raw.unionByName(spark.read.schema(raw.schema).options(header=False, **options).csv(files[1:]))
    renamed = {c: c.lstrip(_BYTE_ORDER_MARK) for c in raw.columns if c.startswith(_BYTE_ORDER_MARK)}
    if renamed:
        raw = raw.withColumnsRenamed(renamed)
    tokens = list(null_tokens)
    if not tokens:
        return raw
    return raw.select(
        *[
            F.when(~F.col(quote_name(c)).isin(*tokens), F.col(quote_name(c))).alias(c)
            for c in raw.columns
        ]
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool = True,
    pieces: bool = False,
) -> DataFrame:
    """Read a headed CSV export into typed rows.

    With ``schema`` columns are matched by name: declared ones come first, in
    declared order and type (text that does not parse becomes NULL), added
    ones follow as text, and ones that the file lacks are absent.  A file
    without a header gives no rows.  Without ``schema`` the columns keep the
    file's order and types are inferred over the whole file.  A header-only
    file gives zero rows with the header's columns.  ``multi_line`` and
    ``pieces`` are as in ``read_csv_text``.
    """
    text = read_csv_text(spark, path, null_tokens, multi_line, pieces)
    if schema is None:
        types = infer_column_types(text, text.columns)
        order = text.columns
    elif not text.columns:
        return literal_rows(spark, [], schema)
    else:
        types = {f.name: f.dataType for f in schema.fields}
        order = [c for c in types if c in text.columns] + [c for c in text.columns if c not in types]
    return text.select(*[_typed(F.col(quote_name(c)), types.get(c, "string")).alias(c) for c in order])
