"""Surrogate keys and insert-only loading.

Plain Parquet tables have no identity columns, primary keys or MERGE, so a
warehouse load is expressed as: align the batch to the target, keep rows
whose natural key is new (anti-join), number them after the current maximum
key, and append.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vendora.functions._columns import quote_name
from vendora.functions.text import compact_text, full_text
from vendora.scratch import materialize

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside the partition below it.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Iterable[str],
    key: str,
    start_after: int = 0,
    num_partitions: int | None = None,
    ranked: bool = True,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...``; keys are dense, distinct 64-bit integers.

    With ``ranked`` (the default) keys follow ascending ``order_by`` order:
    rows are range-partitioned on ``order_by`` (Spark samples the
    boundaries) and sorted inside each partition.  Without it, rows keep
    their current partitioning and are only sorted inside each partition, so
    keys are distinct and contiguous but ordered by partition first; this
    avoids the range shuffle and the sampling pass over the input, which
    matters when the input is an expensive plan such as the fact build.

    Each row's position inside its partition is stored once on shared
    storage, so a rerun task cannot renumber it.  Then the row count of each
    partition - one number per partition, however large the table - is
    brought to the driver, and each key is its partition's offset plus the
    row's position: a plain projection over the stored rows.  Rows equal in
    ``order_by`` get distinct, consecutive keys.  ``key`` becomes the first
    column.
    """
    order_by = list(order_by)
    spark = df.sparkSession
    partitions = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(quote_name(c)).asc_nulls_last() for c in order_by]
    arranged = _range_partitioned(df, order_by, partitions) if ranked else df
    positioned = materialize(
        arranged.sortWithinPartitions(*order).withColumn("_row_id", F.monotonically_increasing_id()),
        "surrogate-keys",
    )
    partition = F.shiftright("_row_id", _PARTITION_SHIFT)
    sizes = positioned.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    rows_in = {row["_partition"]: row["_rows"] for row in sizes}
    offsets, total = [], 0
    for index in range(max(rows_in, default=-1) + 1):
        offsets.append(total)
        total += rows_in.get(index, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), (partition + 1).cast("int"))
    position = F.col("_row_id").bitwiseAND(F.lit(_POSITION_MASK))
    key_value = (F.lit(start_after) + offset + position + 1).cast("bigint")
    return positioned.select(key_value.alias(key), *[quote_name(c) for c in df.columns])


def _range_partitioned(df: DataFrame, order_by: list[str], partitions: int) -> DataFrame:
    """``df`` in ranges of ``order_by``; its texts travel in their short form."""
    texts = [f.name for f in df.schema.fields if f.dataType == StringType()]
    short = df.withColumns({c: compact_text(c) for c in texts})
    order = [(full_text(c) if c in texts else F.col(quote_name(c))).asc_nulls_last() for c in order_by]
    return short.repartitionByRange(partitions, *order).withColumns({c: full_text(c) for c in texts})


def max_key(table: DataFrame, key: str) -> int:
    """The table's largest key, 0 when the table is empty."""
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def max_keys(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Largest key of several tables (0 for an empty one), computed in one job.

    ``tables`` maps a name to (table, key column).
    """
    if not tables:
        return {}
    parts = [
        table.agg(F.max(F.col(quote_name(key)).cast("bigint")).alias("_max")).select(F.lit(name).alias("_name"), "_max")
        for name, (table, key) in tables.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {row["_name"]: row["_max"] for row in union.collect()}
    return {name: int(found.get(name) or 0) for name in tables}


def anti_join_new_rows(batch: DataFrame, target: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows of ``batch`` whose natural key does not occur in ``target``.

    Rows are returned unchanged with their repeats; a NULL key never matches
    and so stays.
    """
    keys = list(keys)
    existing = target.select(*[quote_name(k) for k in keys])
    return batch.join(existing, keys, "left_anti")


def unseen_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The text keys of ``batch`` that do not occur in ``target``, stored; only keys are shuffled."""
    sides = [df.select(compact_text(key).alias(key)) for df in (batch, target)]
    unseen = sides[0].join(sides[1].distinct(), key, "left_anti")
    return materialize(unseen.select(full_text(key).alias(key)), "unseen-keys")


def align_to_target(df: DataFrame, target: StructType, exclude: Iterable[str] = ()) -> DataFrame:
    """Project ``df`` onto the target schema by column name.

    Columns come out in target order and types, without those in ``exclude``
    (the target's surrogate key).  Input columns the target lacks are
    dropped; target columns the input lacks are NULL.
    """
    skipped = set(exclude)
    present = set(df.columns)
    columns = []
    for field in target.fields:
        if field.name in skipped:
            continue
        source = F.col(quote_name(field.name)) if field.name in present else F.lit(None)
        columns.append(source.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def append_rows(batch: DataFrame, path: str) -> None:
    """Append ``batch`` to the Parquet table at ``path``, matching columns by name.

    Nothing is merged: rows already present stay and duplicates are kept.
    The table must exist; its column order decides the written order.
    """
    spark = batch.sparkSession
    target = spark.read.parquet(path)
    align_to_target(batch, target.schema).write.mode("append").parquet(path)
