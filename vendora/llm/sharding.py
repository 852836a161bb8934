"""Sharding by fixed virtual slots.

Every record is hashed into one of a few thousand slots, and the slot never
changes.  A small table, the slot map, says which shard holds each slot.  It is
built from the bytes in each slot so that shards get nearly equal bytes, and it
is stored with a version.  Rebalancing edits the map: only the slots that
overfull shards give up move, and all other records stay where they are.

Everything here runs as DataFrame operations.  The slot map has one row per
slot, so its size is fixed by the number of slots, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: The records of a slot are numbered in so many parts, so that no task numbers all rows of a very common key.
PARTS = 32
#: A shard keeps its slots up to this many times an equal share of the bytes.
TOLERANCE = 1.01


def slot_of(keys: Sequence[str], slots: int = SLOTS) -> Column:
    """The slot of a record, from its key columns alone (NULLs are allowed)."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size: str) -> DataFrame:
    """Bytes and rows of each slot; ``records`` has a ``virtual_slot`` and a size column."""
    return records.groupBy("virtual_slot").agg(
        F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("bytes"), F.count("*").alias("rows")
    )


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """A slot map (virtual_slot, shard, bytes, rows) for ``shards`` shards.

    ``sizes`` comes from ``slot_sizes``; slots without records are placed too.
    ``current`` is the map in use.  Its slots stay on their shard as long as
    the shard exists and is not overfull.  All others are dealt out, largest
    first, each to the shard with the fewest bytes so far.
    """
    every = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    loads = every.join(sizes, "virtual_slot", "left").fillna(0, ["bytes", "rows"])
    if current is None:
        loads = loads.withColumn("kept", F.lit(None).cast("int"))
    else:
        old = current.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("old"))
        fullest_last = Window.partitionBy("old").orderBy("bytes", "virtual_slot")
        loads = loads.join(old, "virtual_slot", "left")
        share = loads.agg(F.sum("bytes") / shards).first()[0] or 0
        fits = F.sum("bytes").over(fullest_last) <= F.lit(share * TOLERANCE)
        loads = loads.withColumn("kept", F.when(fits, F.col("old"))).drop("old")
    entry = F.struct(F.col("kept").isNull().alias("moves"), (-F.col("bytes")).alias("order"), "virtual_slot", "kept", "bytes", "rows")

    def place(state: Column, slot: Column) -> Column:
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.coalesce(slot["kept"], emptiest)
        loaded = F.transform(state["loads"], lambda total, i: F.when(i == shard, total + slot["bytes"]).otherwise(total))
        return F.struct(loaded.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    dealt = loads.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    dealt = dealt.select("entries", F.aggregate("entries", start, place)["shards"].alias("shards"))
    placed = dealt.select(F.explode(F.arrays_zip("entries", "shards")).alias("at"))
    return placed.select("at.entries.virtual_slot", F.col("at.shards").alias("shard"), "at.entries.bytes", "at.entries.rows")


def save_slot_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a new version of the map; a version that exists is never changed."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Read one stored version of the map."""
    return spark.read.parquet(f"{folder}/version={version}")


def assign_shards(records: DataFrame, slot_map: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    A shard holds its virtual slots one after another, and a slot's records in
    ``PARTS`` parts by ``order``.  Places are numbered inside each part and
    shifted by the rows of the parts before it, so no task sees a shard or a
    whole slot.  ``order`` should tell records apart.  The broadcast table has at
    most one row per slot and part.
    """
    records = records.withColumn("_part", F.pmod(F.xxhash64(*order, F.lit(1)), F.lit(PARTS)))
    parts = records.groupBy("virtual_slot", "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "_part").rowsBetween(Window.unboundedPreceding, -1)
    places = parts.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    places = places.select("virtual_slot", "_part", "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("virtual_slot", "_part").orderBy(*order)
    numbered = records.withColumn("_inside", F.row_number().over(inside) - 1)
    joined = numbered.join(F.broadcast(places), ["virtual_slot", "_part"])
    return joined.withColumn("slot", F.col("_before") + F.col("_inside")).drop("_before", "_inside", "_part")
