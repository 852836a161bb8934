"""Leaving out most rows that a join would not match, before they are shuffled.

The keys of the smaller side set bits in a bitmap of fixed size, which every task
gets.  Rows whose bit is not set have no partner for certain; the few others that
slip through are sorted out by the join itself.  The bitmap never grows: with very
many keys it lets more rows pass, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the broadcast bitmap, each with 4 KB of bits: 8 MB at most.
WORDS = 2048
WORD_BITS = 32_768


def _place(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(WORDS * WORD_BITS))


def mark_likely(rows: DataFrame, partners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``likely``: false where no row of ``partners`` has the row's ``keys``.

    Both sides have the key columns under the same names and types.
    """
    words = partners.select(_place(keys).alias("_place")).groupBy((F.col("_place") / WORD_BITS).cast("int").alias("_word"))
    words = words.agg(F.bitmap_construct_agg(F.col("_place") % WORD_BITS).alias("_bits"))
    bit = _place(keys) % WORD_BITS
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod((byte / F.pow(F.lit(2), bit % 8)).cast("int"), F.lit(2)) == 1
    joined = rows.withColumn("_word", (_place(keys) / WORD_BITS).cast("int")).join(F.broadcast(words), "_word", "left")
    return joined.withColumn("likely", F.coalesce(is_set, F.lit(False))).drop("_word", "_bits")


def with_partner(rows: DataFrame, partners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` occur in ``partners``; most others are left out before the shuffle."""
    likely = mark_likely(rows, partners, keys).where("likely").drop("likely")
    return likely.join(partners.select(*keys), list(keys), "left_semi")
