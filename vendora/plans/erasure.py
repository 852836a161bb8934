"""Erasing buyers who ask for it from every layer.

A buyer's accounts and orders are looked up in all stored exports, and every row with
such a buyer, account or order goes: from all bronze snapshots, from silver and from
the warehouse, table versions kept aside included.  All other rows keep their values
and surrogate keys.

A table is overwritten where it lies, so that no old file with erased rows stays.
What remains of it is written completely beside it first and noted down; an erasure
that stops half way is finished from there by the next one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.folders import entry_names, path_exists, read_note, remove_folder, write_note
from vendora.frames import literal_rows
from vendora.operators.likely import mark_likely
from vendora.plans.pipeline import Locations
from vendora.scratch import COMPRESSION, materialize
from vendora.sources.switch import finish_moves, staging_folder
from vendora.sources.writes import write_counted

# Table as reported -> its name in bronze; silver uses the reported names.
BRONZE = {"customers": "customers", "orders": "market_orders", "order_items": "order_items", "payments": "order_payments", "reviews": "order_reviews"}
GOLD = ("dim_customer", "fact_sales")
# Folders of a root where replaced tables and unfinished ones lie.
ASIDE = ("_replaced", "_staged")
KEYS = ("customer_unique_id", "customer_id", "order_id")

REPORT_SCHEMA = "layer string, table_name string, rows_removed bigint, rows_left bigint"


def _folders(spark: SparkSession, where: Locations) -> Iterator[tuple[str, str, str, str]]:
    """Layer, reported table, root and folder of everything that can hold a buyer's rows, bronze last."""
    for layer, root, tables in (("gold", where.gold, GOLD), ("silver", where.silver, BRONZE), ("bronze", where.bronze, BRONZE)):
        aside = [f"{root}/{kind}/{name}" for kind in ASIDE for name in entry_names(spark, f"{root}/{kind}")]
        for folder in [root, *aside]:
            for table in tables:
                days = [d for d in entry_names(spark, f"{folder}/{BRONZE[table]}") if "=" in d] if layer == "bronze" and folder == root else []
                for path in [f"{BRONZE[table]}/{day}" for day in days] or [table]:
                    if path_exists(spark, f"{folder}/{path}"):
                        yield layer, table, root, f"{folder}/{path}"


def _finish(spark: SparkSession, root: str) -> None:
    """Put what was noted as the remaining content of tables in their place."""
    note = f"{root}/_erasure.json"
    try:
        copies = json.loads(read_note(spark, note) or "[]")
    except ValueError:  # the job stopped while it wrote the note, before it overwrote anything
        copies = []
    for staged, path in copies:
        spark.read.parquet(staged).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    if copies:
        write_note(spark, note, "[]")


def keys_of(spark: SparkSession, buyers: DataFrame, bronze: str) -> dict[str, DataFrame]:
    """The buyers asked for, their accounts and their orders, from all snapshots."""
    buyers = materialize(buyers.select("customer_unique_id").where("customer_unique_id is not null").distinct(), "erased-buyers")
    stored = lambda table: spark.read.option("mergeSchema", True).parquet(f"{bronze}/{table}")
    accounts = stored("customers").join(buyers, "customer_unique_id", "left_semi").select("customer_id").where("customer_id is not null")
    accounts = materialize(accounts.distinct(), "erased-accounts")
    orders = stored("market_orders").join(accounts, "customer_id", "left_semi").select("order_id").where("order_id is not null")
    return dict(zip(KEYS, (buyers, accounts, materialize(orders.distinct(), "erased-orders")), strict=True))


def _without(stored: DataFrame, erased: dict[str, DataFrame]) -> DataFrame:
    """The rows with none of the erased keys.

    Most rows can be told apart by a bitmap of the keys; only the others are shuffled to meet them.
    """
    marked = stored.withColumn("_suspect", F.lit(False))
    for key, values in erased.items():
        marked = mark_likely(marked, values, [key]).withColumn("_suspect", F.col("_suspect") | F.col("likely")).drop("likely")
    suspects = marked.where("_suspect")
    for key, values in erased.items():
        suspects = suspects.join(values, key, "left_anti")
    return marked.where("not _suspect").select(stored.columns).unionByName(suspects.select(stored.columns))


def erase_buyers(spark: SparkSession, buyers: DataFrame, where: Locations) -> DataFrame:
    """Erase the buyers in ``buyers`` (customer_unique_id) from bronze, silver and the warehouse.

    The date dimension and values computed from many rows, such as filled-in
    review scores, stay.  Returns rows_removed and rows_left for each layer and
    table, bronze over all snapshots; a second run removes nothing.
    """
    for root in (where.bronze, where.silver, where.gold):
        finish_moves(spark, root)
        _finish(spark, root)
    keys = keys_of(spark, buyers, where.bronze)
    counts = {(layer, table): [0, 0] for layer, tables in (("bronze", BRONZE), ("silver", BRONZE), ("gold", GOLD)) for table in tables}
    copies: dict[str, list[tuple[str, str]]] = {}
    made = []
    for layer, table, root, path in list(_folders(spark, where)):
        made.append(staging_folder(root))
        stored, staged = spark.read.parquet(path), f"{made[-1]}/{table}"
        kept = _without(stored, {key: keys[key] for key in KEYS if key in stored.columns})
        left = write_counted(kept, staged)
        removed = stored.count() - left
        if removed:
            copies.setdefault(root, []).append((staged, path))
        if not any(f"{root}/{kind}/" in path for kind in ASIDE):
            counts[layer, table][0] += removed
            counts[layer, table][1] += left
    # bronze is noted last: as long as it is whole, a new run finds the same accounts and orders
    for root, pairs in copies.items():
        write_note(spark, f"{root}/_erasure.json", json.dumps(pairs))
    for root in copies:
        _finish(spark, root)
    for folder in made:
        remove_folder(spark, folder)
    return literal_rows(spark, [(*name, *count) for name, count in counts.items()], REPORT_SCHEMA)
