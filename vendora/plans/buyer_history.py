"""The addresses of each buyer over time.

Buyers open a new account with every order, and move house.  The history keeps one
version for each stretch of orders with the same address, so an order can be
reported under the address that was valid when it was placed.  Orders may arrive in
any number of batches and in any order: a late one can split a version, and a
version closes when a later address appears.  The result is always the same.

Two warehouse tables hold it: ``buyer_addresses``, one row per version, and
``order_addresses``, which links each order to its version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.folders import path_exists
from vendora.scratch import materialize
from vendora.sources.switch import finish_moves, move_together, stage_rows, staging_folder, table_moves

VERSIONS, LINKS = "buyer_addresses", "order_addresses"
ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
ORDER_COLUMNS = ["order_id", "customer_unique_id", "bought_at", *ADDRESS]


def ordered_addresses(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with a purchase time and a known account: its buyer, time and address."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull())
    bought = bought.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought_at"))
    return bought.join(customers.select("customer_id", "customer_unique_id", *ADDRESS), "customer_id").select(ORDER_COLUMNS)


def number_versions(ordered: DataFrame) -> DataFrame:
    """Give each order the version of its buyer's address: 1, 2, ... by time, then order id."""
    in_time = Window.partitionBy("customer_unique_id").orderBy("bought_at", "order_id")
    address = F.struct(*ADDRESS)
    moved = ~F.coalesce(F.lag(address).over(in_time).eqNullSafe(address), F.lit(False))
    return ordered.withColumn("_moved", moved.cast("long")).select(
        *ORDER_COLUMNS, F.sum("_moved").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("version")
    )


def versions_of(links: DataFrame) -> DataFrame:
    """One row per buyer and version, valid until the next one's first order."""
    versions = links.groupBy("customer_unique_id", "version").agg(
        *[F.first(c).alias(c) for c in ADDRESS], F.min("bought_at").alias("valid_from"), F.count(F.lit(1)).alias("orders")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return versions.select("customer_unique_id", "version", *ADDRESS, "valid_from", following.alias("valid_to"), "orders")


def load_buyer_history(spark: SparkSession, orders: DataFrame, customers: DataFrame, root: str) -> None:
    """Take a batch of silver orders into the history under ``root``.

    Only buyers with a new or changed order are worked on, and only files that
    hold them are written anew.  Both tables switch together.  Orders that a
    batch leaves out stay.
    """
    finish_moves(spark, root)
    batch, staged = ordered_addresses(orders, customers), staging_folder(root)
    if not path_exists(spark, f"{root}/{LINKS}"):
        number_versions(batch).write.parquet(f"{staged}/{LINKS}")
        versions_of(spark.read.parquet(f"{staged}/{LINKS}")).write.parquet(f"{staged}/{VERSIONS}")
        move_together(spark, root, table_moves(root, staged, [LINKS, VERSIONS]))
        return
    links = spark.read.parquet(f"{root}/{LINKS}")
    known = links.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("_known"), F.col("customer_unique_id").alias("_owner"))
    changed = batch.join(known, "order_id", "left").where(~F.struct(*ORDER_COLUMNS[1:]).eqNullSafe(F.col("_known")))
    changed = materialize(changed.drop("_known"), "changed-orders")
    buyers = changed.select(F.explode(F.array("customer_unique_id", "_owner")).alias("customer_unique_id"))
    buyers = materialize(buyers.where("customer_unique_id is not null").distinct(), "changed-buyers")
    if buyers.isEmpty():
        return
    others = links.join(buyers, "customer_unique_id", "left_semi").join(changed, "order_id", "left_anti")
    numbered = materialize(number_versions(others.select(ORDER_COLUMNS).unionByName(changed.select(ORDER_COLUMNS))), "numbered-orders")
    moves = stage_rows(numbered, root, LINKS, staged, buyers) + stage_rows(versions_of(numbered), root, VERSIONS, staged, buyers)
    move_together(spark, root, moves)


def read_buyer_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored versions."""
    return spark.read.parquet(f"{root}/{VERSIONS}")
