"""Correcting a loaded warehouse when orders change after their first load.

Payments, items and reviews often arrive after their order.  A refresh rebuilds the
fact rows from silver, compares them with the stored rows order by order, and
replaces the rows of changed orders only.  Files of the fact that hold no changed
order are not touched.  Monthly totals, if the warehouse keeps them, are corrected
by the difference that the changed orders make, and switch together with the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.folders import path_exists
from vendora.functions.money import SUM_TYPE, round_money
from vendora.functions.text import compact_text, full_text
from vendora.operators.keys import max_key
from vendora.plans import warehouse
from vendora.plans.schema import DIMENSIONS
from vendora.scratch import materialize
from vendora.sources.switch import finish_moves, move_together, stage_rows, staging_folder, table_moves

ADDED, REPLACED, UNCHANGED = "added", "replaced", "unchanged"
MONTHLY_TOTALS = "monthly_totals"

# What a change of a fact row is judged by; payments count to the cent.
COMPARED = ["date_key", "customer_key", "product_key", "seller_key", "price", "freight_value", "review_score"]


def _order_digest() -> dict[str, Column]:
    """Aggregates over an order's rows: how many there are, a digest of them in any order, and the measures."""
    row = F.xxhash64(*COMPARED, F.round("payment_value", 2))
    return {
        "fact_rows": F.count(F.lit(1)),
        "digest": F.sum(row.cast("decimal(38,0)")),
        "payment_value": F.max("payment_value"),
        "review_score": F.max("review_score"),
    }


def _compare_rows(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The rebuilt rows of changed orders in ``row``, and each order's outcome in ``outcome`` of one of its rows.

    Both sides have ``order_id`` as ``compact_text``.  The rebuilt rows meet the
    stored orders where the last join of the fact build left them.
    """
    old = stored.groupBy("order_id").agg(F.struct(*[c.alias(n) for n, c in _order_digest().items()]).alias("before"))
    order = Window.partitionBy("order_id")
    now = F.struct(*[c.over(order).alias(n) for n, c in _order_digest().items()])
    place = F.row_number().over(order.orderBy("date_key"))
    new = rebuilt.select("order_id", F.struct(*[c for c in rebuilt.columns if c != "order_id"]).alias("row"), now.alias("now"), place.alias("place"))
    same = (F.col("now.fact_rows") == F.col("before.fact_rows")) & (F.col("now.digest") == F.col("before.digest"))
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("now").isNull() | same, UNCHANGED).otherwise(REPLACED)
    joined = new.join(old, "order_id", "full").withColumn("change", change)
    kept = F.when(F.col("change") == UNCHANGED, F.col("before")).otherwise(F.col("now"))
    outcome = F.struct("change", *[kept[c].alias(c) for c in ("fact_rows", "payment_value", "review_score")])
    return joined.select(
        full_text("order_id").alias("order_id"),
        F.when(F.coalesce("place", F.lit(1)) == 1, outcome).alias("outcome"),
        F.when(F.col("change") != UNCHANGED, F.col("row")).alias("row"),
    ).where("outcome is not null or row is not null")


def _outcomes(compared: DataFrame) -> DataFrame:
    return compared.where("outcome is not null").select("order_id", "outcome.*")


def compare_orders(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Each order of either side: added, replaced or unchanged, with its row count and measures.

    An order's rows are compared as a bag: their order and their surrogate row
    keys don't matter, repeats do.  An order that only the stored rows have is
    unchanged.
    """
    sides = [df.withColumn("order_id", compact_text("order_id")) for df in (stored, rebuilt)]
    return _outcomes(_compare_rows(*sides))


def monthly_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, orders with a payment, and exact revenue by month of purchase, each order's payment once."""
    per_order = fact.join(dates.select("date_key", "year", "month"), "date_key").groupBy("year", "month", "order_id")
    per_order = per_order.agg(F.max(F.col("payment_value").try_cast(SUM_TYPE)).alias("payment"))
    return per_order.groupBy("year", "month").agg(
        F.count("order_id").alias("orders"), F.count("payment").alias("paid_orders"),
        F.coalesce(F.sum("payment"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
    )


def store_monthly_totals(spark: SparkSession, root: str) -> None:
    """Total the loaded fact by month into a table that refreshes keep up to date."""
    gold = warehouse.read_warehouse(spark, root)
    totals = monthly_totals(gold["fact_sales"], gold["dim_date"])
    totals.write.mode("overwrite").parquet(warehouse.table_path(root, MONTHLY_TOTALS))


def read_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals as a report: year, month, orders and revenue (NULL where no order has a payment)."""
    totals = spark.read.parquet(warehouse.table_path(root, MONTHLY_TOTALS))
    return totals.select("year", "month", "orders", F.when(F.col("paid_orders") > 0, round_money("revenue")).alias("revenue"))


def _corrected(stored: DataFrame, removed: DataFrame, inserted: DataFrame) -> DataFrame:
    """Stored totals less those of the removed rows plus those of the inserted ones."""
    sums = ["orders", "paid_orders", "revenue"]
    less = removed.select("year", "month", *[(-F.col(c)).alias(c) for c in sums])
    added = stored.unionByName(less).unionByName(inserted).groupBy("year", "month")
    return added.agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in sums]).where("orders > 0")


def refresh_fact_sales(spark: SparkSession, silver: dict[str, DataFrame], root: str) -> DataFrame:
    """Add new orders to the fact and replace the rows of orders that changed.

    Dimensions must be loaded first.  Rows of all other orders keep their values
    and keys; an order that silver no longer has stays.  New rows are checked
    like those of any load, and nothing is written if one breaks a rule.  The
    new files are complete before any old one goes, see ``vendora.sources.switch``.
    Returns ``compare_orders`` of the stored and the rebuilt rows.
    """
    finish_moves(spark, root)
    gold = warehouse.read_warehouse(spark, root)
    fact, dims = gold["fact_sales"], {name: gold[name] for name in DIMENSIONS}
    stored = fact.withColumn("order_id", compact_text("order_id"))
    compared = materialize(_compare_rows(stored, warehouse.compact_keyed_fact(silver, dims)), "compared-orders")
    changes = _outcomes(compared)
    inserted = compared.where("row is not null").select("order_id", "row.*")
    if inserted.isEmpty():
        return changes
    replaced = changes.where(F.col("change") == REPLACED).select("order_id")
    rows = warehouse.number_fact_rows(inserted, start_after=max_key(fact, "order_item_sk"))
    warehouse.ensure_valid({"fact_sales": rows}, {**dims, "fact_sales": fact})
    staged = staging_folder(root)
    moves = stage_rows(rows, root, "fact_sales", staged, replaced)
    totals = warehouse.table_path(root, MONTHLY_TOTALS)
    if path_exists(spark, totals):
        by_month = [monthly_totals(part, dims["dim_date"]) for part in (fact.join(replaced, "order_id", "left_semi"), inserted)]
        _corrected(spark.read.parquet(totals), *by_month).write.parquet(f"{staged}/{MONTHLY_TOTALS}")
        moves += table_moves(root, staged, [MONTHLY_TOTALS])
    move_together(spark, root, moves)
    return changes


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each month's totals before and after; a month absent on one side has no orders and no revenue there."""
    old = before.select("year", "month", F.col("orders").alias("orders_before"), F.col("revenue").alias("revenue_before"))
    joined = old.join(after, ["year", "month"], "full").fillna(0, ["orders_before", "orders"])
    return joined.select("year", "month", "orders_before", "revenue_before", "orders", "revenue")
