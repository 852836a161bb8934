"""What each order still owes, while orders, items and payments stream in.

The three tables arrive in any order, payments also long before or after their
order.  One stateful aggregation keeps what has arrived for each order id, so
nothing waits in memory for a partner and nothing is dropped for being late.  Every
micro-batch writes the orders that it changed into a folder of its own.  A batch
that is repeated after a restart replaces its folder, so no row is lost or counted
twice.  The newest balance of each order counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendora.functions.money import SUM_TYPE, TOTAL_TYPE, round_money
from vendora.functions.parse import double_from_text

_ENTRY = f"struct<kind:string,digest:bigint,amount:{SUM_TYPE},unreadable:int>"


def _entries(rows: DataFrame, kind: str, required: list[str], money: list[str]) -> DataFrame:
    """One entry per row with its order: the sum of its readable amounts and how many can't be read.

    The digest of all raw columns tells an exact repeat from a second unit.
    """
    amounts = [double_from_text(c).try_cast(SUM_TYPE) for c in money]
    total = sum((F.coalesce(a, F.lit(0)) for a in amounts), F.lit(0)).cast(SUM_TYPE)
    unreadable = sum((a.isNull().cast("int") for a in amounts), F.lit(0))
    digest = F.xxhash64(*rows.columns) if money else F.lit(0).cast("bigint")
    for column in required:
        rows = rows.where(F.col(column).isNotNull())
    entry = F.struct(F.lit(kind).alias("kind"), digest.alias("digest"), total.alias("amount"), unreadable.alias("unreadable"))
    return rows.select("order_id", entry.cast(_ENTRY).alias("entry"))


def balances(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Due, paid and balance of each order, from raw tables that may be streams.

    Orders need a customer, items a product; exact repeats count once.  Amounts
    that can't be read are left out and counted in ``unreadable``.  ``known``
    says whether the order itself has arrived.
    """
    parts = [
        _entries(orders, "order", ["order_id", "customer_id"], []),
        _entries(items, "item", ["order_id", "product_id"], ["price", "freight_value"]),
        _entries(payments, "payment", ["order_id"], ["payment_value"]),
    ]
    arrived = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("order_id").agg(F.collect_set("entry").alias("entries"))

    def total(kind: str) -> Column:
        of_kind = F.filter("entries", lambda e: e["kind"] == kind)
        return round_money(F.aggregate(of_kind, F.lit(0).cast(SUM_TYPE), lambda s, e: (s + e["amount"]).cast(SUM_TYPE)))

    unreadable = F.aggregate("entries", F.lit(0).cast("bigint"), lambda s, e: s + e["unreadable"])
    return arrived.select(
        "order_id", total("item").alias("due"), total("payment").alias("paid"), unreadable.alias("unreadable"),
        F.exists("entries", lambda e: e["kind"] == "order").alias("known"),
    )


def follow_balances(orders: DataFrame, items: DataFrame, payments: DataFrame, target: str, state: str) -> StreamingQuery:
    """Keep the balances under ``target`` up to date with three streams of raw rows.

    Takes in all that has arrived and ends; started again with the same
    ``state`` folder it goes on where it ended or was stopped.
    """
    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    stream = balances(orders, items, payments).writeStream.outputMode("update").foreachBatch(store)
    return stream.option("checkpointLocation", state).trigger(availableNow=True).start()


def read_balances(spark: SparkSession, target: str) -> DataFrame:
    """The newest balance of each order that has arrived."""
    stored = spark.read.parquet(target)
    newest = stored.groupBy("order_id").agg(F.max_by(F.struct("due", "paid", "unreadable", "known"), "batch").alias("now"))
    balance = (F.col("now.due") - F.col("now.paid")).cast(TOTAL_TYPE)
    return newest.where("now.known").select("order_id", "now.due", "now.paid", balance.alias("balance"), "now.unreadable")
