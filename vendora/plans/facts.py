"""Order-item fact rows from silver tables.

All joins here are on ``order_id``.  Payments and reviews are aggregated to
one row per order before they meet the items, which both keeps the fact at
item grain and shrinks the shuffled data; the items, orders and both
aggregates are hash-partitioned on ``order_id`` once and joined in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.calendar import timestamp_to_date
from vendora.functions.money import SUM_TYPE


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum of each order's payment values (NULLs ignored; NULL when all are NULL).

    The amounts are added as decimals and the total turned back into a
    double, so the result does not depend on the order in which partitions
    deliver an order's payments.
    """
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("payment_value").try_cast(SUM_TYPE)).cast("double").alias("payment_value"))
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Mean review score of each order: the mean of all its reviews, not the latest."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("review_score"))
    )


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with its order's customer and purchase time.

    Items whose order is not in ``orders`` (orphans, orders dropped for
    lacking a customer) vanish.
    """
    order_side = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    return items.join(order_side, "order_id", "inner")


def join_order_measures(item_orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach per-order payment totals and mean scores; absent ones stay NULL.

    ``payments`` and ``reviews`` are per-order aggregates (one row per
    order), so the row count of ``item_orders`` is unchanged.
    """
    return item_orders.join(payments, "order_id", "left").join(reviews, "order_id", "left")


def build_fact_rows(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per silver item of a silver order, with natural keys and measures.

    Every item carries its order's whole payment total, so a three-item order
    repeats it three times.  Identical rows (two units) both stay.  No order
    status is filtered.
    """
    joined = join_order_measures(
        join_items_orders(items, orders),
        payments_per_order(payments),
        reviews_per_order(reviews),
    )
    return joined.select(
        "order_id",
        timestamp_to_date("order_purchase_timestamp").alias("full_date"),
        "customer_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "payment_value",
        "review_score",
    )
