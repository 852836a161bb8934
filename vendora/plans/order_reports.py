"""Reports on orders, payments and buyers, straight from the silver tables.

They need no warehouse: each order, payment or buyer counts once, however many
items an order has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions.money import SUM_TYPE, money_total, round_money
from vendora.operators.ranks import count_below


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, those after their estimated date, and mean days late, by customer state.

    Dates are compared, not hours.  The mean covers late orders only and is
    NULL where there are none.
    """
    days = F.date_diff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    delivered = orders.where(F.col("order_status") == "delivered").select("customer_id", days.alias("days"))
    by_state = delivered.where(F.col("days").isNotNull()).join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    late = F.col("days") > 0
    return by_state.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(late, F.col("days"))).alias("mean_days_late"),
    )


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Number and total of payments by month of purchase and payment type."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        F.year("order_purchase_timestamp").cast("smallint").alias("year"),
        F.month("order_purchase_timestamp").cast("smallint").alias("month"),
    )
    return payments.join(bought, "order_id").groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), money_total("payment_value").alias("total_value")
    )


def _purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's buyer, all accounts of a buyer taken together, and first day of the month of purchase."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", month.alias("bought_in"))
    return bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")


def repeat_buyers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers of each month, and those with two or more orders in it."""
    counted = _purchases(orders, customers).groupBy("bought_in", "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    return counted.groupBy("bought_in").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers")
    ).select(
        F.year("bought_in").cast("smallint").alias("year"), F.month("bought_in").cast("smallint").alias("month"),
        "buyers", "repeat_buyers",
    )


def buyer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the buyers who first ordered in a month, the share that orders in each later month.

    A buyer's orders shrink to the set of its months before they are compared,
    so the busiest buyer is one short row.
    """
    def months(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    buyers = _purchases(orders, customers).groupBy("customer_unique_id").agg(
        F.min("bought_in").alias("cohort_month"), F.collect_set("bought_in").alias("months")
    )
    active = buyers.select("cohort_month", F.explode("months").alias("bought_in"))
    later = (months(F.col("bought_in")) - months(F.col("cohort_month"))).cast("int")
    counted = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("buyers") / everyone)


def open_orders_per_day(orders: DataFrame) -> DataFrame:
    """Orders opened, closed and still on their way at the end of each calendar day.

    An order opens on its day of purchase and closes on its day of delivery.
    Without a delivery time it stays open, unless its status says that it will
    not arrive or has arrived.  Orders delivered before their purchase are left out.
    """
    bought, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    pending = delivered.isNull() & ~F.coalesce("order_status", F.lit("")).isin("delivered", "canceled", "unavailable")
    counted = orders.where(bought.isNotNull() & ((delivered >= bought) | pending)).select(bought.alias("opens"), delivered.alias("closes"))
    events = counted.select(F.explode(F.array(
        F.struct(F.col("opens").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closes").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("e")).select("e.*").where("day is not null")
    by_day = events.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    calendar = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    every = calendar.join(by_day, "day", "left").fillna(0, ["opened", "closed"])
    # one row per calendar day from here on
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.withColumn("open_orders", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each product the others that share orders with it, and how much more often than by chance.

    Orders with the same set of products are counted as one basket with a
    weight before pairs are made.  ``confidence`` is the share of the product's
    orders that hold the other one too; a ``lift`` above 1 means more often
    than by chance.
    """
    sold = items.join(orders.select("order_id"), "order_id", "left_semi")
    baskets = sold.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    per_product = baskets.select(F.explode("products").alias("product_id"), "orders").groupBy("product_id").agg(F.sum("orders").alias("with_product"))
    all_orders = baskets.agg(F.sum("orders")).scalar()
    firsts = baskets.where(F.size("products") > 1).select("products", "orders", F.posexplode("products").alias("place", "one"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("one", F.explode(later).alias("other"), "orders").groupBy("one", "other").agg(F.sum("orders").alias("orders_together"))
    both = F.array(F.struct(F.col("one").alias("product_id"), F.col("other").alias("other_product_id")),
                   F.struct(F.col("other").alias("product_id"), F.col("one").alias("other_product_id")))
    pairs = pairs.select(F.explode(both).alias("p"), "orders_together").select("p.*", "orders_together")
    other = per_product.select(F.col("product_id").alias("other_product_id"), F.col("with_product").alias("with_other"))
    joined = pairs.join(per_product, "product_id").join(other, "other_product_id")
    together, expected = F.col("orders_together"), F.col("with_product").cast("double") * F.col("with_other")
    return joined.withColumn("all_orders", all_orders).select(
        "product_id", "other_product_id", "orders_together",
        (together / F.col("with_product")).alias("confidence"), (together * F.col("all_orders") / expected).alias("lift"),
    )


def segment_buyers(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 (best) by how recently, how often and for how much they bought.

    A score says in which fifth of all buyers a value lies, counted by how many
    have a worse one; equal values get equal scores.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day")
    ).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    paid = payments.groupBy("order_id").agg(F.sum(F.col("payment_value").try_cast(SUM_TYPE)).alias("paid"))
    buyers = bought.join(paid, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("orders"),
        round_money(F.coalesce(F.sum("paid"), F.lit(0).cast(SUM_TYPE))).alias("spent"),
    )
    days = F.date_diff(F.col("newest"), F.col("last_day"))
    buyers = buyers.withColumn("newest", bought.agg(F.max("day")).scalar()).withColumn("days_since", days)
    buyers = buyers.withColumn("_recency", -F.col("days_since"))
    scored = buyers.withColumn("_buyers", buyers.agg(F.count(F.lit(1))).scalar())
    for column, name in (("_recency", "recency_score"), ("orders", "frequency_score"), ("spent", "spend_score")):
        below = count_below(buyers.select(column), column, F.floor(column).cast("long"), f"_{name}")
        scored = scored.join(below, column).withColumn(name, (F.floor(5 * F.col(f"_{name}") / F.col("_buyers")) + 1).cast("int"))
    return scored.select(
        "customer_unique_id", "days_since", "orders", "spent", "recency_score", "frequency_score", "spend_score"
    )
