"""Reports over the star schema.

Each report takes the warehouse as a dict of DataFrames (as returned by
``read_warehouse`` or ``first_load``).  Money totals are exact decimal sums
rounded to cents.

Plans follow one rule: aggregate the fact before it meets a dimension that
grows with the data.  The fact is first reduced to one row per surrogate key
(or per key and order), which Spark does with partial aggregation inside each
partition, so a customer, product or seller holding a large share of the
rows never reaches one task whole; the join then pairs one row per key on
each side.  ``dim_date`` has one row per calendar day; adaptive execution
measures it and broadcasts it, so the fact side is joined without a shuffle.

By default revenue repeats an order's whole payment on each of its items,
as the fact stores it; the ``*_orders_once`` variants count each order's
payment once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions.money import SUM_TYPE, round_money
from vendora.operators.aggregates import top_k

# Number of categories in the top-category reports.
TOP_CATEGORIES = 10


def warehouse_row_counts(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the five warehouse tables."""
    counts = None
    for table in ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales"):
        part = warehouse[table].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _order_payments(fact: DataFrame, key: str) -> DataFrame:
    """One row per (key, order): the order's payment and its item payments.

    ``item_payments`` adds the payment once per fact row (as the fact
    repeats it); ``order_payment`` takes it once (equal on all rows of the
    order).
    """
    payment = F.col("payment_value").try_cast(SUM_TYPE)
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key, "order_id")
        .agg(F.sum(payment).alias("item_payments"), F.max(payment).alias("order_payment"))
    )


def _by_calendar(warehouse: dict[str, DataFrame], parts: list[str], once: bool, with_orders: bool) -> DataFrame:
    """Orders and revenue per calendar period, in date order.

    The date dimension has one row per calendar day, so the join is a
    broadcast that leaves the fact where it is.  Fact rows are then reduced
    to one row per (period, order) - partial sums inside each partition -
    so the final count of orders per period is an exact distinct count.
    """
    dates = warehouse["dim_date"].select("date_key", *parts)
    payment = F.col("payment_value").try_cast(SUM_TYPE)
    per_order = (
        warehouse["fact_sales"]
        .join(dates, "date_key")
        .groupBy(*parts, "order_id")
        .agg(F.sum(payment).alias("item_payments"), F.max(payment).alias("order_payment"))
    )
    measure = "order_payment" if once else "item_payments"
    aggregates = []
    if with_orders:
        aggregates.append(F.count("order_id").alias("orders"))
    aggregates.append(round_money(F.sum(measure)).alias("revenue"))
    result = per_order.groupBy(*parts).agg(*aggregates)
    return result.orderBy(*[F.col(p).asc_nulls_last() for p in parts])


def monthly_revenue(warehouse: dict[str, DataFrame], orders_once: bool = False) -> DataFrame:
    """Revenue by (year, month) of purchase, in date order.

    Fact rows without a date key drop out.  By default every item repeats
    its order's payment, so a three-item order counts three times.
    """
    return _by_calendar(warehouse, ["year", "month"], orders_once, with_orders=False)


def monthly_orders_revenue(warehouse: dict[str, DataFrame], orders_once: bool = False) -> DataFrame:
    """Distinct orders and revenue by (year, month) of purchase, in date order.

    The flagship report.  Revenue is as in ``monthly_revenue``, named
    ``revenue_brl``.
    """
    result = _by_calendar(warehouse, ["year", "month"], orders_once, with_orders=True)
    return result.withColumnRenamed("revenue", "revenue_brl")


def quarterly_revenue(warehouse: dict[str, DataFrame], orders_once: bool = False) -> DataFrame:
    """Revenue by (year, quarter) of purchase, in date order."""
    return _by_calendar(warehouse, ["year", "quarter"], orders_once, with_orders=False)


def quarterly_orders_revenue(warehouse: dict[str, DataFrame], orders_once: bool = False) -> DataFrame:
    """Distinct orders and revenue by (year, quarter) of purchase, in date order."""
    return _by_calendar(warehouse, ["year", "quarter"], orders_once, with_orders=True)


def sales_by_geography(warehouse: dict[str, DataFrame], level: str = "state", orders_once: bool = False) -> DataFrame:
    """Distinct orders and revenue by customer state, or by state and city.

    Groups are the stored (upper-cased, untrimmed) values; NULL is a group
    of its own.  Fact rows without a customer key drop out.
    """
    parts = {"state": ["customer_state"], "city": ["customer_state", "customer_city"]}[level]
    customers = warehouse["dim_customer"].select("customer_key", *parts)
    per_order = _order_payments(warehouse["fact_sales"], "customer_key").join(customers, "customer_key")
    measure = "order_payment" if orders_once else "item_payments"
    return per_order.groupBy(*parts).agg(
        F.countDistinct("order_id").alias("orders"),
        round_money(F.sum(measure)).alias("revenue"),
    )


def _category_totals(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Per English category: rounded price total and items sold."""
    per_product = (
        warehouse["fact_sales"]
        .where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum(F.col("price").try_cast(SUM_TYPE)).alias("_price"), F.count(F.lit(1)).alias("_items"))
    )
    products = warehouse["dim_product"].where(F.col("product_category_name").isNotNull())
    joined = per_product.join(products.select("product_key", "product_category_name"), "product_key")
    return joined.groupBy("product_category_name").agg(
        round_money(F.sum("_price")).alias("total_revenue_brl"),
        F.sum("_items").cast("bigint").alias("items_sold"),
    )


def top_categories_by_revenue(warehouse: dict[str, DataFrame], k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the highest price total (NULL totals first), ties by name."""
    return top_k(_category_totals(warehouse), k, "total_revenue_brl", "product_category_name", rank=None)


def top_categories_by_items(warehouse: dict[str, DataFrame], k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the most items sold, ties by name."""
    best = top_k(_category_totals(warehouse), k, "items_sold", "product_category_name", rank=None)
    return best.select("product_category_name", "total_revenue_brl", "items_sold")


def _mean_score_by(warehouse: dict[str, DataFrame], key: str, dimension: str, attribute: str, not_null: bool) -> DataFrame:
    per_key = (
        warehouse["fact_sales"]
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("review_score").alias("_sum"), F.count("review_score").alias("_scored"))
    )
    dim = warehouse[dimension].select(key, attribute)
    if not_null:
        dim = dim.where(F.col(attribute).isNotNull())
    grouped = per_key.join(dim, key).groupBy(attribute).agg(F.sum("_sum").alias("_sum"), F.sum("_scored").alias("_scored"))
    return grouped.select(
        attribute,
        F.when(F.col("_scored") > 0, F.col("_sum") / F.col("_scored")).alias("avg_review_score"),
    )


def review_score_by_category(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Mean fact review score per English category, each item weighing once.

    Products without a category are excluded; NULL scores are ignored.
    """
    return _mean_score_by(warehouse, "product_key", "dim_product", "product_category_name", not_null=True)


def review_score_by_seller(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Mean fact review score per seller, each item weighing once."""
    return _mean_score_by(warehouse, "seller_key", "dim_seller", "seller_id", not_null=False)


def fact_with_seller(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with their seller's id, city and state; rows without a seller key drop out."""
    sellers = warehouse["dim_seller"].select("seller_key", "seller_id", "seller_city", "seller_state")
    joined = warehouse["fact_sales"].join(sellers, "seller_key", "inner")
    return joined.select("order_id", "price", "seller_id", "seller_city", "seller_state")


def top_sellers_by_revenue(warehouse: dict[str, DataFrame], k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` sellers with the highest rounded price total (NULL totals first), ties by id.

    Items of every seller are pre-aggregated per seller key before the
    dimension join, so a seller holding a large share of the items is one
    partial row per partition, not one overloaded task.
    """
    per_seller = (
        warehouse["fact_sales"]
        .where(F.col("seller_key").isNotNull())
        .groupBy("seller_key")
        .agg(F.sum(F.col("price").try_cast(SUM_TYPE)).alias("_price"), F.count(F.lit(1)).alias("_items"))
    )
    sellers = warehouse["dim_seller"].select("seller_key", "seller_id", "seller_state")
    totals = per_seller.join(sellers, "seller_key").select(
        "seller_id",
        "seller_state",
        round_money(F.col("_price")).alias("total_revenue_brl"),
        F.col("_items").cast("bigint").alias("items_sold"),
    )
    return top_k(totals, k, "total_revenue_brl", "seller_id", rank=None)


def category_growth(warehouse: dict[str, DataFrame], days: int = 28, year: int = 364) -> DataFrame:
    """Each category's revenue over the last ``days`` days, day by day, against the same days a year before.

    The calendar runs without gaps from the first to the last day with a sale.
    A year is 52 weeks, so that weekdays match.  The comparison is NULL where
    the earlier days are not all in the calendar.
    """
    fact = warehouse["fact_sales"].groupBy("product_key", "date_key").agg(F.sum(F.col("price").try_cast(SUM_TYPE)).alias("price"))
    products = warehouse["dim_product"].where(F.col("product_category_name").isNotNull()).select("product_key", "product_category_name")
    sold = fact.join(products, "product_key").join(warehouse["dim_date"].select("date_key", F.col("full_date").alias("day")), "date_key")
    sold = sold.groupBy("product_category_name", "day").agg(F.coalesce(F.sum("price"), F.lit(0)).cast(SUM_TYPE).alias("price"))
    calendar = sold.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    every = sold.select("product_category_name").distinct().withColumn("calendar", calendar)
    every = every.select("product_category_name", F.col("calendar.first").alias("first"), F.explode(F.sequence("calendar.first", "calendar.last")).alias("day"))
    # a category has one row per calendar day from here on
    by_day = Window.partitionBy("product_category_name").orderBy("day")
    total = round_money(F.coalesce(F.sum("price").over(by_day.rowsBetween(1 - days, 0)), F.lit(0).cast(SUM_TYPE)))
    grown = every.join(sold, ["product_category_name", "day"], "left").withColumn("revenue", total)
    whole = F.date_diff("day", "first") >= year + days - 1
    grown = grown.withColumn("revenue_year_before", F.when(whole, F.lag("revenue", year).over(by_day)))
    growth = F.when(F.col("revenue_year_before") != 0, F.col("revenue").cast("double") / F.col("revenue_year_before").cast("double") - 1)
    return grown.select("product_category_name", "day", "revenue", "revenue_year_before", growth.alias("growth"))
