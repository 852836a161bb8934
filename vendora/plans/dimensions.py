"""Dimension candidates: one row per natural key, before surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.calendar import calendar_parts, timestamp_to_date
from vendora.lazy import LazyTables
from vendora.operators.dedup import dedup_by_key


def date_rows(orders: DataFrame) -> DataFrame:
    """One row per observed, non-NULL purchase date with its calendar parts.

    Not a gap-free calendar: dates without orders are absent.
    """
    dates = (
        orders.select(timestamp_to_date("order_purchase_timestamp").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return dates.select("full_date", *calendar_parts("full_date"))


def customer_rows(customers: DataFrame) -> DataFrame:
    """Id, unique id, city and state of every silver customer; silver has one row per id."""
    rows = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return rows.where(F.col("customer_id").isNotNull())


def product_rows(products: DataFrame, stored: bool = False) -> DataFrame:
    """Id, English category and weight per silver product, one row per id; ``stored`` is as in ``dedup_by_key``."""
    rows = products.select("product_id", "product_category_name", "product_weight_g")
    return dedup_by_key(rows.where(F.col("product_id").isNotNull()), ["product_id"], stored)


def seller_rows(sellers: DataFrame) -> DataFrame:
    """Id, city and state of every silver seller; silver has one row per id."""
    rows = sellers.select("seller_id", "seller_city", "seller_state")
    return rows.where(F.col("seller_id").isNotNull())


def dimension_candidates(silver: Mapping[str, DataFrame], stored: bool = False) -> LazyTables:
    """Candidate rows of the four dimensions from the silver tables, each planned when first used.

    ``stored`` says that the silver tables are stored ones, which can be read again.
    """
    return LazyTables(
        {
            "dim_date": lambda: date_rows(silver["orders"]),
            "dim_customer": lambda: customer_rows(silver["customers"]),
            "dim_product": lambda: product_rows(silver["products"], stored),
            "dim_seller": lambda: seller_rows(silver["sellers"]),
        }
    )
