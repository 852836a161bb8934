"""Bronze to silver: one cleaner per business table.

Each cleaner is a plain DataFrame plan.  Columns a cleaner does not name pass
through unchanged (the bronze ``_ingestion_date`` included).  Where a key
repeats, the kept row is chosen by the other raw columns (see
``dedup_by_key``), so every run keeps the same row.  ``stored`` says that the raw
tables are stored ones, which can be read again to spare a shuffle of whole rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.text import standardize_upper
from vendora.lazy import LazyTables
from vendora.operators.dedup import dedup_by_key, dedup_rows
from vendora.operators.joins import lookup_translate
from vendora.operators.median import impute_median
from vendora.operators.nulls import cast_doubles, drop_null_keys, parse_timestamps

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _upper(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: standardize_upper(c) for c in present})


def clean_customers(customers: DataFrame, stored: bool = False) -> DataFrame:
    """One row per non-NULL ``customer_id``; city and state upper-cased.

    NULL ids are dropped before deduplication, and the kept row of a repeated
    id is chosen on raw values before casing.
    """
    kept = dedup_by_key(drop_null_keys(customers, ["customer_id"]), ["customer_id"], stored)
    return _upper(kept, ("customer_city", "customer_state"))


def clean_orders(orders: DataFrame, stored: bool = False) -> DataFrame:
    """One row per ``order_id`` with a known customer; the five times parsed.

    Rows without order or customer id go first, so an order whose first copy
    lost its customer keeps the good copy.  Unparseable times become NULL.
    """
    kept = dedup_by_key(drop_null_keys(orders, ["order_id", "customer_id"]), ["order_id"], stored)
    return parse_timestamps(kept, ORDER_TIMES)


def clean_order_items(items: DataFrame, stored: bool = False) -> DataFrame:
    """Exact repeats removed; rows without order or product dropped; money and shipping limit parsed.

    Two units of a product differ in ``order_item_id`` and both stay.  Items
    without a seller are kept.
    """
    kept = drop_null_keys(dedup_rows(items, stored), ["order_id", "product_id"])
    return parse_timestamps(cast_doubles(kept, ["price", "freight_value"]), ["shipping_limit_date"])


def clean_payments(payments: DataFrame, stored: bool = False) -> DataFrame:
    """Exact repeats removed, rows without order dropped, ``payment_value`` parsed."""
    kept = drop_null_keys(dedup_rows(payments, stored), ["order_id"])
    return cast_doubles(kept, ["payment_value"])


def clean_reviews(reviews: DataFrame, stored: bool = False) -> DataFrame:
    """One row per ``review_id`` (NULL ids count as one); missing scores get the median.

    The median is the exact lower median of the kept rows' scores; with no
    score at all the column stays NULL.
    """
    kept = cast_doubles(dedup_by_key(reviews, ["review_id"], stored), ["review_score"])
    return impute_median(kept, "review_score")


def clean_products(products: DataFrame, translation: DataFrame, stored: bool = False) -> DataFrame:
    """One row per non-NULL ``product_id``, weight as double, category in English.

    The local category is replaced by the English name of every lookup row
    with exactly that local name; no match gives NULL.  The English name is
    the last column.  The lookup is not deduplicated: a name listed twice
    yields the product twice.
    """
    first = dedup_by_key(drop_null_keys(products, ["product_id"]), ["product_id"], stored)
    kept = cast_doubles(first, ["product_weight_g"])
    lookup = translation.select("product_category_name", "product_category_name_english")
    return lookup_translate(
        kept,
        "product_category_name",
        lookup,
        "product_category_name",
        "product_category_name_english",
    )


def clean_sellers(sellers: DataFrame, stored: bool = False) -> DataFrame:
    """One row per non-NULL ``seller_id``; city and state upper-cased."""
    kept = dedup_by_key(drop_null_keys(sellers, ["seller_id"]), ["seller_id"], stored)
    return _upper(kept, ("seller_city", "seller_state"))


# Silver table name -> (cleaner, raw tables it reads).
SILVER_TABLES = {
    "customers": (clean_customers, ("customers",)),
    "orders": (clean_orders, ("market_orders",)),
    "order_items": (clean_order_items, ("order_items",)),
    "payments": (clean_payments, ("order_payments",)),
    "reviews": (clean_reviews, ("order_reviews",)),
    "products": (clean_products, ("products", "category_translation")),
    "sellers": (clean_sellers, ("sellers",)),
}


def build_silver(raw: Mapping[str, DataFrame]) -> LazyTables:
    """The seven silver tables from the raw (or bronze) tables, each planned when first used."""
    return LazyTables(
        {
            name: (lambda cleaner=cleaner, sources=sources: cleaner(*[raw[t] for t in sources]))
            for name, (cleaner, sources) in SILVER_TABLES.items()
        }
    )


def purchase_date(orders: DataFrame) -> DataFrame:
    """``order_id`` and the wall-clock date of its purchase time."""
    return orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
