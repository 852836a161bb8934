"""A small dirty marketplace, made up for the tests.

Each table holds a few rows with the defects the cleaners remove: repeated
rows and keys, NULL keys, accents, a bad timestamp, junk money text, a split
payment, a repeated review that would move the median, a missing score and
categories without a translation.  All raw values are text, as exports are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    [
        ("c1", "u1", "são paulo", "sp"),
        ("c1", "u1", "são paulo", "sp"),
        ("c2", "u2", "Sao Paulo", "SP"),
        ("c3", "u1", "curitiba", "pr"),
        (None, "u9", "nowhere", "xx"),
    ],
)

ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string",
    [
        ("o1", None, "created", "2017-01-01 10:00:00"),
        ("o1", "c1", "delivered", "2017-01-01 10:00:00"),
        ("o2", "c2", "delivered", "2017-01-31 23:59:59"),
        ("o3", "c9", "shipped", "2017-04-03 08:00:00"),
        ("o4", None, "created", "2017-04-04 08:00:00"),
        ("o5", "c3", "delivered", "not-a-date"),
        ("o6", "c3", "canceled", "2017-05-06 12:00:00"),
    ],
)

ORDER_ITEMS = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, price string, freight_value string",
    [
        ("o1", 1, "p1", "s1", "10.00", "1.00"),
        ("o1", 2, "p1", "s1", "10.00", "1.00"),
        ("o1", 2, "p1", "s1", "10.00", "1.00"),
        ("o2", 1, "p2", "s2", "40.00", "4.00"),
        ("o2", 2, None, "s2", "1.00", "1.00"),
        ("o3", 1, "p3", None, "5.50", "0.50"),
        ("o4", 1, "p1", "s1", "99.00", "9.00"),
        ("o5", 1, "p4", "s1", "7.00", "free"),
    ],
)

PAYMENTS = (
    "order_id string, payment_sequential bigint, payment_type string, payment_value string",
    [
        ("o1", 1, "card", "15.00"),
        ("o1", 2, "voucher", "7.00"),
        ("o1", 2, "voucher", "7.00"),
        ("o2", 1, "transfer", "44.00"),
        ("o5", 1, "transfer", "9.00"),
        (None, 1, "transfer", "3.00"),
    ],
)

REVIEWS = (
    "review_id string, order_id string, review_score double",
    [
        ("r1", "o1", 5.0),
        ("r1", "o1", 5.0),
        ("r1", "o1", 5.0),
        ("r2", "o1", None),
        ("r3", "o2", 1.0),
        ("r4", "o6", 4.0),
    ],
)

PRODUCTS = (
    "product_id string, product_category_name string, product_weight_g double",
    [
        ("p1", "livros", 100.0),
        ("p2", "jogos", 250.0),
        ("p3", "outros", 50.0),
        ("p4", None, None),
    ],
)

SELLERS = (
    "seller_id string, seller_city string, seller_state string",
    [("s1", "campinas", "sp"), ("s2", "Recife", "pe")],
)

TRANSLATION = (
    "product_category_name string, product_category_name_english string",
    [("livros", "books"), ("jogos", "games")],
)

RAW = {
    "customers": CUSTOMERS,
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": TRANSLATION,
}


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixture's raw tables as DataFrames."""
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in RAW.items()}


def write_raw_tables(spark: SparkSession, folder: str) -> None:
    """Write the fixture as ``<folder>/<name>.parquet``, the layout the jobs read."""
    for name, df in raw_tables(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
