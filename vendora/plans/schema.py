"""Declared schemas of the star schema and of the raw exports."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, kind, nullable) for name, kind, nullable in fields])


DIM_DATE = _schema(
    ("date_key", LongType(), False),
    ("full_date", DateType(), False),
    ("year", ShortType(), False),
    ("month", ShortType(), False),
    ("quarter", ShortType(), False),
    ("day_of_week", ShortType(), False),
)

DIM_CUSTOMER = _schema(
    ("customer_key", LongType(), False),
    ("customer_id", StringType(), False),
    ("customer_unique_id", StringType(), True),
    ("customer_city", StringType(), True),
    ("customer_state", StringType(), True),
)

DIM_PRODUCT = _schema(
    ("product_key", LongType(), False),
    ("product_id", StringType(), False),
    ("product_category_name", StringType(), True),
    ("product_weight_g", DoubleType(), True),
)

DIM_SELLER = _schema(
    ("seller_key", LongType(), False),
    ("seller_id", StringType(), False),
    ("seller_city", StringType(), True),
    ("seller_state", StringType(), True),
)

FACT_SALES = _schema(
    ("order_item_sk", LongType(), False),
    ("date_key", LongType(), True),
    ("customer_key", LongType(), True),
    ("product_key", LongType(), True),
    ("seller_key", LongType(), True),
    ("order_id", StringType(), True),
    ("price", DoubleType(), True),
    ("freight_value", DoubleType(), True),
    ("payment_value", DoubleType(), True),
    ("review_score", DoubleType(), True),
)


class Dimension:
    """A dimension table: its schema, surrogate key and natural key."""

    def __init__(self, name: str, schema: StructType, key: str, natural_key: str) -> None:
        self.name = name
        self.schema = schema
        self.key = key
        self.natural_key = natural_key

    @property
    def attributes(self) -> list[str]:
        """Columns other than the surrogate key, in table order."""
        return [f.name for f in self.schema.fields if f.name != self.key]


DIMENSIONS = {
    "dim_date": Dimension("dim_date", DIM_DATE, "date_key", "full_date"),
    "dim_customer": Dimension("dim_customer", DIM_CUSTOMER, "customer_key", "customer_id"),
    "dim_product": Dimension("dim_product", DIM_PRODUCT, "product_key", "product_id"),
    "dim_seller": Dimension("dim_seller", DIM_SELLER, "seller_key", "seller_id"),
}

# The five warehouse tables in load order.
WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "fact_sales": FACT_SALES,
}

# Which fact column each dimension's surrogate key fills, and the fact row
# column holding the natural key it is resolved from.
FACT_KEYS = (
    ("dim_date", "date_key", "full_date"),
    ("dim_customer", "customer_key", "customer_id"),
    ("dim_product", "product_key", "product_id"),
    ("dim_seller", "seller_key", "seller_id"),
)

# Raw export columns, as the exports are declared: ids and text as strings,
# counters as bigint, review scores and product measures as double.  Money
# and times arrive as text and are parsed by the cleaners.
RAW_SCHEMAS = {
    "customers": _schema(
        ("customer_id", StringType(), True),
        ("customer_unique_id", StringType(), True),
        ("customer_zip_code_prefix", StringType(), True),
        ("customer_city", StringType(), True),
        ("customer_state", StringType(), True),
    ),
    "market_orders": _schema(
        ("order_id", StringType(), True),
        ("customer_id", StringType(), True),
        ("order_status", StringType(), True),
        ("order_purchase_timestamp", StringType(), True),
        ("order_approved_at", StringType(), True),
        ("order_delivered_carrier_date", StringType(), True),
        ("order_delivered_customer_date", StringType(), True),
        ("order_estimated_delivery_date", StringType(), True),
    ),
    "order_items": _schema(
        ("order_id", StringType(), True),
        ("order_item_id", LongType(), True),
        ("product_id", StringType(), True),
        ("seller_id", StringType(), True),
        ("shipping_limit_date", StringType(), True),
        ("price", StringType(), True),
        ("freight_value", StringType(), True),
    ),
    "order_payments": _schema(
        ("order_id", StringType(), True),
        ("payment_sequential", LongType(), True),
        ("payment_type", StringType(), True),
        ("payment_installments", LongType(), True),
        ("payment_value", StringType(), True),
    ),
    "order_reviews": _schema(
        ("review_id", StringType(), True),
        ("order_id", StringType(), True),
        ("review_score", DoubleType(), True),
        ("review_comment_title", StringType(), True),
        ("review_comment_message", StringType(), True),
        ("review_creation_date", StringType(), True),
        ("review_answer_timestamp", StringType(), True),
    ),
    "products": _schema(
        ("product_id", StringType(), True),
        ("product_category_name", StringType(), True),
        ("product_name_lenght", DoubleType(), True),
        ("product_description_lenght", DoubleType(), True),
        ("product_photos_qty", DoubleType(), True),
        ("product_weight_g", DoubleType(), True),
        ("product_length_cm", DoubleType(), True),
        ("product_height_cm", DoubleType(), True),
        ("product_width_cm", DoubleType(), True),
    ),
    "sellers": _schema(
        ("seller_id", StringType(), True),
        ("seller_zip_code_prefix", StringType(), True),
        ("seller_city", StringType(), True),
        ("seller_state", StringType(), True),
    ),
    "category_translation": _schema(
        ("product_category_name", StringType(), True),
        ("product_category_name_english", StringType(), True),
    ),
}
