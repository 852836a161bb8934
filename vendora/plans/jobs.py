"""Jobs that read a folder of raw marketplace tables and return a result.

Every function takes a SparkSession and the folder holding the raw tables as
``<name>.parquet`` and returns a lazy DataFrame (surrogate-key numbering
writes its intermediate positions to the shared checkpoint folder).  Reports
run over the warehouse a first load would build from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.calendar import calendar_parts, timestamp_to_date
from vendora.functions.money import money_total
from vendora.functions.text import standardize_upper
from vendora.operators.aggregates import count_distinct, grouped_sum_count, top_k
from vendora.operators.dedup import dedup_by_key, dedup_rows
from vendora.operators.joins import lookup_translate
from vendora.operators.keys import align_to_target, assign_surrogate_keys
from vendora.operators.median import approx_median, impute_median
from vendora.operators.nulls import cast_doubles, drop_null_keys, parse_timestamps
from vendora.plans import buyer_counts, city_names, cleaning, dimensions, facts, order_reports, reports, warehouse
from vendora.plans.schema import DIM_SELLER
from vendora.scratch import scratch_path
from vendora.sources.tables import read_table, read_tables


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return cleaning.build_silver(read_tables(spark, folder))


def _warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return warehouse.natural_key_warehouse(_silver(spark, folder))


# Cleaners.


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers: one row per account id, city and state upper-cased."""
    return cleaning.clean_customers(read_table(spark, folder, "customers"))


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders: one row per order id with a customer, times parsed."""
    return cleaning.clean_orders(read_table(spark, folder, "market_orders"))


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order items: repeats removed, money and shipping limit parsed."""
    return cleaning.clean_order_items(read_table(spark, folder, "order_items"))


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Silver payments: repeats removed, value parsed."""
    return cleaning.clean_payments(read_table(spark, folder, "order_payments"))


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Silver reviews: one row per review id, missing scores set to the median."""
    return cleaning.clean_reviews(read_table(spark, folder, "order_reviews"))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products: one row per product id, category in English."""
    return cleaning.clean_products(
        read_table(spark, folder, "products"), read_table(spark, folder, "category_translation")
    )


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sellers: one row per seller id, city and state upper-cased."""
    return cleaning.clean_sellers(read_table(spark, folder, "sellers"))


# Building blocks on one table.


def items_with_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed order items without rows missing order, product or price."""
    items = read_table(spark, folder, "order_items")
    parsed = parse_timestamps(cast_doubles(items, ["price", "freight_value"]), ["shipping_limit_date"])
    return drop_null_keys(parsed, ["order_id", "product_id", "price"])


def first_review_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One review per review id: the first by its other columns."""
    return dedup_by_key(read_table(spark, folder, "order_reviews"), ["review_id"])


def distinct_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payments without exact repeated rows."""
    return dedup_rows(read_table(spark, folder, "order_payments"))


def order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its five times parsed; a listed time column the table lacks is skipped."""
    orders = read_table(spark, folder, "market_orders")
    parsed = parse_timestamps(orders, [*cleaning.ORDER_TIMES, "order_cancelled_at"])
    return parsed.select("order_id", *cleaning.ORDER_TIMES)


def payment_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment row with its value parsed as double; junk text gives NULL."""
    payments = cast_doubles(read_table(spark, folder, "order_payments"), ["payment_value"])
    return payments.select("order_id", "payment_sequential", "payment_value")


def customer_places_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with city and state upper-cased."""
    customers = read_table(spark, folder, "customers")
    return customers.select(
        "customer_id",
        standardize_upper("customer_city").alias("customer_city"),
        standardize_upper("customer_state").alias("customer_state"),
    )


def delivery_estimate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each distinct estimated delivery date."""
    orders = read_table(spark, folder, "market_orders")
    dates = parse_timestamps(orders, ["order_estimated_delivery_date"]).select(
        timestamp_to_date("order_estimated_delivery_date").alias("full_date")
    )
    return dates.where(F.col("full_date").isNotNull()).distinct().select("full_date", *calendar_parts("full_date"))


def order_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver order with the wall-clock date of its purchase."""
    return cleaning.purchase_date(silver_orders(spark, folder))


def median_item_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of all parsed item prices (repeats included) and their number."""
    items = cast_doubles(read_table(spark, folder, "order_items"), ["price"])
    return approx_median(items, "price").select(F.col("median").alias("median_price"), "n_values")


def product_weights_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Every product row with missing weights replaced by the median weight."""
    products = read_table(spark, folder, "products").select("product_id", "product_category_name", "product_weight_g")
    return impute_median(products, "product_weight_g")


def product_categories_english(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw product with the English name of its category (NULL when unknown)."""
    products = read_table(spark, folder, "products").select("product_id", "product_category_name")
    lookup = read_table(spark, folder, "category_translation")
    translated = lookup_translate(
        products, "product_category_name", lookup, "product_category_name", "product_category_name_english", "english"
    )
    return translated.select("product_id", "english")


def product_keys_after(spark: SparkSession, folder: str, start_after: int = 1000) -> DataFrame:
    """Surrogate keys for the distinct product ids, following key ``start_after``."""
    ids = read_table(spark, folder, "products").select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return assign_surrogate_keys(ids, ["product_id"], "surrogate_key", start_after=start_after).select(
        "product_id", "surrogate_key"
    )


def sellers_as_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sellers projected onto the seller dimension's non-key columns."""
    return align_to_target(silver_sellers(spark, folder), DIM_SELLER, exclude=["seller_key"])


def payment_totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact payment total (rounded to cents) and payment count per payment type."""
    payments = silver_payments(spark, folder)
    return payments.groupBy("payment_type").agg(
        money_total("payment_value").alias("total"), F.count(F.lit(1)).alias("n_payments")
    )


def orders_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and items per seller (NULL seller as its own group)."""
    return count_distinct(silver_order_items(spark, folder), ["seller_id"], "order_id", "orders", "items")


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest rounded price total, ranked."""
    items = silver_order_items(spark, folder).where(F.col("product_id").isNotNull())
    revenue = items.groupBy("product_id").agg(money_total("price").alias("revenue"))
    return top_k(revenue, k, "revenue", "product_id").select("rank", "product_id", "revenue")


def freight_by_seller_product(spark: SparkSession, folder: str) -> DataFrame:
    """Freight total and row count per (seller, product) pair."""
    items = silver_order_items(spark, folder)
    return grouped_sum_count(items, ["seller_id", "product_id"], "freight_value", "freight_total", "n_rows")


# Fact building blocks.


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total of each order's silver payments."""
    return facts.payments_per_order(silver_payments(spark, folder))


def order_review_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silver review score of each order."""
    return facts.reviews_per_order(silver_reviews(spark, folder))


def items_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items with their silver order's customer and purchase time."""
    joined = facts.join_items_orders(silver_order_items(spark, folder), silver_orders(spark, folder))
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "customer_id", "order_purchase_timestamp",
    )


def items_with_order_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each item of a silver order with its order's payment total and mean score."""
    silver = _silver(spark, folder)
    joined = facts.join_order_measures(
        facts.join_items_orders(silver["order_items"], silver["orders"]),
        facts.payments_per_order(silver["payments"]),
        facts.reviews_per_order(silver["reviews"]),
    )
    return joined.select("order_id", "order_item_id", "payment_value", "review_score")


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with natural keys, before surrogate keys."""
    silver = _silver(spark, folder)
    return facts.build_fact_rows(silver["orders"], silver["order_items"], silver["payments"], silver["reviews"])


def fact_rows_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with natural keys swapped for first-load surrogate keys."""
    silver = _silver(spark, folder)
    candidates = dimensions.dimension_candidates(silver)
    dims = {name: warehouse.key_dimension(rows, name) for name, rows in candidates.items()}
    rows = facts.build_fact_rows(silver["orders"], silver["order_items"], silver["payments"], silver["reviews"])
    return warehouse.resolve_surrogate_keys(rows, dims)


# Dimensions of a first load.


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return warehouse.key_dimension(dimensions.dimension_candidates(_silver(spark, folder))[name], name)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of a first load."""
    return _dimension(spark, folder, "dim_date")


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of a first load."""
    return _dimension(spark, folder, "dim_customer")


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of a first load."""
    return _dimension(spark, folder, "dim_product")


def seller_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension of a first load."""
    return _dimension(spark, folder, "dim_seller")


def first_load_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of a first load of these tables (none when the load is valid)."""
    gold = warehouse.first_load(_silver(spark, folder), number_fact=True)
    return warehouse.check_star_constraints(gold, {})


# Reports.


def warehouse_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five warehouse tables."""
    return reports.warehouse_row_counts(_warehouse(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month of purchase."""
    return reports.monthly_revenue(_warehouse(spark, folder))


def orders_and_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by month of purchase (the flagship report)."""
    return reports.monthly_orders_revenue(_warehouse(spark, folder))


def orders_and_revenue_by_month_orders_once(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by month, each order's payment counted once."""
    return reports.monthly_orders_revenue(_warehouse(spark, folder), orders_once=True)


def revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by quarter of purchase."""
    return reports.quarterly_revenue(_warehouse(spark, folder))


def revenue_by_quarter_orders_once(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by quarter, each order's payment counted once."""
    return reports.quarterly_revenue(_warehouse(spark, folder), orders_once=True)


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by customer state."""
    return reports.sales_by_geography(_warehouse(spark, folder), "state")


def sales_by_state_orders_once(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by customer state, each order's payment counted once."""
    return reports.sales_by_geography(_warehouse(spark, folder), "state", orders_once=True)


def sales_by_state_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by customer state and city."""
    return reports.sales_by_geography(_warehouse(spark, folder), "city")


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ten English categories with the highest price totals."""
    return reports.top_categories_by_revenue(_warehouse(spark, folder))


def top_categories_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ten English categories with the most items sold."""
    return reports.top_categories_by_items(_warehouse(spark, folder))


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per English category, weighted by items."""
    return reports.review_score_by_category(_warehouse(spark, folder))


def review_score_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per seller, weighted by items."""
    return reports.review_score_by_seller(_warehouse(spark, folder))


def sales_with_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows joined to their seller."""
    return reports.fact_with_seller(_warehouse(spark, folder))


def orders_and_revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by quarter of purchase."""
    return reports.quarterly_orders_revenue(_warehouse(spark, folder))


def sales_by_state_city_orders_once(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and revenue by customer state and city, each order's payment counted once."""
    return reports.sales_by_geography(_warehouse(spark, folder), "city", orders_once=True)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ten sellers with the highest item price totals, with their state and items sold."""
    return reports.top_sellers_by_revenue(_warehouse(spark, folder))


# Reports on silver tables.


def delivery_performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """How many delivered orders came late, and by how many days, per customer state."""
    silver = _silver(spark, folder)
    return order_reports.delivery_performance_by_state(silver["orders"], silver["customers"])


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and their total per month of purchase and payment type."""
    silver = _silver(spark, folder)
    return order_reports.payment_mix_by_month(silver["orders"], silver["payments"])


def repeat_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, and buyers with more than one order, per month of purchase."""
    silver = _silver(spark, folder)
    return order_reports.repeat_buyers_by_month(silver["orders"], silver["customers"])


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's first-time buyers who order again, by months since then."""
    silver = _silver(spark, folder)
    return order_reports.buyer_retention(silver["orders"], silver["customers"])


def open_orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on their way to the buyer at the end of each day."""
    return order_reports.open_orders_per_day(_silver(spark, folder)["orders"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that share orders, and how much more often than by chance."""
    silver = _silver(spark, folder)
    return order_reports.products_bought_together(silver["orders"], silver["order_items"])


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's scores for recency, frequency and spending."""
    silver = _silver(spark, folder)
    return order_reports.segment_buyers(silver["orders"], silver["customers"], silver["payments"])


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue of the last 28 days against a year before, day by day."""
    return reports.category_growth(_warehouse(spark, folder))


def buyers_by_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different buyers ordered in each range of whole months, from stored daily summaries."""
    silver, root = _silver(spark, folder), scratch_path(spark, "buyer-counts")
    buyer_counts.store_daily_summaries(spark, buyer_counts.daily_summaries(silver["orders"], silver["customers"]), root)
    stored = buyer_counts.read_daily_summaries(spark, root)
    return buyer_counts.buyers_between(stored, buyer_counts.month_ranges(stored))


def place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each spelling of a city and the place that it means."""
    silver = _silver(spark, folder)
    return city_names.unify_city_names(silver["customers"], silver["sellers"])
