"""The sales model on the small dirty fixture: silver, dimensions, fact and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixture_data import raw_tables
from vendora.plans import cleaning, reports, warehouse


@pytest.fixture(scope="module")
def silver(spark):
    return cleaning.build_silver(raw_tables(spark))


@pytest.fixture(scope="module")
def gold(silver):
    return warehouse.first_load(silver)


def test_silver_row_counts(silver):
    counts = {name: df.count() for name, df in silver.items()}
    assert counts == {
        "customers": 3,
        "orders": 5,
        "order_items": 6,
        "payments": 4,
        "reviews": 4,
        "products": 4,
        "sellers": 2,
    }


def test_repeated_order_keeps_the_copy_with_a_customer(silver):
    row = silver["orders"].where("order_id = 'o1'").first()
    assert row.customer_id == "c1" and row.order_status == "delivered"


def test_bad_timestamp_becomes_null(silver):
    assert silver["orders"].where("order_id = 'o5'").first().order_purchase_timestamp is None


def test_uppercase_keeps_accents_apart(silver):
    cities = {r.customer_id: r.customer_city for r in silver["customers"].collect()}
    assert cities == {"c1": "SÃO PAULO", "c2": "SAO PAULO", "c3": "CURITIBA"}


def test_missing_score_gets_the_median_of_deduplicated_reviews(silver):
    scores = {r.review_id: r.review_score for r in silver["reviews"].collect()}
    assert scores == {"r1": 5.0, "r2": 4.0, "r3": 1.0, "r4": 4.0}


def test_untranslated_category_becomes_null(silver):
    names = {r.product_id: r.product_category_name for r in silver["products"].collect()}
    assert names == {"p1": "books", "p2": "games", "p3": None, "p4": None}
    assert silver["products"].columns[-1] == "product_category_name"


def test_date_dimension(gold):
    rows = [tuple(r) for r in gold["dim_date"].orderBy("date_key").collect()]
    assert rows == [
        (1, dt.date(2017, 1, 1), 2017, 1, 1, 1),
        (2, dt.date(2017, 1, 31), 2017, 1, 1, 3),
        (3, dt.date(2017, 4, 3), 2017, 4, 2, 2),
        (4, dt.date(2017, 5, 6), 2017, 5, 2, 7),
    ]


def test_other_dimensions_number_ids_in_order(gold):
    assert [(r.customer_key, r.customer_id) for r in gold["dim_customer"].orderBy("customer_key").collect()] == [
        (1, "c1"), (2, "c2"), (3, "c3")
    ]
    assert [(r.product_key, r.product_id) for r in gold["dim_product"].orderBy("product_key").collect()] == [
        (1, "p1"), (2, "p2"), (3, "p3"), (4, "p4")
    ]
    assert [(r.seller_key, r.seller_id) for r in gold["dim_seller"].orderBy("seller_key").collect()] == [
        (1, "s1"), (2, "s2")
    ]


def test_fact_rows(gold):
    fact = gold["fact_sales"]
    columns = ["order_id", "date_key", "customer_key", "product_key", "seller_key",
               "price", "freight_value", "payment_value", "review_score"]
    rows = sorted(tuple(r) for r in fact.select(*columns).collect())
    assert rows == [
        ("o1", 1, 1, 1, 1, 10.0, 1.0, 22.0, 4.5),
        ("o1", 1, 1, 1, 1, 10.0, 1.0, 22.0, 4.5),
        ("o2", 2, 2, 2, 2, 40.0, 4.0, 44.0, 1.0),
        ("o3", 3, None, 3, None, 5.5, 0.5, None, None),
        ("o5", None, 3, 4, 1, 7.0, None, 9.0, None),
    ]
    keys = sorted(r.order_item_sk for r in fact.collect())
    assert keys == [1, 2, 3, 4, 5]


def test_monthly_orders_revenue(gold):
    rows = [tuple(r) for r in reports.monthly_orders_revenue(gold).collect()]
    assert rows == [(2017, 1, 2, Decimal("88.00")), (2017, 4, 1, None)]


def test_monthly_revenue_counting_each_order_once(gold):
    rows = [tuple(r) for r in reports.monthly_orders_revenue(gold, orders_once=True).collect()]
    assert rows == [(2017, 1, 2, Decimal("66.00")), (2017, 4, 1, None)]


def test_top_categories(gold):
    rows = [tuple(r) for r in reports.top_categories_by_revenue(gold).collect()]
    assert rows == [("games", Decimal("40.00"), 1), ("books", Decimal("20.00"), 2)]
    by_items = [tuple(r) for r in reports.top_categories_by_items(gold).collect()]
    assert by_items == [("books", Decimal("20.00"), 2), ("games", Decimal("40.00"), 1)]


def test_reports_over_natural_keys_equal_reports_over_surrogate_keys(silver, gold):
    natural = warehouse.natural_key_warehouse(silver)
    for report in (reports.monthly_orders_revenue, reports.quarterly_revenue, reports.top_categories_by_revenue):
        assert report(natural).collect() == report(gold).collect()
    assert sorted(reports.review_score_by_category(natural).collect()) == sorted(
        reports.review_score_by_category(gold).collect()
    )
    for level in ("state", "city"):
        assert sorted(reports.sales_by_geography(natural, level).collect()) == sorted(
            reports.sales_by_geography(gold, level).collect()
        )
    assert sorted(reports.review_score_by_seller(natural).collect()) == sorted(
        reports.review_score_by_seller(gold).collect()
    )
    assert sorted(reports.fact_with_seller(natural).collect()) == sorted(reports.fact_with_seller(gold).collect())


def test_warehouse_row_counts(gold):
    counts = {r.table_name: r.row_count for r in reports.warehouse_row_counts(gold).collect()}
    assert counts == {"dim_date": 4, "dim_customer": 3, "dim_product": 4, "dim_seller": 2, "fact_sales": 5}


def test_a_valid_first_load_has_no_violations(gold):
    assert warehouse.check_star_constraints(gold, {}).count() == 0
