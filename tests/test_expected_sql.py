"""Every job with an expected-result statement returns exactly that statement's rows.

Run at sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from vendora.plans import jobs
from vendora.plans.sql import available, expected_sql

# Jobs whose row order is part of the result.
ORDERED = {
    "revenue_by_month",
    "orders_and_revenue_by_month",
    "orders_and_revenue_by_month_orders_once",
    "revenue_by_quarter",
    "revenue_by_quarter_orders_once",
    "top_categories_by_revenue",
    "top_categories_by_items",
    "top_products_by_revenue",
    "orders_and_revenue_by_quarter",
    "top_sellers_by_revenue",
}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, path)
    columns, expected = duckdb_rows(path, expected_sql(name))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, ordered=name in ORDERED)
