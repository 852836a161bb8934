"""Physical plans of the jobs: Spark-native, pushed down, no pair-producing joins."""

from __future__ import annotations

import inspect

import pytest

from tests.plans import plan_text, runs_python
from vendora.plans import cleaning, jobs, reports, warehouse
from vendora.sources.tables import RAW_TABLES, read_tables

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)

# Jobs with windows that don't grow with the data: over the rows of a top-k limit, the months
# of a cohort, the days of the calendar, or the distinct values inside a narrow range.
WINDOWED = {"top_products_by_revenue", "buyer_retention", "open_orders_per_day", "category_growth", "buyer_segments"}


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_is_spark_native(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not runs_python(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in WINDOWED:
        assert "Window" not in plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("silver_customers", "IsNotNull(customer_id)"),
        ("silver_orders", "IsNotNull(order_id), IsNotNull(customer_id)"),
        ("silver_order_items", "IsNotNull(order_id), IsNotNull(product_id)"),
        ("silver_sellers", "IsNotNull(seller_id)"),
    ],
)
def test_key_filters_reach_the_scan(spark, sf001, name, pushed):
    assert f"PushedFilters: [{pushed}]" in plan_text(getattr(jobs, name)(spark, sf001))


def test_report_scans_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(jobs.review_score_by_seller(spark, sf001))
    seller_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<seller_id")]
    assert seller_scans and all("seller_zip_code_prefix" not in line for line in seller_scans)


def test_planning_a_revenue_report_runs_nothing_and_reads_no_reviews(spark, sf001):
    context = spark.sparkContext
    # reading a table's columns is a job of its own, so the tables are opened first
    tables = read_tables(spark, sf001)
    for name in RAW_TABLES:
        tables[name]
    context.setJobGroup("planning", "planning")
    try:
        report = reports.monthly_revenue(warehouse.natural_key_warehouse(cleaning.build_silver(tables)))
        plan = plan_text(report)
        assert list(context.statusTracker().getJobIdsForGroup("planning")) == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert "order_payments.parquet" in plan and "order_reviews.parquet" not in plan


@pytest.mark.parametrize("name, table", [("silver_orders", "market_orders"), ("sales_by_state", "customers")])
def test_each_table_is_scanned_once(spark, sf001, name, table):
    scans = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if line.startswith("Location:")]
    assert sum(f"/{table}.parquet" in line for line in scans) == 1
