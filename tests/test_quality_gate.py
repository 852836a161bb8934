"""Silver is replaced only when every raw table passes, on the small made-up marketplace."""

from __future__ import annotations

import pytest

from tests.fixture_data import raw_tables
from tests.plans import plan_text
from vendora.operators.aggregates import profile_columns
from vendora.plans import pipeline
from vendora.plans.quality_gate import CHECKS, replace_silver_if_sound, rows_without_keys
from vendora.sources.silver import read_silver
from vendora.sources.tables import read_table


def _complete(spark):
    """The raw tables with the columns that the fixture leaves out."""
    raw = raw_tables(spark)
    raw["customers"] = raw["customers"].selectExpr("*", "'0' as customer_zip_code_prefix")
    raw["order_payments"] = raw["order_payments"].selectExpr("*", "1L as payment_installments")
    raw["sellers"] = raw["sellers"].selectExpr("*", "'0' as seller_zip_code_prefix")
    for name in ("order_reviews", "products"):
        missing = CHECKS[{"order_reviews": "reviews"}.get(name, name)].required.difference(raw[name].columns)
        raw[name] = raw[name].selectExpr("*", *[f"cast(null as string) as {c}" for c in sorted(missing)])
    return raw


def test_counts_and_quarantine(spark, workdir):
    report = replace_silver_if_sound(spark, _complete(spark), f"{workdir}/silver", f"{workdir}/quarantine")
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "customers": (5, 1, 1, 3, 0, True),
        "orders": (7, 2, 0, 5, 1, True),
        "order_items": (8, 1, 1, 6, 1, True),
        "payments": (6, 1, 1, 4, 0, True),
        "reviews": (6, 0, 2, 4, 0, True),
        "products": (4, 0, 0, 4, 0, True),
        "sellers": (2, 0, 0, 2, 0, True),
    }
    assert read_silver(spark, f"{workdir}/silver", ["orders"])["orders"].count() == 5
    away = spark.read.parquet(f"{workdir}/quarantine/orders").collect()
    assert {(r.order_id, r._table_name, r._reason) for r in away} == {("o1", "orders", "no customer_id"), ("o4", "orders", "no customer_id")}


def test_the_search_for_missing_keys_reaches_the_scan(spark, sf0001):
    plan = plan_text(rows_without_keys("orders", read_table(spark, sf0001, "market_orders")))
    assert "PushedFilters: [Or(IsNull(order_id),IsNull(customer_id))]" in plan
    # every review stays in its table, so none is read
    assert "Scan parquet" not in plan_text(rows_without_keys("reviews", read_table(spark, sf0001, "order_reviews")))


def test_one_failing_table_leaves_all_silver_as_it_was(spark, workdir):
    raw, silver = _complete(spark), f"{workdir}/silver"
    replace_silver_if_sound(spark, raw, silver, f"{workdir}/quarantine")
    before = set(spark.read.parquet(f"{silver}/customers").inputFiles())
    for broken in (raw["sellers"].drop("seller_id"), raw["sellers"].drop("seller_city"), raw["sellers"].limit(0)):
        report = replace_silver_if_sound(spark, raw | {"sellers": broken}, silver, f"{workdir}/quarantine")
        assert [r.table_name for r in report.collect() if not r.passed] == ["sellers"]
        assert all(r.raw_rows == r.keyless_rows + r.repeated_rows + r.kept_rows for r in report.collect())
    assert set(spark.read.parquet(f"{silver}/customers").inputFiles()) == before


def test_a_lookup_without_its_columns_fails_the_table_that_needs_it(spark, workdir):
    raw, silver = _complete(spark), f"{workdir}/silver"
    replace_silver_if_sound(spark, raw, silver, f"{workdir}/quarantine")
    before = {t: set(spark.read.parquet(f"{silver}/{t}").inputFiles()) for t in CHECKS}
    broken = raw | {"category_translation": raw["category_translation"].drop("product_category_name_english")}
    report = replace_silver_if_sound(spark, broken, silver, f"{workdir}/quarantine")
    assert [r.table_name for r in report.collect() if not r.passed] == ["products"]
    assert {t: set(spark.read.parquet(f"{silver}/{t}").inputFiles()) for t in CHECKS} == before


def test_a_failing_write_leaves_all_silver_as_it_was(spark, workdir, monkeypatch):
    raw, silver, write = _complete(spark), f"{workdir}/silver", pipeline.write_silver
    replace_silver_if_sound(spark, raw, silver, f"{workdir}/quarantine")
    before = {t: set(spark.read.parquet(f"{silver}/{t}").inputFiles()) for t in CHECKS}

    def failing(df, root, table):
        if table == list(CHECKS)[4]:
            raise OSError("disk full")
        return write(df, root, table)

    monkeypatch.setattr(pipeline, "write_silver", failing)
    with pytest.raises(OSError, match="disk full"):
        replace_silver_if_sound(spark, raw, silver, f"{workdir}/quarantine")
    assert {t: set(spark.read.parquet(f"{silver}/{t}").inputFiles()) for t in CHECKS} == before


def test_profile_counts_filled_and_distinct_values(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, `odd.name` string")
    rows = profile_columns({"t": table, "empty": table.limit(0)}, skip=["id"]).collect()
    assert sorted(map(tuple, rows)) == [("empty", "odd.name", 0, 0), ("t", "odd.name", 2, 1)]
