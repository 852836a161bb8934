"""Erasing a buyer from all layers of the small made-up marketplace."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tests.fixture_data import raw_tables
from vendora.plans import cleaning, erasure, pipeline, warehouse
from vendora.plans.pipeline import Locations
from vendora.sources.snapshots import write_snapshot


@pytest.fixture()
def stored(spark, workdir):
    """Two days of bronze, silver and a loaded warehouse."""
    where = Locations(f"{workdir}/raw", f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/gold")
    for name, table in raw_tables(spark).items():
        for day in ("2024-01-01", "2024-01-02"):
            write_snapshot(table, where.bronze, name, day)
    warehouse.create_star_schema(spark, where.gold)
    pipeline.clean_to_silver(spark, where)
    pipeline.load_gold(spark, where)
    return where


def _rows(spark, where):
    return {(layer, table, path): sorted(map(str, spark.read.parquet(path).collect())) for layer, table, _, path in erasure._folders(spark, where)}


def test_every_row_of_the_buyer_goes_and_all_others_stay(spark, stored):
    before = _rows(spark, stored)
    asking = spark.createDataFrame([("u1",), (None,)], "customer_unique_id string")
    report = {(r.layer, r.table_name): (r.rows_removed, r.rows_left) for r in erasure.erase_buyers(spark, asking, stored).collect()}
    # u1 has the accounts c1 and c3, and with them the orders o1, o5 and o6
    assert report == {
        ("bronze", "customers"): (6, 4), ("bronze", "orders"): (8, 6), ("bronze", "order_items"): (8, 8), ("bronze", "payments"): (8, 4),
        ("bronze", "reviews"): (10, 2), ("silver", "customers"): (2, 1), ("silver", "orders"): (3, 2), ("silver", "order_items"): (3, 3),
        ("silver", "payments"): (3, 1), ("silver", "reviews"): (3, 1), ("gold", "dim_customer"): (2, 1), ("gold", "fact_sales"): (3, 2),
    }
    after = _rows(spark, stored)
    assert after.keys() == before.keys() and all(set(rows) <= set(before[name]) for name, rows in after.items())
    gone = ("'u1'", "'c1'", "'c3'", "'o1'", "'o5'", "'o6'")
    assert not [r for rows in after.values() for r in rows if any(f"={g}" in r for g in gone)]
    assert {r.rows_removed for r in erasure.erase_buyers(spark, asking, stored).collect()} == {0}
    assert _rows(spark, stored) == after


def test_an_erasure_that_stopped_is_finished_by_the_next(spark, stored, monkeypatch):
    asking = spark.createDataFrame([("u1",)], "customer_unique_id string")
    finish = erasure._finish
    calls = []

    def stopping(spark, root):
        calls.append(root)
        if len(calls) == 5:  # the second layer's tables are noted, but not overwritten yet
            raise RuntimeError("stopped")
        finish(spark, root)

    monkeypatch.setattr(erasure, "_finish", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_buyers(spark, asking, stored)
    monkeypatch.setattr(erasure, "_finish", finish)
    # the accounts of the request are gone from bronze by now, so the orders left over come from the note
    erasure.erase_buyers(spark, asking, stored)
    assert spark.read.parquet(f"{stored.silver}/customers").where("customer_unique_id = 'u1'").isEmpty()


def test_rows_without_an_erased_key_are_found_without_a_shuffle_of_all(spark):
    rows = [("c1", "o1"), ("c2", "o2"), (None, "o3"), ("c4", None), (None, None), ("c2", "o2")]
    stored = spark.createDataFrame(rows, "customer_id string, order_id string")
    erased = {"customer_id": stored.select("customer_id").where("customer_id = 'c1'"), "order_id": stored.select("order_id").where("order_id = 'o3'")}
    kept = erasure._without(stored, erased)
    assert sorted(map(str, kept.collect())) == sorted(str(Row(customer_id=c, order_id=o)) for c, o in rows if c != "c1" and o != "o3")
