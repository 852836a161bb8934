"""Orders that change after their first load, on the small made-up marketplace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixture_data import raw_tables
from vendora.plans import cleaning, refresh, warehouse
from vendora.sources import switch


@pytest.fixture()
def loaded(spark, workdir):
    """A warehouse that knows neither o2's payment nor order o3; returns its root and the later silver tables."""
    silver = cleaning.build_silver(raw_tables(spark))
    early = dict(silver) | {"orders": silver["orders"].where("order_id != 'o3'"), "payments": silver["payments"].where("order_id != 'o2'")}
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    warehouse.load_fact_sales(spark, early, workdir)
    refresh.store_monthly_totals(spark, workdir)
    return workdir, silver


def _fact(spark, root):
    return warehouse.read_warehouse(spark, root)["fact_sales"]


def _without_keys(fact):
    return sorted(map(str, fact.drop("order_item_sk").collect()))


def _expected(spark, silver):
    return _without_keys(warehouse.first_load(silver)["fact_sales"])


def test_only_changed_orders_get_new_rows(spark, loaded):
    root, silver = loaded
    before = {r.order_item_sk: r for r in _fact(spark, root).collect()}
    changes = refresh.refresh_fact_sales(spark, silver, root)
    assert {r.order_id: r.change for r in changes.collect()} == {"o1": "unchanged", "o2": "replaced", "o3": "added", "o5": "unchanged"}
    after = {r.order_item_sk: r for r in _fact(spark, root).collect()}
    assert all(after[key] == row for key, row in before.items() if row.order_id != "o2")
    assert min(key for key, row in after.items() if row.order_id in ("o2", "o3")) > max(before)
    assert _without_keys(_fact(spark, root)) == _expected(spark, silver)
    again = refresh.refresh_fact_sales(spark, silver, root)
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_monthly_totals_follow_the_changed_orders(spark, loaded):
    root, silver = loaded
    refresh.refresh_fact_sales(spark, silver, root)
    gold = warehouse.read_warehouse(spark, root)
    stored = spark.read.parquet(f"{root}/{refresh.MONTHLY_TOTALS}")
    fresh = refresh.monthly_totals(gold["fact_sales"], gold["dim_date"])
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fresh.collect()))


@pytest.mark.parametrize("moves", range(4))
def test_a_stop_between_moves_loses_nothing(spark, loaded, monkeypatch, moves):
    root, silver = loaded
    made, move = [], switch.move

    def stopping(*args):
        if len(made) == moves:
            raise RuntimeError("stopped")
        made.append(args)
        move(*args)

    monkeypatch.setattr(switch, "move", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_fact_sales(spark, silver, root)
    monkeypatch.setattr(switch, "move", move)
    assert {r.change for r in refresh.refresh_fact_sales(spark, silver, root).collect()} == {"unchanged"}
    assert _without_keys(_fact(spark, root)) == _expected(spark, silver)


def test_orders_are_compared_as_bags(spark):
    columns = "order_id string, date_key long, customer_key long, product_key long, seller_key long, " \
        "price double, freight_value double, payment_value double, review_score double"
    row = lambda order, price, payment=1.0: (order, 1, 1, 1, None, price, None, payment, None)
    old = spark.createDataFrame([row("a", 1.0), row("a", 2.0), row("b", 1.0), row("b", 1.0), row("c", 1.0), row("gone", 1.0)], columns)
    new = spark.createDataFrame([row("a", 2.0), row("a", 1.0, 1.001), row("b", 1.0), row("c", 1.0, 1.01)], columns)
    changes = {r.order_id: (r.change, r.fact_rows) for r in refresh.compare_orders(old, new).collect()}
    assert changes == {"a": ("unchanged", 2), "b": ("replaced", 1), "c": ("replaced", 1), "gone": ("unchanged", 1)}
