"""Buyers' address histories and daily summaries, loaded in several batches."""

from __future__ import annotations

import datetime as dt

from vendora.plans import buyer_counts, buyer_history

ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"
CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)


def _tables(spark):
    """Made-up buyers: u1 moves away and back, u2 has no city, one order has no time and one no account."""
    places = {"a": ("u1", "1", "X"), "b": ("u1", "2", "Y"), "c": ("u1", "1", "X"), "d": ("u2", "3", None), "e": ("u2", "3", None), "f": ("u1", "1", "X")}
    customers = spark.createDataFrame([(k, u, z, c, "S") for k, (u, z, c) in places.items()], CUSTOMERS)
    orders = [("1", "a", _day(0)), ("2", "b", _day(10)), ("3", "c", _day(40)), ("4", "d", _day(5)), ("5", "e", _day(5)), ("6", "f", _day(3)),
              ("7", "a", None), ("8", "unknown", _day(1))]
    return orders, customers


def _history(spark, root):
    return sorted((r.customer_unique_id, r.version, r.customer_city, r.valid_from, r.valid_to, r.orders)
                  for r in buyer_history.read_buyer_history(spark, root).collect())


def test_batches_in_any_order_end_in_the_same_history(spark, workdir):
    orders, customers = _tables(spark)
    expected = [
        ("u1", 1, "X", _day(0), _day(10), 2), ("u1", 2, "Y", _day(10), _day(40), 1), ("u1", 3, "X", _day(40), None, 1),
        ("u2", 1, None, _day(5), None, 2),
    ]
    for name, batches in {"one": [orders], "late": [orders[2:3], orders[:1] + orders[3:], orders[1:2], orders]}.items():
        for batch in batches:
            buyer_history.load_buyer_history(spark, spark.createDataFrame(batch, ORDERS), customers, f"{workdir}/{name}")
        assert _history(spark, f"{workdir}/{name}") == expected
        links = spark.read.parquet(f"{workdir}/{name}/{buyer_history.LINKS}")
        assert {r.order_id: r.version for r in links.collect()} == {"1": 1, "6": 1, "2": 2, "3": 3, "4": 1, "5": 1}


def test_ranges_count_a_buyer_once_and_late_orders_count(spark, workdir):
    orders, customers = _tables(spark)
    for batch in (orders[:3], orders[2:], orders):
        summaries = buyer_counts.daily_summaries(spark.createDataFrame(batch, ORDERS), customers)
        buyer_counts.store_daily_summaries(spark, summaries, workdir)
    stored = buyer_counts.read_daily_summaries(spark, workdir)
    assert stored.count() == stored.select("day").distinct().count() == 5
    days = {(0, 0): 1, (0, 5): 2, (3, 4): 1, (4, 60): 2, (6, 200): 1, (0, 30): 2}
    ranges = spark.createDataFrame([(_day(a).date(), _day(b).date()) for a, b in days], "first_day date, last_day date")
    found = {(r.first_day, r.last_day): r.buyers for r in buyer_counts.buyers_between(stored, ranges).collect()}
    assert found == {(_day(a).date(), _day(b).date()): n for (a, b), n in days.items()}
