"""Balances from streams whose rows arrive in odd orders, on the small made-up marketplace."""

from __future__ import annotations

from tests.fixture_data import raw_tables
from vendora.streaming import payment_balance

TABLES = ("market_orders", "order_items", "order_payments")


def test_batches_repeats_and_restarts_change_nothing(spark, workdir):
    raw = raw_tables(spark)
    arrivals = [
        {"order_payments": "true", "market_orders": "false", "order_items": "order_id = 'o1'"},
        {"market_orders": "order_id != 'o2'", "order_items": "true"},  # o1's items come a second time
        {"market_orders": "order_id = 'o2'", "order_payments": "order_id = 'o2'"},
    ]
    for arrival in arrivals:
        for name, rows in arrival.items():
            raw[name].where(rows).write.mode("append").parquet(f"{workdir}/{name}")
        streams = [spark.readStream.schema(raw[name].schema).option("maxFilesPerTrigger", 2).parquet(f"{workdir}/{name}") for name in TABLES]
        payment_balance.follow_balances(*streams, f"{workdir}/balances", f"{workdir}/state").awaitTermination()
    found = {r.order_id: tuple(float(x) for x in r[1:]) for r in payment_balance.read_balances(spark, f"{workdir}/balances").collect()}
    assert found == {
        "o1": (22.0, 22.0, 0.0, 0.0), "o2": (44.0, 44.0, 0.0, 0.0), "o3": (6.0, 0.0, 6.0, 0.0), "o5": (7.0, 9.0, -2.0, 1.0), "o6": (0.0, 0.0, 0.0, 0.0),
    }
