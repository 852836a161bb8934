"""The whole job from CSV exports: reruns change nothing, a stopped run resumes to the same warehouse."""

from __future__ import annotations

import csv
import os

import pytest

from tests.fixture_data import RAW
from vendora.plans import pipeline, warehouse
from vendora.plans.pipeline import Locations
from vendora.plans.schema import RAW_SCHEMAS
from vendora.scratch import checkpoint_root


def write_fixture_exports(folder: str) -> list[str]:
    """The fixture as headed CSV exports with every declared column (absent ones empty)."""
    os.makedirs(folder, exist_ok=True)
    manifest = []
    for name, (schema, rows) in RAW.items():
        given = [part.split()[0] for part in schema.split(",")]
        columns = [f.name for f in RAW_SCHEMAS[name].fields]
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle, quoting=csv.QUOTE_MINIMAL)
            writer.writerow(columns)
            for row in rows:
                values = dict(zip(given, row))
                writer.writerow(["" if values.get(c) is None else values[c] for c in columns])
        manifest.append(f"{name}.csv")
    return manifest


def _locations(base: str) -> Locations:
    return Locations(raw=f"{base}/raw", bronze=f"{base}/bronze", silver=f"{base}/silver", gold=f"{base}/gold")


def _gold(spark, where):
    return {name: sorted(map(tuple, df.collect())) for name, df in warehouse.read_warehouse(spark, where.gold).items()}


EXPECTED_COUNTS = {"dim_date": 4, "dim_customer": 3, "dim_product": 4, "dim_seller": 2, "fact_sales": 5}


def test_full_load_twice_gives_the_same_warehouse(spark, workdir):
    where = _locations(workdir)
    manifest = write_fixture_exports(where.raw)
    result = pipeline.run_full_load(spark, where, "2024-01-01", manifest)
    counts = {r.table_name: r.row_count for r in pipeline.warehouse_row_counts(spark, where).collect()}
    assert counts == EXPECTED_COUNTS
    silver = {r.table_name: r.row_count for r in result.silver_counts.collect()}
    assert silver == {"customers": 3, "orders": 5, "order_items": 6, "payments": 4, "reviews": 4,
                      "products": 4, "sellers": 2}
    audit = {(r.layer, r.table_name): (r.row_count, r.bytes) for r in pipeline.audit(spark, result).collect()}
    assert audit[("bronze", "order_items")][0] == 8 and audit[("silver", "order_items")][0] == 6
    assert all(size > 0 for _, size in audit.values())
    first = _gold(spark, where)
    dates = sorted(os.listdir(f"{where.bronze}/customers"))
    pipeline.run_full_load(spark, where, "2024-01-01", manifest)
    assert _gold(spark, where) == first
    assert sorted(os.listdir(f"{where.bronze}/customers")) == dates


@pytest.mark.parametrize("stop_after", ["silver", "dimensions"])
def test_resumed_run_equals_an_uninterrupted_one(spark, workdir, stop_after):
    clean = _locations(f"{workdir}/clean")
    manifest = write_fixture_exports(clean.raw)
    pipeline.run_full_load(spark, clean, "2024-01-01", manifest)

    stopped = _locations(f"{workdir}/stopped")
    write_fixture_exports(stopped.raw)
    warehouse.create_star_schema(spark, stopped.gold)
    pipeline.ingest(spark, stopped, "2024-01-01", manifest)
    if stop_after == "silver":
        pipeline.clean_to_silver(spark, stopped, ["customers", "orders", "order_items", "payments", "reviews"])
    else:
        pipeline.clean_to_silver(spark, stopped)
        silver = pipeline.read_silver(spark, stopped.silver, pipeline.cleaning.SILVER_TABLES)
        warehouse.load_dimensions(spark, silver, stopped.gold)
    finished = {name: os.listdir(f"{stopped.silver}/{name}") for name in os.listdir(stopped.silver) if name[0] not in "._"}
    assert len(finished) >= 5
    left_before = os.listdir(checkpoint_root(spark).removeprefix("file:"))
    pipeline.run_full_load(spark, stopped, "2024-01-01", manifest)
    assert _gold(spark, stopped) == _gold(spark, clean)
    assert {name: os.listdir(f"{stopped.silver}/{name}") for name in finished} == finished
    assert os.listdir(checkpoint_root(spark).removeprefix("file:")) == left_before


def test_command_line_load_and_report(spark, workdir, capsys):
    from vendora.__main__ import main

    where = _locations(workdir)
    write_fixture_exports(where.raw)
    main(["load", "--raw", where.raw, "--bronze", where.bronze, "--silver", where.silver,
          "--gold", where.gold, "--date", "2024-01-01"])
    main(["report", "monthly_orders_revenue", "--gold", where.gold, "--orders-once"])
    printed = capsys.readouterr().out
    assert "66.00" in printed and "fact_sales" in printed
