"""Incremental processing: only tables with new snapshots are rebuilt, with a full run's result."""

from __future__ import annotations

import os

import pytest

from tests.fixture_data import raw_tables
from vendora.plans import cleaning
from vendora.sources.silver import silver_path
from vendora.sources.snapshots import write_snapshot
from vendora.streaming import incremental, process_new_snapshots


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_incremental_runs_reach_a_full_run_and_skip_unchanged_tables(spark, workdir):
    bronze, silver, state = f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/state"
    raw = raw_tables(spark)
    for name, table in raw.items():
        early = table.limit(2) if name == "market_orders" else table
        write_snapshot(early, bronze, name, "2024-01-01")
    first = _counts(process_new_snapshots(spark, bronze, silver, state))
    assert first["orders"] == 1

    customer_files = _files(silver_path(silver, "customers"))
    write_snapshot(raw["market_orders"], bronze, "market_orders", "2024-01-02")
    second = _counts(process_new_snapshots(spark, bronze, silver, state))
    full = {name: df.count() for name, df in cleaning.build_silver(raw).items()}
    assert second == full
    assert _files(silver_path(silver, "customers")) == customer_files

    orders_files = _files(silver_path(silver, "orders"))
    third = _counts(process_new_snapshots(spark, bronze, silver, state))
    assert third == full
    assert _files(silver_path(silver, "orders")) == orders_files


def test_a_failed_run_is_made_good_and_an_old_day_is_left_alone(spark, workdir, monkeypatch):
    bronze, silver, state = f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/state"
    raw = raw_tables(spark)
    for name, table in raw.items():
        write_snapshot(table, bronze, name, "2024-01-01")

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "build_silver_tables", fail)
        with pytest.raises(RuntimeError):
            process_new_snapshots(spark, bronze, silver, state)
    full = {name: df.count() for name, df in cleaning.build_silver(raw).items()}
    assert _counts(process_new_snapshots(spark, bronze, silver, state)) == full

    files = _files(silver_path(silver, "sellers"))
    write_snapshot(raw["sellers"].limit(1), bronze, "sellers", "2024-01-01")
    assert _counts(process_new_snapshots(spark, bronze, silver, state)) == full
    assert _files(silver_path(silver, "sellers")) == files
