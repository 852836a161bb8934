"""Which writes of an unfinished load are done.

The record is one small file beside the silver tables.  A load that stopped is
continued from it; a load that ended leaves it empty, so the next one starts
from the exports again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from threading import Lock

from pyspark.sql import SparkSession

from vendora.folders import read_note, write_note


class LoadProgress:
    """The day being loaded, its finished bronze snapshots and its finished silver tables."""

    def __init__(self, spark: SparkSession, silver_root: str) -> None:
        self.spark, self.path, self.lock = spark, f"{silver_root.rstrip('/')}/_progress.json", Lock()
        try:
            stored = json.loads(read_note(spark, self.path) or "{}")
        except ValueError:  # the file was being written when the load stopped
            stored = {}
        self.date: str | None = stored.get("date")
        self.bronze: set[str] = set(stored.get("bronze", ()))
        self.silver: set[str] = set(stored.get("silver", ()))

    def _save(self) -> None:
        state = {"date": self.date, "bronze": sorted(self.bronze), "silver": sorted(self.silver)}
        write_note(self.spark, self.path, json.dumps(state))

    def restart(self, date: str | None = None, bronze: Iterable[str] = ()) -> None:
        """Forget everything but the given day's finished snapshots."""
        self.date, self.bronze, self.silver = date, set(bronze), set()
        self._save()

    def begin_silver(self, tables: Iterable[str]) -> None:
        """Count tables as unfinished while they are written again."""
        self.silver -= set(tables)
        self._save()

    def finish_silver(self, table: str) -> None:
        """Count a silver table as written; called from concurrent writes."""
        with self.lock:
            self.silver.add(table)
            self._save()
