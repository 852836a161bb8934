"""Bronze snapshots: one dated folder per table and ingestion day.

Layout: ``<root>/<table>/ingestion_date=YYYY-MM-DD/``.  A snapshot is a full
copy of the export; writing a day again replaces only that day's folder.
Readers use each table's newest snapshot.
"""

from __future__ import annotations

import logging
from collections.abc import Container, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendora.concurrency import run_together
from vendora.folders import entry_names, path_exists
from vendora.frames import literal_rows
from vendora.lazy import LazyTables
from vendora.sources.csv import NULL_TOKENS, read_csv_export
from vendora.sources.writes import write_counted

log = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "ingestion_date="
INGESTION_COLUMN = "_ingestion_date"


def snapshot_path(root: str, table: str, date: str) -> str:
    """Folder of one table's snapshot for one day."""
    return f"{root.rstrip('/')}/{table}/{SNAPSHOT_PREFIX}{date}"


def write_snapshot(df: DataFrame, root: str, table: str, date: str) -> int:
    """Write one day's snapshot of a table, replacing that day only.

    The day's folder itself is the write target, so other days are never
    touched and an empty DataFrame still replaces the folder (with a
    schema-only file).  Returns the rows written, counted by the write.
    """
    return write_counted(df, snapshot_path(root, table, date), "overwrite")


def newest_snapshot(spark: SparkSession, root: str, table: str) -> str | None:
    """Date of a table's newest finished snapshot, from the names of its folders.

    Entries not named ``ingestion_date=*`` are ignored, and so is a snapshot
    whose write did not finish: Spark marks finished ones with ``_SUCCESS``.
    """
    names = entry_names(spark, f"{root.rstrip('/')}/{table}")
    for date in sorted((n[len(SNAPSHOT_PREFIX) :] for n in names if n.startswith(SNAPSHOT_PREFIX)), reverse=True):
        if path_exists(spark, f"{snapshot_path(root, table, date)}/_SUCCESS"):
            return date
    return None


def latest_snapshot_dates(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, str]:
    """Newest snapshot date of each requested table.

    Raises ``FileNotFoundError`` naming every requested table that has no
    snapshot.
    """
    dates = {table: newest_snapshot(spark, root, table) for table in tables}
    missing = [table for table, date in dates.items() if date is None]
    if missing:
        raise FileNotFoundError(f"no bronze snapshot under {root} for table(s): {', '.join(missing)}")
    return dates


def read_latest_snapshots(spark: SparkSession, root: str, tables: Iterable[str]) -> LazyTables:
    """Each requested table's newest snapshot, read from that folder only.

    The dates are resolved (and missing tables reported) at once; each
    snapshot is opened when first used.
    """
    dates = latest_snapshot_dates(spark, root, tables)
    return LazyTables(
        {table: (lambda table=table, date=date: spark.read.parquet(snapshot_path(root, table, date))) for table, date in dates.items()}
    )


@dataclass
class IngestRecord:
    """Outcome of ingesting one manifest entry."""

    table_name: str
    ingestion_date: str
    row_count: int | None
    status: str
    path: str | None = None


INGEST_SCHEMA = "table_name string, ingestion_date string, row_count bigint, status string"


def ingest_datasets(
    spark: SparkSession,
    raw_dir: str,
    manifest: Iterable[str],
    root: str,
    date: str,
    schemas: dict[str, StructType] | None = None,
    null_tokens: Iterable[str] = NULL_TOKENS,
    multi_line: Container[str] | None = None,
) -> list[IngestRecord]:
    """Ingest each manifest file into that day's bronze snapshot of its table.

    ``manifest`` lists file names in ``raw_dir`` (``customers.csv``); the
    table is the name without extension.  Each row is stamped with
    ``_ingestion_date``.  A missing file is logged and reported as
    ``missing``; a header-only file still replaces the day's folder with
    zero rows.  ``schemas`` optionally declares column types per table.
    ``multi_line`` names the tables whose texts hold line breaks (default:
    all); files of the others are read by many tasks.
    The files are ingested by concurrent jobs.
    """
    def ingest_one(file_name: str) -> IngestRecord:
        table = file_name.rsplit(".", 1)[0]
        source = f"{raw_dir.rstrip('/')}/{file_name}"
        try:
            rows = read_csv_export(spark, source, (schemas or {}).get(table), null_tokens, multi_line is None or table in multi_line)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            log.warning("raw file not found, skipping: %s", source)
            return IngestRecord(table, date, None, "missing")
        stamped = rows.withColumn(INGESTION_COLUMN, F.lit(date))
        written = write_snapshot(stamped, root, table, date)
        return IngestRecord(table, date, written, "loaded", snapshot_path(root, table, date))

    entries = list(manifest)
    done = run_together({name: (lambda name=name: ingest_one(name)) for name in entries})
    return [done[name] for name in entries]


def ingest_report(spark: SparkSession, records: list[IngestRecord]) -> DataFrame:
    """The ingest outcome as a table: one row per manifest entry."""
    return literal_rows(spark, [(r.table_name, r.ingestion_date, r.row_count, r.status) for r in records], INGEST_SCHEMA)
