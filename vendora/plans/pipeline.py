"""The whole job: raw CSV exports to a loaded star schema, in one Spark application.

Steps, in order: create the warehouse tables, ingest the day's exports into
bronze snapshots, read each table's newest snapshot, clean them into silver,
load the dimensions from the written silver tables, then load the fact.

Every step is safe to repeat.  Bronze and silver writes replace their
folders; dimension loads insert only unseen natural keys; the fact load skips
orders already loaded.  A run that stopped part way is resumed by running it
again for the same day: the snapshots and silver tables that it finished are
reused as they are, and nothing is added twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vendora.concurrency import run_together
from vendora.frames import literal_rows
from vendora.plans import cleaning, reports, warehouse
from vendora.plans.progress import LoadProgress
from vendora.plans.refresh import refresh_fact_sales
from vendora.plans.schema import RAW_SCHEMAS
from vendora.sources.audit import WrittenTable, load_audit
from vendora.sources.silver import read_silver, silver_path, write_silver
from vendora.sources.snapshots import IngestRecord, ingest_datasets, ingest_report, read_latest_snapshots, snapshot_path
from vendora.sources.tables import RAW_TABLES

log = logging.getLogger(__name__)

# The export files a full load reads, one per raw table.
DEFAULT_MANIFEST = tuple(f"{name}.csv" for name in RAW_TABLES)

# Tables whose texts may hold line breaks; only their exports need one task a file.
MULTI_LINE_TABLES = ("order_reviews",)

SILVER_COUNT_SCHEMA = "table_name string, row_count bigint"


@dataclass
class Locations:
    """Where a load reads and writes: raw exports, bronze, silver and gold roots."""

    raw: str
    bronze: str
    silver: str
    gold: str


@dataclass
class LoadResult:
    """What one run of the job wrote."""

    ingested: DataFrame | None = None
    silver_counts: DataFrame | None = None
    #: Which orders a refresh added, replaced or left as they were.
    order_changes: DataFrame | None = None
    written: list[WrittenTable] = field(default_factory=list)


def build_silver_tables(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver_root: str,
    tables: Iterable[str] | None = None,
    finished: Callable[[str], None] | None = None,
) -> list[WrittenTable]:
    """Clean bronze tables and replace each silver table; returns rows written per table.

    ``tables`` limits the run to some silver tables (default: all seven).
    The translation lookup is read by the product cleaner but not written.
    ``bronze`` holds stored tables: each is read several times.
    The tables are written by concurrent jobs; ``finished`` is called with each
    table's name once it is written.
    """
    chosen = list(tables) if tables is not None else list(cleaning.SILVER_TABLES)

    def clean_one(name: str) -> WrittenTable:
        cleaner, sources = cleaning.SILVER_TABLES[name]
        rows = write_silver(cleaner(*[bronze[s] for s in sources], stored=True), silver_root, name)
        log.info("silver %s: %d rows written to %s", name, rows, silver_path(silver_root, name))
        if finished is not None:
            finished(name)
        return WrittenTable("silver", name, silver_path(silver_root, name), rows)

    done = run_together({name: (lambda name=name: clean_one(name)) for name in chosen})
    return [done[name] for name in chosen]


def silver_counts(spark: SparkSession, written: list[WrittenTable]) -> DataFrame:
    """Rows written per silver table, as a table."""
    return literal_rows(spark, [(w.table_name, w.row_count) for w in written if w.layer == "silver"], SILVER_COUNT_SCHEMA)


def ingest(spark: SparkSession, where: Locations, date: str, manifest: Iterable[str] = DEFAULT_MANIFEST) -> LoadResult:
    """Ingest the day's exports into bronze snapshots (declared raw schemas)."""
    progress = LoadProgress(spark, where.silver)
    progress.restart()
    records = ingest_datasets(
        spark, where.raw, manifest, where.bronze, date, RAW_SCHEMAS, multi_line=MULTI_LINE_TABLES
    )
    progress.restart(date, [r.table_name for r in records if r.status == "loaded"])
    return _ingested(spark, records)


def _ingested(spark: SparkSession, records: list[IngestRecord]) -> LoadResult:
    for r in records:
        log.info("bronze %s %s: %s", r.table_name, r.ingestion_date, r.row_count if r.status == "loaded" else r.status)
    written = [WrittenTable("bronze", r.table_name, r.path, r.row_count) for r in records if r.status == "loaded"]
    return LoadResult(ingested=ingest_report(spark, records), written=written)


def clean_to_silver(spark: SparkSession, where: Locations, tables: Iterable[str] | None = None) -> list[WrittenTable]:
    """Clean the newest bronze snapshots into silver."""
    tables = list(cleaning.SILVER_TABLES if tables is None else tables)
    progress = LoadProgress(spark, where.silver)
    progress.begin_silver(tables)
    needed = sorted({s for name in tables for s in cleaning.SILVER_TABLES[name][1]})
    bronze = read_latest_snapshots(spark, where.bronze, needed)
    return build_silver_tables(spark, bronze, where.silver, tables, progress.finish_silver)


def load_gold(spark: SparkSession, where: Locations, fact_mode: str = warehouse.NEW_ORDERS) -> DataFrame | None:
    """Load dimensions, then the fact, from the written silver tables.

    In ``refresh`` mode returns which orders changed.
    """
    silver = read_silver(spark, where.silver, cleaning.SILVER_TABLES)
    for name, rows in warehouse.load_dimensions(spark, silver, where.gold).items():
        log.info("%s: %d new rows", name, rows)
    if fact_mode == warehouse.REFRESH:
        return refresh_fact_sales(spark, silver, where.gold)
    log.info("fact_sales: %d new rows", warehouse.load_fact_sales(spark, silver, where.gold, fact_mode))
    return None


def run_full_load(
    spark: SparkSession,
    where: Locations,
    date: str,
    manifest: Sequence[str] = DEFAULT_MANIFEST,
    fact_mode: str = warehouse.NEW_ORDERS,
) -> LoadResult:
    """Run the whole job once for ingestion day ``date``, or finish a run of that day that stopped.

    Returns the ingest report, the silver row counts and the audit of every
    table written (see ``audit``).
    """
    warehouse.create_star_schema(spark, where.gold)
    tables = [name.rsplit(".", 1)[0] for name in manifest]
    progress = LoadProgress(spark, where.silver)
    reused: list[WrittenTable] = []
    if progress.date == date and progress.bronze.issuperset(tables):
        paths = {table: snapshot_path(where.bronze, table, date) for table in tables}
        result = _ingested(spark, [IngestRecord(t, date, spark.read.parquet(p).count(), "loaded", p) for t, p in paths.items()])
        for name in sorted(progress.silver):
            path = silver_path(where.silver, name)
            reused.append(WrittenTable("silver", name, path, spark.read.parquet(path).count()))
    else:
        result = ingest(spark, where, date, manifest)
    left = [name for name in cleaning.SILVER_TABLES if name not in {w.table_name for w in reused}]
    silver_written = reused + clean_to_silver(spark, where, left)
    order_changes = load_gold(spark, where, fact_mode)
    LoadProgress(spark, where.silver).restart()
    result.written.extend(silver_written)
    result.silver_counts = silver_counts(spark, silver_written)
    result.order_changes = order_changes
    return result


def audit(spark: SparkSession, result: LoadResult) -> DataFrame:
    """Rows and data bytes of every bronze and silver table the run wrote."""
    return load_audit(spark, result.written)


def warehouse_row_counts(spark: SparkSession, where: Locations) -> DataFrame:
    """Row counts of the five stored warehouse tables."""
    return reports.warehouse_row_counts(warehouse.read_warehouse(spark, where.gold))
