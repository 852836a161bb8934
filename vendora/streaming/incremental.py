"""Rebuild only the silver tables whose bronze input has a newer day.

A record under a state folder on shared storage holds the days already
processed.  A day enters it after the silver tables made from it are written,
so a run that fails part way is made good by the next.  Writing an old day's
snapshot again changes nothing here; a full load takes it in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.frames import literal_rows
from vendora.plans import cleaning
from vendora.plans.pipeline import SILVER_COUNT_SCHEMA, build_silver_tables
from vendora.sources.silver import silver_path
from vendora.sources.snapshots import newest_snapshot, snapshot_path

RECORD_SCHEMA = "table_name string, ingestion_date string"


def processed_dates(spark: SparkSession, state_root: str) -> dict[str, str]:
    """The newest processed day of each bronze table."""
    try:
        record = spark.read.schema(RECORD_SCHEMA).parquet(f"{state_root.rstrip('/')}/processed")
    except AnalysisException:
        return {}
    newest = record.groupBy("table_name").agg(F.max("ingestion_date").alias("ingestion_date"))
    return {row.table_name: row.ingestion_date for row in newest.collect()}


def process_new_snapshots(spark: SparkSession, bronze_root: str, silver_root: str, state_root: str) -> DataFrame:
    """Rebuild the silver tables whose inputs have a new day; return all silver row counts.

    The result is the same as one full cleaning run on every table's newest
    snapshot.  A run without a new day writes nothing and returns the same
    counts.  A silver table is skipped until all its inputs have a snapshot.
    """
    raw_tables = sorted({s for _, sources in cleaning.SILVER_TABLES.values() for s in sources})
    newest = {table: newest_snapshot(spark, bronze_root, table) for table in raw_tables}
    processed = processed_dates(spark, state_root)
    new = {table: date for table, date in newest.items() if date is not None and date > processed.get(table, "")}
    stale = [
        name for name, (_, sources) in cleaning.SILVER_TABLES.items()
        if new.keys() & set(sources) and all(newest[s] is not None for s in sources)
    ]
    if stale:
        needed = sorted({s for name in stale for s in cleaning.SILVER_TABLES[name][1]})
        bronze = {t: spark.read.parquet(snapshot_path(bronze_root, t, newest[t])) for t in needed}
        build_silver_tables(spark, bronze, silver_root, stale)
    if new:
        literal_rows(spark, sorted(new.items()), RECORD_SCHEMA).write.mode("append").parquet(f"{state_root.rstrip('/')}/processed")
    counts = None
    for name in cleaning.SILVER_TABLES:
        try:
            table = spark.read.parquet(silver_path(silver_root, name))
        except AnalysisException:
            continue
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts if counts is not None else literal_rows(spark, [], SILVER_COUNT_SCHEMA)
