"""Command line: run the whole job or print a report.

    python -m vendora load --raw R --bronze B --silver S --gold G --date 2024-01-01
    python -m vendora incremental --bronze B --silver S --state T
    python -m vendora report monthly_orders_revenue --gold G

The Spark session comes from the environment (``spark-submit`` settings or
a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vendora.plans import pipeline, reports, warehouse
from vendora.plans.pipeline import Locations
from vendora.streaming import process_new_snapshots

# Report name -> function of (warehouse, count each order's payment once).
REPORTS = {
    "warehouse_row_counts": lambda gold, once: reports.warehouse_row_counts(gold),
    "monthly_revenue": lambda gold, once: reports.monthly_revenue(gold, once),
    "monthly_orders_revenue": lambda gold, once: reports.monthly_orders_revenue(gold, once),
    "quarterly_revenue": lambda gold, once: reports.quarterly_revenue(gold, once),
    "quarterly_orders_revenue": lambda gold, once: reports.quarterly_orders_revenue(gold, once),
    "sales_by_state": lambda gold, once: reports.sales_by_geography(gold, "state", once),
    "sales_by_state_city": lambda gold, once: reports.sales_by_geography(gold, "city", once),
    "top_categories_by_revenue": lambda gold, once: reports.top_categories_by_revenue(gold),
    "top_categories_by_items": lambda gold, once: reports.top_categories_by_items(gold),
    "top_sellers_by_revenue": lambda gold, once: reports.top_sellers_by_revenue(gold),
    "review_score_by_category": lambda gold, once: reports.review_score_by_category(gold),
    "review_score_by_seller": lambda gold, once: reports.review_score_by_seller(gold),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vendora", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="ingest, clean and load the warehouse for one day")
    for name in ("raw", "bronze", "silver", "gold", "date"):
        load.add_argument(f"--{name}", required=True)
    load.add_argument("--fact-mode", default=warehouse.NEW_ORDERS, choices=[warehouse.NEW_ORDERS, warehouse.APPEND_ALL])
    incremental = commands.add_parser("incremental", help="rebuild silver tables whose bronze input changed")
    for name in ("bronze", "silver", "state"):
        incremental.add_argument(f"--{name}", required=True)
    report = commands.add_parser("report", help="print a report over the warehouse")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--gold", required=True)
    report.add_argument("--orders-once", action="store_true",
                        help="count each order's payment once (revenue and geography reports)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vendora-{args.command}").getOrCreate()
    if args.command == "load":
        where = Locations(raw=args.raw, bronze=args.bronze, silver=args.silver, gold=args.gold)
        result = pipeline.run_full_load(spark, where, args.date, fact_mode=args.fact_mode)
        result.ingested.show(truncate=False)
        pipeline.audit(spark, result).show(truncate=False)
        pipeline.warehouse_row_counts(spark, where).show(truncate=False)
    elif args.command == "incremental":
        process_new_snapshots(spark, args.bronze, args.silver, args.state).show(truncate=False)
    else:
        gold = warehouse.read_warehouse(spark, args.gold)
        REPORTS[args.name](gold, args.orders_once).show(1000, truncate=False)


if __name__ == "__main__":
    main()
