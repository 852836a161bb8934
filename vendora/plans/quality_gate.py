"""Replacing silver only when every raw table passes its checks.

Each raw table is counted first: rows without a key, repeats, rows that stay
and values that will not parse.  Rows without a key go to quarantine with the
reason.  Silver is rebuilt only if all tables have their columns and keep at
least one row, so one broken export never leaves silver half replaced.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vendora.concurrency import run_together
from vendora.frames import literal_rows
from vendora.functions._columns import quote_name
from vendora.functions.parse import double_from_text, timestamp_from_text
from vendora.operators.dedup import dedup_by_key, dedup_rows
from vendora.operators.nulls import drop_null_keys
from vendora.plans.cleaning import ORDER_TIMES
from vendora.plans.pipeline import build_silver_tables
from vendora.scratch import scratch_path
from vendora.sources.switch import finish_moves, move_together, staging_folder, table_moves
from vendora.sources.tables import read_tables
from vendora.sources.writes import write_counted


@dataclass(frozen=True)
class TableChecks:
    """What the cleaner of a silver table expects of its raw table."""

    raw: str
    #: Rows with a NULL in one of these columns are dropped.
    keys: tuple[str, ...]
    #: One row stays for each value of this column; without it only exact repeats go.
    once_per: str | None = None
    money: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    #: Further columns that must be there.
    others: tuple[str, ...] = ()
    #: A second raw table that the cleaner reads, and what it must have.
    lookup: str | None = None
    lookup_columns: tuple[str, ...] = ()

    @property
    def identifying(self) -> set[str]:
        """Columns that tell which rows stay."""
        return {*self.keys} | ({self.once_per} if self.once_per else set())

    @property
    def required(self) -> set[str]:
        """Columns without which the table fails; times may be absent."""
        return self.identifying | {*self.money, *self.others}


CHECKS = {
    "customers": TableChecks(
        "customers", ("customer_id",), "customer_id",
        others=("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    ),
    "orders": TableChecks("market_orders", ("order_id", "customer_id"), "order_id", times=ORDER_TIMES, others=("order_status",)),
    "order_items": TableChecks(
        "order_items", ("order_id", "product_id"), money=("price", "freight_value"), times=("shipping_limit_date",),
        others=("order_item_id", "seller_id"),
    ),
    "payments": TableChecks(
        "order_payments", ("order_id",), money=("payment_value",), others=("payment_sequential", "payment_type", "payment_installments")
    ),
    "reviews": TableChecks(
        "order_reviews", (), "review_id", others=("order_id", "review_score", "review_comment_title", "review_comment_message")
    ),
    "products": TableChecks(
        "products", ("product_id",), "product_id",
        others=("product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
                "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
        lookup="category_translation", lookup_columns=("product_category_name", "product_category_name_english"),
    ),
    "sellers": TableChecks("sellers", ("seller_id",), "seller_id", others=("seller_zip_code_prefix", "seller_city", "seller_state")),
}

REPORT_SCHEMA = (
    "table_name string, raw_rows bigint, keyless_rows bigint, repeated_rows bigint, kept_rows bigint, "
    "unparsed_values bigint, passed boolean"
)


def _unparsed(rows: DataFrame, checks: TableChecks) -> list:
    """Per row and column, 1 where a text is there but parses to nothing."""
    texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)}
    parsed = {c: double_from_text(c) for c in checks.money} | {c: timestamp_from_text(c) for c in checks.times}
    return [F.count_if(F.col(quote_name(c)).isNotNull() & value.isNull()) for c, value in parsed.items() if c in texts]


def rows_without_keys(name: str, raw: DataFrame) -> DataFrame:
    """The raw rows that the cleaner of a silver table drops for want of a key, with the reason.

    Without one of its key columns no row of a table has a key.  The test is a
    plain ``IS NULL``, which reaches the Parquet scan: row groups without a
    missing key are skipped, and a table whose rows need no key is not read.
    """
    absent = sorted(CHECKS[name].identifying.difference(raw.columns))
    if absent:
        keyless, missing = raw, [F.lit(c) for c in absent]
    else:
        nulls = {c: F.col(quote_name(c)).isNull() for c in CHECKS[name].keys}
        keyless = raw.where(reduce(or_, nulls.values(), F.lit(False)))
        missing = [F.when(null, F.lit(c)) for c, null in nulls.items()]
    return keyless.withColumns({"_table_name": F.lit(name), "_reason": F.concat(F.lit("no "), F.concat_ws(", ", *missing))})


def check_table(name: str, tables: Mapping[str, DataFrame], quarantine: str) -> tuple:
    """Count what the cleaner of one silver table would do, and quarantine rows without a key.

    Returns a row of ``REPORT_SCHEMA``.
    """
    checks = CHECKS[name]
    raw = tables[checks.raw]
    kept_rows, unparsed = 0, []
    if checks.identifying.issubset(raw.columns):
        with_keys = drop_null_keys(raw, checks.keys)
        kept = dedup_by_key(with_keys, [checks.once_per]) if checks.once_per else dedup_rows(with_keys)
        kept_rows, *unparsed = kept.agg(F.count(F.lit(1)), *_unparsed(raw, checks)).first()
    # the count of all rows comes from the files' footers
    keyless_rows, raw_rows = write_counted(rows_without_keys(name, raw), f"{quarantine.rstrip('/')}/{name}"), raw.count()
    complete = checks.lookup is None or set(checks.lookup_columns).issubset(tables[checks.lookup].columns)
    passed = complete and checks.required.issubset(raw.columns) and kept_rows > 0
    return name, raw_rows, keyless_rows, raw_rows - keyless_rows - kept_rows, kept_rows, sum(unparsed), passed


def replace_silver_if_sound(spark: SparkSession, raw: Mapping[str, DataFrame], silver: str, quarantine: str) -> DataFrame:
    """Check all raw tables and, only when every one passes, replace the silver tables.

    All new silver tables are complete before the first takes the place of an old
    one, so a failed write leaves silver as it was.

    Returns one row per silver table: raw_rows is the sum of keyless_rows,
    repeated_rows and kept_rows; unparsed_values counts texts of kept rows in
    time and money columns that become NULL; passed says whether the table has
    its columns (times may be absent) and keeps a row.  The quarantine holds a
    table per silver table, replaced by each run, with ``_table_name`` and
    ``_reason`` beside the raw columns.
    """
    finish_moves(spark, silver)
    done = run_together({name: (lambda name=name: check_table(name, raw, quarantine)) for name in CHECKS})
    if all(row[-1] for row in done.values()):
        staged = staging_folder(silver)
        build_silver_tables(spark, raw, staged)
        move_together(spark, silver, table_moves(silver, staged, CHECKS))
    return literal_rows(spark, list(done.values()), REPORT_SCHEMA)


def checked_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The checks of a folder's raw tables, with silver and quarantine under new scratch paths."""
    return replace_silver_if_sound(
        spark, read_tables(spark, folder), scratch_path(spark, "silver"), scratch_path(spark, "quarantine")
    )
