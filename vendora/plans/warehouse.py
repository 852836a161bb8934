"""Silver to gold: the star schema, its loads and its integrity checks.

The warehouse is five Parquet tables under one root folder.  Dimensions are
insert-only: a natural key seen before keeps its row and key forever, even
if its attributes change.  The fact is appended order by order; by default a
load skips orders already in the fact, so rerunning a load adds nothing.

Writes never overwrite a table that the same job reads: loads anti-join
against the current table and append.  Every load validates its rows with
``check_star_constraints`` before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.concurrency import run_together
from vendora.frames import literal_rows
from vendora.functions.calendar import timestamp_to_date
from vendora.functions.text import compact_text, full_text
from vendora.lazy import LazyTables
from vendora.operators.keys import (
    align_to_target,
    anti_join_new_rows,
    assign_surrogate_keys,
    max_key,
    max_keys,
    unseen_keys,
)
from vendora.operators.likely import mark_likely, with_partner
from vendora.plans.dimensions import dimension_candidates
from vendora.plans.facts import build_fact_rows
from vendora.plans.schema import DIMENSIONS, FACT_KEYS, FACT_SALES, WAREHOUSE_TABLES
from vendora.scratch import temporary_copies
from vendora.sources.writes import write_counted

# Fact loading modes: skip orders already loaded, or append everything again.
NEW_ORDERS = "new_orders"
APPEND_ALL = "append"
# Skips unchanged orders and replaces the rows of changed ones, see vendora.plans.refresh.
REFRESH = "refresh"

# Order in which fact rows are numbered: every column, so identical rows (two
# units of a product) are the only ties.
FACT_ORDER = [f.name for f in FACT_SALES.fields if f.name != "order_item_sk"]

# Longest text allowed per column; trailing spaces beyond the limit do not count.
LENGTH_LIMITS = {
    "dim_customer": {"customer_id": 64, "customer_city": 128, "customer_state": 2},
    "dim_product": {"product_id": 64, "product_category_name": 128},
    "dim_seller": {"seller_id": 64, "seller_state": 2},
}

# Columns that may never be NULL, besides surrogate keys.
NOT_NULL = {
    "dim_date": ["full_date", "year", "month", "quarter", "day_of_week"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
}

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def table_path(root: str, table: str) -> str:
    """Folder of one warehouse table."""
    return f"{root.rstrip('/')}/{table}"


def create_star_schema(spark: SparkSession, root: str) -> None:
    """Create the five warehouse tables, empty and typed, where absent.

    Existing tables and their rows are left untouched.
    """
    def create(table: str) -> None:
        empty = literal_rows(spark, [], WAREHOUSE_TABLES[table])
        empty.write.mode("ignore").parquet(table_path(root, table))

    run_together({table: (lambda table=table: create(table)) for table in WAREHOUSE_TABLES})


def read_warehouse(spark: SparkSession, root: str) -> LazyTables:
    """The five warehouse tables, each opened when first used."""
    return LazyTables({table: (lambda table=table: spark.read.parquet(table_path(root, table))) for table in WAREHOUSE_TABLES})


def key_dimension(candidates: DataFrame, dimension_name: str, start_after: int = 0) -> DataFrame:
    """Give dimension candidates surrogate keys after ``start_after``, ranked by natural key."""
    dim = DIMENSIONS[dimension_name]
    rows = align_to_target(candidates, dim.schema, exclude=[dim.key])
    keyed = assign_surrogate_keys(rows, [dim.natural_key], dim.key, start_after=start_after)
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in dim.schema.fields])


def resolve_surrogate_keys(fact_rows: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Swap the four natural keys of fact rows for surrogate keys.

    Left joins: a NULL or unknown natural key gives a NULL key, and every
    input row gives exactly one output row.  Adaptive execution broadcasts
    a dimension whose measured size is small; larger ones are
    shuffle-joined, and a key that overloads one task (such as a seller with
    a tenth of all items) is split across several.  Keys that the rows hold
    already stay as they are, see ``build_keyed_fact``.
    """
    resolved = fact_rows
    for dimension_name, key, natural_key in FACT_KEYS:
        if key in fact_rows.columns:
            continue
        pairs = dimensions[dimension_name].select(natural_key, key)
        resolved = resolved.join(pairs, natural_key, "left")
    return resolved.select(*[f.name for f in FACT_SALES.fields if f.name != "order_item_sk"])


def build_keyed_fact(silver: Mapping[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fact rows of the silver tables with surrogate keys, not numbered yet.

    The same rows as ``resolve_surrogate_keys`` of ``build_fact_rows``.  Accounts,
    products and sellers are swapped for their short keys before items meet their
    orders, so that long ids don't travel through every later shuffle.
    """
    return compact_keyed_fact(silver, dimensions).withColumn("order_id", full_text("order_id"))


def compact_keyed_fact(silver: Mapping[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """``build_keyed_fact`` with each ``order_id`` as ``compact_text``, partitioned by it."""
    found = {}

    def compact(rows: DataFrame, column: str = "order_id") -> DataFrame:
        return rows.withColumn(column, compact_text(column))

    def swapped(rows: DataFrame, names: list[str]) -> DataFrame:
        for dimension_name, key, natural_key in FACT_KEYS:
            if dimension_name in names:
                pairs = compact(dimensions[dimension_name].select(natural_key, key), natural_key)
                rows = compact(rows, natural_key).join(pairs, natural_key, "left")
                rows = rows.drop(natural_key).withColumnRenamed(key, natural_key)
                found[natural_key] = key
        return rows

    day = timestamp_to_date("order_purchase_timestamp").alias("order_purchase_timestamp")
    orders = swapped(compact(silver["orders"].select("order_id", "customer_id", day)), ["dim_customer"])
    columns = ["order_id", "product_id", "seller_id", "price", "freight_value"]
    items = swapped(compact(silver["order_items"].select(*columns)), ["dim_product", "dim_seller"])
    rows = build_fact_rows(orders, items, compact(silver["payments"]), compact(silver["reviews"]))
    return resolve_surrogate_keys(rows.withColumnsRenamed(found), dimensions)


def number_fact_rows(resolved: DataFrame, start_after: int = 0) -> DataFrame:
    """Give resolved fact rows contiguous ``order_item_sk`` values after ``start_after``.

    Rows are ranked by all their columns, so the keys depend only on the data
    (not on partitioning); identical rows, two units of a product, are the
    only ties and get consecutive keys.  The range partitioner samples the last
    step of the fact build, whose inputs are shuffled by then, so the rows are
    stored once only, in ranked order.
    """
    keyed = assign_surrogate_keys(resolved, FACT_ORDER, "order_item_sk", start_after=start_after)
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SALES.fields])


def first_load(silver: dict[str, DataFrame], number_fact: bool = True) -> dict[str, DataFrame]:
    """The warehouse a first load into empty tables produces, without writing it.

    Dimension keys are dense ranks of the natural keys.  With
    ``number_fact`` false the fact gets no ``order_item_sk``, which reports
    do not need.
    """
    candidates = dimension_candidates(silver)
    dims = {name: key_dimension(rows, name) for name, rows in candidates.items()}
    fact_rows = build_fact_rows(silver["orders"], silver["order_items"], silver["payments"], silver["reviews"])
    resolved = resolve_surrogate_keys(fact_rows, dims)
    dims["fact_sales"] = number_fact_rows(resolved) if number_fact else resolved
    return dims


def natural_key_warehouse(silver: Mapping[str, DataFrame]) -> LazyTables:
    """The rows of a first load, with each surrogate key column holding its natural key.

    A first load maps natural keys one-to-one onto surrogate keys, and no
    report outputs a key, so joining on the natural keys gives the same
    report rows without numbering anything: no range shuffle and no write.
    Tables are planned when a report first uses them.
    Fact rows whose natural key is unknown to the dimension keep it, and
    drop out of star joins exactly as a NULL surrogate key would.
    """
    candidates = dimension_candidates(silver)

    def dimension(name: str) -> DataFrame:
        dim = DIMENSIONS[name]
        return candidates[name].withColumn(dim.key, F.col(dim.natural_key))

    def fact() -> DataFrame:
        rows = build_fact_rows(silver["orders"], silver["order_items"], silver["payments"], silver["reviews"])
        keys = {key: F.col(natural) for _, key, natural in FACT_KEYS}
        return rows.withColumns(keys).select(*[f.name for f in FACT_SALES.fields if f.name != "order_item_sk"])

    builders = {name: (lambda name=name: dimension(name)) for name in DIMENSIONS}
    builders["fact_sales"] = fact
    return LazyTables(builders)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _surrogate_key(table: str) -> str:
    return DIMENSIONS[table].key if table in DIMENSIONS else "order_item_sk"


def _as_violations(counts: DataFrame, table: str, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per rule from a single row that holds the rules' counts in order."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violations"),
        )
        for (rule, column), name in zip(rules, counts.columns, strict=True)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")


def _row_checks(table: str, rows: DataFrame) -> DataFrame:
    """Rows with a NULL where none is allowed or with text over its length, counted where they lie."""
    required = [c for c in [_surrogate_key(table), *NOT_NULL.get(table, [])] if c in rows.columns]
    broken = {("not_null", c): F.col(c).isNull() for c in required}
    for column, limit in LENGTH_LIMITS.get(table, {}).items():
        broken["length", column] = F.length(F.rtrim(F.col(column))) > limit
    counts = rows.agg(*[F.count_if(bad).alias(f"_{i}") for i, bad in enumerate(broken.values())])
    return _as_violations(counts, table, list(broken))


def _repeat_checks(table: str, rows: DataFrame, stored: DataFrame | None, ceiling: int) -> list[DataFrame]:
    """Rows whose surrogate or natural key is repeated or taken, grouped by the key alone.

    Stored keys start at 1, so a largest stored key (``ceiling``) of 0 means
    nothing is stored.
    """
    checks = []

    def count(rule: str, column: str, values: DataFrame, taken: Column) -> None:
        bad = F.when((F.col("_n") > 1) | taken, F.col("_n"))
        checks.append(_as_violations(values.agg(F.sum(bad).alias("_0")), table, [(rule, column)]))

    def short(df: DataFrame, column: str) -> DataFrame:
        is_text = dict(df.dtypes)[column] == "string"
        return df.select(compact_text(column).alias(column) if is_text else column)

    def values(column: str) -> DataFrame:
        return short(rows.where(F.col(column).isNotNull()), column).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))

    key = _surrogate_key(table)
    if key in rows.columns:
        count("primary_key", key, values(key), F.col(key) <= ceiling)
    if table in DIMENSIONS:
        natural = DIMENSIONS[table].natural_key
        if stored is not None and ceiling > 0:
            likely = mark_likely(stored.select(natural), rows.select(natural), [natural]).where("likely")
            known = short(likely, natural).distinct().withColumn("_stored", F.lit(True))
            count("unique", natural, values(natural).join(known, natural, "left"), F.col("_stored").isNotNull())
        else:
            count("unique", natural, values(natural), F.lit(False))
    return checks


def _foreign_key_checks(candidates: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame | None:
    """New fact rows whose non-NULL key is missing from its dimension, all four keys at once.

    Dimension keys are the stored ones plus any new ones.  Fact keys are
    pre-counted per distinct value before the anti-join, so the join sees
    one row per key value however skewed the fact is.
    """
    fact = candidates.get("fact_sales")
    if fact is None:
        return None
    dims = {
        name: [df for df in (loaded.get(name), candidates.get(name)) if df is not None]
        for name, _, _ in FACT_KEYS
    }
    pairs = [(name, key) for name, key, _ in FACT_KEYS if dims[name]]
    if not pairs:
        return None
    used = _union_all(
        [fact.select(F.lit(key).alias("column_name"), F.col(key).alias("value")) for _, key in pairs]
    ).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    known = _union_all(
        [part.select(F.lit(key).alias("column_name"), F.col(key).alias("value")) for name, key in pairs for part in dims[name]]
    )
    orphans = used.join(known, ["column_name", "value"], "left_anti")
    return orphans.groupBy("column_name").agg(F.sum("_n").cast("bigint").alias("violations")).select(
        F.lit("fact_sales").alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name", "violations"
    )


def check_star_constraints(candidates: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Every constraint the warehouse would break if ``candidates`` were written.

    ``candidates`` maps table names to the rows about to be written (with
    keys); ``loaded`` maps table names to what is already stored, which was
    validated when it was written.  Rules: surrogate keys not NULL
    (``not_null``), unique and above every stored key (``primary_key``);
    natural keys unique and not stored yet (``unique``) and, with the
    calendar columns, not NULL (``not_null``); text lengths (``length``;
    trailing spaces beyond the limit do not count); every non-NULL fact key
    present in its dimension (``foreign_key``).

    A row that breaks a rule in two ways, such as a repeated key that is also
    stored, counts once.  Rules on single rows are counted without a shuffle;
    only bare keys are grouped to find repeats, pre-counted inside each
    partition.  The work grows with the new rows, not with the stored
    warehouse.  One row per table, rule and column with a nonzero count.
    """
    spark = next(iter({**loaded, **candidates}.values())).sparkSession
    ceilings = max_keys(
        {
            table: (loaded[table], _surrogate_key(table))
            for table in candidates
            if table in loaded and _surrogate_key(table) in loaded[table].columns
        }
    )
    results: list[DataFrame] = []
    for table, rows in candidates.items():
        results.append(_row_checks(table, rows))
        results.extend(_repeat_checks(table, rows, loaded.get(table), ceilings.get(table, 0)))
    foreign = _foreign_key_checks(candidates, loaded)
    if foreign is not None:
        results.append(foreign)
    if not results:
        return literal_rows(spark, [], VIOLATION_SCHEMA)
    return _union_all(results).where(F.col("violations") > 0)


class ConstraintViolation(RuntimeError):
    """A load was blocked because its rows break warehouse constraints."""

    def __init__(self, rows: list) -> None:
        self.rows = rows
        summary = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in rows)
        super().__init__(f"load blocked by constraint violations: {summary}")


def ensure_valid(candidates: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if rows about to be written break a rule."""
    # The report has at most one row per table, rule and column.
    violations = check_star_constraints(candidates, loaded).collect()
    if violations:
        raise ConstraintViolation(violations)


def dimension_batch(
    candidates: DataFrame, loaded: DataFrame, dimension_name: str, start_after: int | None = None
) -> DataFrame:
    """New rows for one dimension: unseen natural keys, keyed after the current maximum.

    A candidate whose natural key is already loaded is ignored even if its
    attributes changed.  New keys are ``max(existing key, 0) + rank`` of the
    natural key among the new ones; ``start_after`` passes that maximum when
    it is already known.
    """
    dim = DIMENSIONS[dimension_name]
    start = max_key(loaded, dim.key) if start_after is None else start_after
    if start and dict(loaded.dtypes)[dim.natural_key] == "string":
        # most candidates of a later load are known: their keys alone tell, and only new rows are shuffled
        new_rows = with_partner(candidates, unseen_keys(candidates, loaded, dim.natural_key), [dim.natural_key])
    else:
        # a small or empty table goes to every task, so that candidates are not shuffled to meet it
        new_rows = anti_join_new_rows(candidates, loaded if start else loaded.hint("broadcast"), [dim.natural_key])
    return key_dimension(new_rows, dimension_name, start_after=start)


@temporary_copies()
def load_dimension(spark: SparkSession, dimension_name: str, candidates: DataFrame, root: str) -> int:
    """Insert one dimension's unseen natural keys after validating them; returns rows added."""
    path = table_path(root, dimension_name)
    loaded = spark.read.parquet(path)
    batch = dimension_batch(candidates, loaded, dimension_name)
    ensure_valid({dimension_name: batch}, {dimension_name: loaded})
    return write_counted(batch, path, "append")


@temporary_copies()
def load_dimensions(spark: SparkSession, silver: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Insert unseen natural keys of the four dimensions; never change loaded rows.

    All four batches are validated together with the loaded rows before any
    is appended.  Returns the rows added per dimension.
    """
    loaded = read_warehouse(spark, root)
    candidates = dimension_candidates(silver, stored=True)
    starts = max_keys({name: (loaded[name], dim.key) for name, dim in DIMENSIONS.items()})
    batches = run_together(
        {
            name: (lambda name=name: dimension_batch(candidates[name], loaded[name], name, starts[name]))
            for name in DIMENSIONS
        }
    )
    ensure_valid(batches, {name: loaded[name] for name in DIMENSIONS})
    return run_together(
        {name: (lambda name=name, batch=batch: write_counted(batch, table_path(root, name), "append"))
         for name, batch in batches.items()}
    )


@temporary_copies()
def load_fact_sales(spark: SparkSession, silver: dict[str, DataFrame], root: str, mode: str = NEW_ORDERS) -> int:
    """Build the fact from silver, resolve keys, number new rows and append them.

    In ``new_orders`` mode (the default) rows of orders already in the fact
    are skipped, so a rerun adds nothing; the skipped orders are removed at
    order level before the fact is built, so the build's joins and
    aggregations cover only new orders; if these have no items, nothing is
    built or written.  In ``append`` mode every run adds the whole fact
    again.  Identical rows (two units of a product) are never merged.
    Dimensions must be loaded first.  Returns the rows appended.
    """
    if mode not in (NEW_ORDERS, APPEND_ALL):
        raise ValueError(f"unknown fact load mode {mode!r}")
    warehouse = read_warehouse(spark, root)
    fact = warehouse["fact_sales"]
    last_key = max_key(fact, "order_item_sk")
    rows = {t: silver[t] for t in ("orders", "order_items", "payments", "reviews")}
    if mode == NEW_ORDERS and last_key:
        # Narrow everything to orders not loaded yet before building: the
        # silver tables hold the whole history, the new orders are few.
        new_ids = unseen_keys(rows["orders"], fact, "order_id")
        rows = {t: with_partner(table, new_ids, ["order_id"]) for t, table in rows.items()}
        if rows["order_items"].isEmpty():
            return 0
    dims = {name: warehouse[name] for name in DIMENSIONS}
    keyed = number_fact_rows(build_keyed_fact(rows, dims), start_after=last_key)
    ensure_valid({"fact_sales": keyed}, {**dims, "fact_sales": fact})
    return write_counted(keyed, table_path(root, "fact_sales"), "append")
