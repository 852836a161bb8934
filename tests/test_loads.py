"""Loading the star schema: insert-only dimensions, safe fact reruns, blocked bad loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixture_data import raw_tables
from vendora.plans import cleaning, dimensions, warehouse
from vendora.plans.facts import build_fact_rows


@pytest.fixture()
def silver(spark):
    return cleaning.build_silver(raw_tables(spark))


def _contents(spark, root):
    return {name: sorted(map(tuple, df.collect())) for name, df in warehouse.read_warehouse(spark, root).items()}


def test_create_star_schema_keeps_existing_rows(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    before = _contents(spark, workdir)
    warehouse.create_star_schema(spark, workdir)
    assert _contents(spark, workdir) == before


def test_second_load_changes_nothing(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    warehouse.load_fact_sales(spark, silver, workdir)
    first = _contents(spark, workdir)
    assert len(first["fact_sales"]) == 5
    added = warehouse.load_dimensions(spark, silver, workdir)
    assert set(added.values()) == {0}
    assert warehouse.load_fact_sales(spark, silver, workdir) == 0
    assert _contents(spark, workdir) == first


def test_a_load_without_new_items_builds_no_fact_rows(spark, silver, workdir, monkeypatch):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    assert warehouse.load_fact_sales(spark, silver, workdir) == 5
    # An order without items is in no fact, so it counts as new at every load.
    monkeypatch.delattr(warehouse, "build_keyed_fact")
    assert warehouse.load_fact_sales(spark, silver, workdir) == 0


def test_append_mode_adds_the_whole_fact_again(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    warehouse.load_fact_sales(spark, silver, workdir, warehouse.APPEND_ALL)
    warehouse.load_fact_sales(spark, silver, workdir, warehouse.APPEND_ALL)
    fact = warehouse.read_warehouse(spark, workdir)["fact_sales"]
    assert fact.count() == 10
    assert sorted(r.order_item_sk for r in fact.collect()) == list(range(1, 11))
    per_order = {r.order_id: r["count"] for r in fact.groupBy("order_id").count().collect()}
    assert per_order == {"o1": 4, "o2": 2, "o3": 2, "o5": 2}


def test_later_batch_gets_next_keys_and_never_updates(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    # A later day's accounts: a new one (c0) and a changed city for c1 (made up for the test).
    later = spark.createDataFrame(
        [("c0", "u0", "santos", "sp"), ("c1", "u1", "rio", "rj")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    )
    candidates = dimensions.customer_rows(cleaning.clean_customers(later))
    assert warehouse.load_dimension(spark, "dim_customer", candidates, workdir) == 1
    rows = {r.customer_id: (r.customer_key, r.customer_city) for r in warehouse.read_warehouse(spark, workdir)["dim_customer"].collect()}
    assert rows == {"c0": (4, "SANTOS"), "c1": (1, "SÃO PAULO"), "c2": (2, "SAO PAULO"), "c3": (3, "CURITIBA")}


def test_unknown_fact_key_and_repeated_natural_key_are_reported(spark, silver):
    gold = warehouse.first_load(silver)
    bad_dim = gold["dim_seller"].unionByName(gold["dim_seller"].where("seller_id = 's1'").withColumn("seller_key", F.lit(9).cast("bigint")))
    bad_fact = gold["fact_sales"].withColumn("seller_key", F.when(F.col("order_id") == "o2", F.lit(77)).otherwise(F.col("seller_key")).cast("bigint"))
    long_state = gold["dim_customer"].withColumn("customer_state", F.when(F.col("customer_id") == "c2", F.lit("SPX")).otherwise(F.col("customer_state")))
    report = warehouse.check_star_constraints(
        {"dim_seller": bad_dim, "fact_sales": bad_fact, "dim_customer": long_state}, {}
    )
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in report.collect()}
    assert found == {
        ("dim_seller", "unique", "seller_id"): 2,
        ("fact_sales", "foreign_key", "seller_key"): 1,
        ("dim_customer", "length", "customer_state"): 1,
    }


def test_trailing_spaces_beyond_the_limit_do_not_count(spark, silver):
    gold = warehouse.first_load(silver)
    padded = gold["dim_customer"].withColumn("customer_state", F.concat(F.col("customer_state"), F.lit("  ")))
    assert warehouse.check_star_constraints({"dim_customer": padded}, {}).count() == 0


def test_keys_clashing_with_stored_rows_are_reported(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    stored = warehouse.read_warehouse(spark, workdir)
    again = stored["dim_seller"]
    report = warehouse.check_star_constraints({"dim_seller": again}, {"dim_seller": stored["dim_seller"]})
    found = {(r.rule, r.column_name): r.violations for r in report.collect()}
    assert found == {("primary_key", "seller_key"): 2, ("unique", "seller_id"): 2}


def test_a_load_with_violations_writes_nothing(spark, silver, workdir):
    warehouse.create_star_schema(spark, workdir)
    # Two candidate rows for one seller id, made up for the test.
    twice = spark.createDataFrame(
        [("s9", "A", "AA"), ("s9", "B", "BB")], "seller_id string, seller_city string, seller_state string"
    )
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.load_dimension(spark, "dim_seller", twice, workdir)
    assert spark.read.parquet(warehouse.table_path(workdir, "dim_seller")).count() == 0


def test_a_fact_load_with_violations_writes_nothing(spark, silver, workdir, monkeypatch):
    warehouse.create_star_schema(spark, workdir)
    warehouse.load_dimensions(spark, silver, workdir)
    number = warehouse.number_fact_rows
    # Every row gets the same key, made up for the test.
    monkeypatch.setattr(
        warehouse, "number_fact_rows", lambda *args, **kw: number(*args, **kw).withColumn("order_item_sk", F.lit(1).cast("bigint"))
    )
    with pytest.raises(warehouse.ConstraintViolation, match="fact_sales.order_item_sk primary_key: 5"):
        warehouse.load_fact_sales(spark, silver, workdir)
    assert spark.read.parquet(warehouse.table_path(workdir, "fact_sales")).count() == 0


def test_fact_rows_keep_unknown_natural_keys_with_null_keys(spark, silver):
    gold = warehouse.first_load(silver)
    o3 = gold["fact_sales"].where("order_id = 'o3'").first()
    assert o3.customer_key is None and o3.seller_key is None and o3.product_key == 3


def test_loaded_keys_do_not_depend_on_partitioning(spark, silver, workdir):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    contents = []
    try:
        for partitions in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            root = f"{workdir}/p{partitions}"
            warehouse.create_star_schema(spark, root)
            warehouse.load_dimensions(spark, silver, root)
            warehouse.load_fact_sales(spark, silver, root)
            contents.append(_contents(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert contents[0] == contents[1]


def test_short_keys_before_the_joins_give_the_same_fact_rows(spark, silver):
    dims = {name: table for name, table in warehouse.first_load(silver).items() if name != "fact_sales"}
    plain = warehouse.resolve_surrogate_keys(build_fact_rows(*(silver[t] for t in ("orders", "order_items", "payments", "reviews"))), dims)
    keyed = warehouse.build_keyed_fact(silver, dims)
    assert keyed.dtypes == plain.dtypes
    assert sorted(map(str, keyed.collect())) == sorted(map(str, plain.collect()))
