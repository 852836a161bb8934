"""Generic operators, checked against brute-force Python versions on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.plans import runs_python
from vendora.operators import (
    align_to_target,
    anti_join_new_rows,
    append_rows,
    approx_median,
    assign_surrogate_keys,
    count_distinct,
    dedup_by_key,
    dedup_rows,
    drop_null_keys,
    grouped_sum_count,
    impute_median,
    lookup_translate,
    lower_median,
    top_k,
)
from vendora.operators.dedup import _alone_and_repeated
from vendora.operators.keys import unseen_keys
from vendora.operators.likely import with_partner


def _first_by_others(rows, key_index):
    """Brute force: per key, the row first by the other columns, NULLs last."""
    best = {}
    for row in rows:
        key = row[key_index]
        others = tuple((v is None, v if v is not None else 0) for i, v in enumerate(row) if i != key_index)
        if key not in best or others < best[key][0]:
            best[key] = (others, row)
    return sorted((r for _, r in best.values()), key=lambda r: tuple(str(v) for v in r))


def test_dedup_by_key_matches_brute_force_and_ignores_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice(["x", "y", None]), rng.choice([1.0, 2.0, None]), rng.choice(["p", "q"]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k string, s string, d double, t string")
    expected = _first_by_others(rows, 0)
    for partitions in (1, 5, 13):
        got = dedup_by_key(df.repartition(partitions), ["k"]).collect()
        assert sorted((tuple(r) for r in got), key=lambda r: tuple(str(v) for v in r)) == expected


def test_dedup_by_key_prefers_values_over_nulls_and_lower_text(spark):
    df = spark.createDataFrame(
        [("k", None, "b"), ("k", "z", "a"), ("k", "z", None), ("m", "é", "x"), ("m", "f", "x")],
        "k string, a string, b string",
    )
    assert sorted(map(tuple, dedup_by_key(df, ["k"]).collect())) == [("k", "z", "a"), ("m", "f", "x")]


def test_dedup_rows_keeps_rows_that_differ_only_in_spaces_or_case(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", " 1"), ("A", "1"), (None, None), (None, None)], "x string, y string")
    assert sorted(map(tuple, dedup_rows(df).collect()), key=str) == sorted(
        [("a", "1"), ("a", " 1"), ("A", "1"), (None, None)], key=str
    )


def test_drop_null_keys_treats_nan_as_missing_and_keeps_repeats(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 2.0), ("b", float("nan")), ("c", None)], "k string, v double")
    assert sorted(map(tuple, drop_null_keys(df, ["k", "v"]).collect())) == [("a", 1.0), ("a", 1.0)]
    assert drop_null_keys(df).count() == 2


def test_lower_median_is_a_member_of_the_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (5.0,), (None,), (float("nan"),)], "x double")
    assert lower_median(df, "x").first().median == 2.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert lower_median(empty, "x").first().median is None


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(11)
    for size in (1, 2, 7, 1000, 5001):
        values = [float(rng.randint(0, 300)) for _ in range(size)] + [None, float("nan")]
        df = spark.createDataFrame([(v,) for v in values], "x double")
        ordered = sorted(v for v in values if v is not None and v == v)
        expected = ordered[(len(ordered) + 1) // 2 - 1]
        assert lower_median(df, "x").first().median == expected
    empty = spark.createDataFrame([(None,)], "x double")
    assert lower_median(empty, "x").first().median is None


def test_approx_median_is_within_one_percent_rank(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 5000)) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = approx_median(df, "x").first()
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == row.median]
    target = -(-n // 2)
    assert row.n_values == n
    assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_impute_median_fills_nulls_and_nans_only(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", None), ("c", 30.0), ("d", float("nan")), ("e", 20.0)], "id string, w double")
    got = {r.id: r.w for r in impute_median(df, "w").collect()}
    assert got == {"a": 10.0, "b": 20.0, "c": 30.0, "d": 20.0, "e": 20.0}


def test_lookup_translate_doubles_rows_for_a_repeated_name_and_never_matches_null(spark):
    products = spark.createDataFrame([("p1", "livros"), ("p2", "Livros"), ("p3", None), ("p4", "jogos")], "id string, cat string")
    lookup = spark.createDataFrame([("livros", "books"), ("jogos", "games"), ("jogos", "games")], "pt string, en string")
    got = sorted(map(tuple, lookup_translate(products, "cat", lookup, "pt", "en").collect()), key=str)
    assert got == sorted([("p1", "books"), ("p2", None), ("p3", None), ("p4", "games"), ("p4", "games")], key=str)


@pytest.mark.parametrize("partitions", [1, 4, 11])
def test_surrogate_keys_equal_a_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    ids = sorted({f"{rng.getrandbits(64):016x}" for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in rng.sample(ids, len(ids))], "id string")
    keyed = assign_surrogate_keys(df, ["id"], "key", start_after=1000, num_partitions=partitions)
    got = sorted((r.id, r.key) for r in keyed.collect())
    assert got == [(i, 1001 + n) for n, i in enumerate(ids)]


def test_unranked_surrogate_keys_are_distinct_and_contiguous(spark):
    df = spark.createDataFrame([(i % 50, "same") for i in range(500)], "g int, v string").repartition(7, "g")
    keys = sorted(r.k for r in assign_surrogate_keys(df, ["g", "v"], "k", start_after=10, ranked=False).collect())
    assert keys == list(range(11, 511))


def test_surrogate_keys_of_nothing(spark):
    df = spark.createDataFrame([], "id string")
    assert assign_surrogate_keys(df, ["id"], "key").count() == 0


def test_anti_join_keeps_new_rows_repeats_and_null_keys(spark):
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "k string, v int")
    target = spark.createDataFrame([("a",), (None,)], "k string")
    got = sorted(map(tuple, anti_join_new_rows(batch, target, ["k"]).collect()), key=str)
    assert got == sorted([("b", 2), ("b", 2), (None, 3)], key=str)


def test_align_to_target_orders_casts_and_fills_missing_columns(spark):
    target = StructType([StructField("key", LongType()), StructField("b", StringType()), StructField("a", LongType()),
                         StructField("c", StringType())])
    df = spark.createDataFrame([("1", "x", "extra"), ("1", "x", "extra")], "a string, b string, z string")
    aligned = align_to_target(df, target, exclude=["key"])
    assert aligned.columns == ["b", "a", "c"]
    assert aligned.dtypes == [("b", "string"), ("a", "bigint"), ("c", "string")]
    assert [tuple(r) for r in aligned.collect()] == [("x", 1, None), ("x", 1, None)]


def test_append_rows_matches_columns_by_name(spark, workdir):
    table = spark.createDataFrame([("o1", 1, 10.0)], "order_id string, seq bigint, value double")
    table.write.parquet(f"{workdir}/t")
    append_rows(table.select("value", "seq", "order_id"), f"{workdir}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/t").collect()] == [("o1", 1, 10.0), ("o1", 1, 10.0)]


def test_grouped_sum_count_and_count_distinct(spark):
    df = spark.createDataFrame(
        [("s1", "o1", 1.0), ("s1", "o1", None), ("s1", "o2", 2.0), (None, "o3", None), (None, None, 4.0)],
        "seller string, order_id string, v double",
    )
    sums = {r.seller: (r.total, r.n_rows) for r in grouped_sum_count(df, ["seller"], "v").collect()}
    assert sums == {"s1": (3.0, 3), None: (4.0, 2)}
    distinct = {r.seller: (r.distinct_values, r.n_rows) for r in count_distinct(df, ["seller"], "order_id").collect()}
    assert distinct == {"s1": (2, 3), None: (1, 2)}


def test_top_k_puts_nulls_first_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 9), ("e", 1)], "name string, m int")
    got = [tuple(r) for r in top_k(df, 4, "m", "name").collect()]
    assert got == [(1, "c", None), (2, "d", 9), (3, "a", 5), (4, "b", 5)]
    assert top_k(df, 10, "m", "name").count() == 5
    assert top_k(df, 2, "m", "name", rank=None).columns == ["name", "m"]


def test_no_operator_plan_runs_python(spark):
    df = spark.createDataFrame([("a", "1.5", None)], "k string, v string, w double")
    plans = [
        dedup_by_key(df, ["k"]),
        impute_median(df, "w"),
        assign_surrogate_keys(df, ["k"], "key"),
        top_k(df.withColumn("n", F.lit(1)), 3, "n", "k"),
    ]
    for plan in plans:
        assert not runs_python(plan)


def test_stored_rows_are_deduplicated_alike_and_only_repeats_are_shuffled(spark, workdir):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(300)]), rng.choice(["x", "y", None]), rng.choice([1.0, 2.0, None])) for _ in range(400)]
    spark.createDataFrame(rows, "k int, s string, d double").write.parquet(f"{workdir}/rows")
    df = spark.read.parquet(f"{workdir}/rows")
    text = lambda found: sorted(map(str, found.collect()))
    assert text(dedup_by_key(df, ["k"], stored=True)) == text(dedup_by_key(df, ["k"]))
    assert text(dedup_rows(df, stored=True)) == text(dedup_rows(df))
    alone, repeated = _alone_and_repeated(df, ["k"])
    counts = Counter(k for k, _, _ in rows)
    assert Counter(r.k for r in alone.collect()) == {k: 1 for k, n in counts.items() if n == 1}
    assert Counter(r.k for r in repeated.collect()) == {k: n for k, n in counts.items() if n > 1}


def test_rows_with_a_partner_and_unseen_keys_equal_plain_joins(spark):
    rows = spark.createDataFrame([(f"k{i % 50}", i) for i in range(200)], "k string, v int")
    known = spark.createDataFrame([(f"k{i}",) for i in range(0, 50, 3)] * 2, "k string")
    plain = lambda how: sorted(map(tuple, rows.join(known, "k", how).collect()))
    assert sorted(map(tuple, with_partner(rows, known, ["k"]).collect())) == plain("left_semi")
    unseen = unseen_keys(rows, known, "k")
    assert sorted(map(tuple, with_partner(rows, unseen, ["k"]).collect())) == plain("left_anti")
