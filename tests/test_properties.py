"""Property tests: operators against brute-force Python on generated rows.

The rows are generated for the tests; they include NULLs, NaNs, repeated
keys, repeated rows, accents and empty text.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vendora.functions import money_total
from vendora.operators import assign_surrogate_keys, dedup_by_key, dedup_rows, lookup_translate

TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "ã", "A", "ab", " a", "z"]))
NUMBER = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.0, 2.5, float("nan"), 1e9]))
ROWS = st.lists(st.tuples(TEXT, TEXT, NUMBER), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order_key(value):
    """Ascending order with NULLs last; NaN above every number, as Spark orders doubles."""
    if value is None:
        return (2, 0)
    if isinstance(value, float) and math.isnan(value):
        return (1, 0)
    return (0, value)


def _canonical(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@SETTINGS
@given(rows=ROWS)
def test_dedup_by_key_keeps_the_first_row_by_the_other_columns(spark, rows):
    df = spark.createDataFrame(rows, "k string, s string, d double")
    best = {}
    for row in rows:
        rank = (_order_key(row[1]), _order_key(row[2]))
        if row[0] not in best or rank < best[row[0]][0]:
            best[row[0]] = (rank, row)
    expected = [row for _, row in best.values()]
    assert _canonical(dedup_by_key(df, ["k"]).collect()) == _canonical(expected)


@SETTINGS
@given(rows=ROWS)
def test_dedup_rows_equals_the_set_of_rows(spark, rows):
    df = spark.createDataFrame(rows, "k string, s string, d double")
    assert _canonical(dedup_rows(df).collect()) == sorted(set(_canonical(rows)), key=repr)


@SETTINGS
@given(keys=st.lists(st.text(alphabet="abcãz09", min_size=1, max_size=4), max_size=60, unique=True),
       start=st.integers(min_value=0, max_value=10**12), partitions=st.integers(min_value=1, max_value=9))
def test_surrogate_keys_rank_natural_keys_after_the_start(spark, keys, start, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    got = sorted((r.id, r.key) for r in assign_surrogate_keys(df, ["id"], "key", start, partitions).collect())
    ranked = sorted(keys, key=lambda k: k.encode("utf-8"))
    assert got == sorted((k, start + 1 + i) for i, k in enumerate(ranked))


@SETTINGS
@given(products=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), TEXT), max_size=20),
       lookup=st.lists(st.tuples(st.sampled_from(["a", "b", "ã", "A"]), st.sampled_from(["x", "y"])), max_size=6))
def test_lookup_translate_pairs_each_row_with_every_exact_match(spark, products, lookup):
    left = spark.createDataFrame(products, "id string, cat string")
    right = spark.createDataFrame(lookup, "pt string, en string")
    expected = []
    for pid, cat in products:
        matches = [en for pt, en in lookup if cat is not None and pt == cat]
        expected.extend((pid, en) for en in matches) if matches else expected.append((pid, None))
    got = lookup_translate(left, "cat", right, "pt", "en").collect()
    assert _canonical(got) == _canonical(expected)


@SETTINGS
@given(amounts=st.lists(st.one_of(st.none(), st.integers(min_value=-10**7, max_value=10**7)), max_size=50))
def test_money_total_is_the_exact_sum_rounded_half_away_from_zero(spark, amounts):
    values = [None if a is None else a / 1000 for a in amounts]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(money_total("v").alias("t")).first().t
    present = [Decimal(a) / 1000 for a in amounts if a is not None]
    expected = sum(present).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if present else None
    assert got == expected
