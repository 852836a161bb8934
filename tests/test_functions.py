"""Column functions: parsing, casing, calendar and money."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from vendora.functions import (
    calendar_parts,
    double_from_text,
    money_total,
    standardize_upper,
    timestamp_from_text,
    timestamp_to_date,
)
from vendora.functions.text import compact_text, full_text


def test_double_from_text(spark):
    texts = ["129.90", " 12.50 ", "-5", ".5", "7.", "free", "12,50", "R$ 10,00", "-", "", "n/a", "1.234,56",
             "NaN?", "NaN", "1e5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(double_from_text("t").alias("v")).collect()]
    assert got == [129.9, 12.5, -5.0, 0.5, 7.0] + [None] * 11


def test_timestamp_from_text(spark):
    texts = ["2022-01-01 10:00:00", "2022-13-45 99:99:99", "0000-00-00 00:00:00", "31/12/2022 10:00",
             "2023-02-29 10:00:00", "2024-02-29 23:59:59", "2022-1-01 10:00:00", "2022-01-01", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(timestamp_from_text("t").alias("v")).collect()]
    assert got == [dt.datetime(2022, 1, 1, 10), None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59),
                   None, None, None, None, None]


def test_wall_clock_dates_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2022-12-31 23:59:59",)], "t string")
    expected = None
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(timestamp_to_date(timestamp_from_text("t")).alias("d"), timestamp_from_text("t").alias("t")).collect()
            expected = expected or rows
            assert rows == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert [r.d for r in expected] == [dt.date(2021, 3, 14), dt.date(2022, 12, 31)]


def test_standardize_upper_keeps_accents_spaces_and_decomposed_forms(spark):
    decomposed = unicodedata.normalize("NFD", "s\u00e3o x")
    texts = ["s\u00e3o x", "sao x", " s\u00e3o x", decomposed, "\u00e7\u00e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r.v for r in df.select(standardize_upper("t").alias("v")).collect()]
    assert once == ["S\u00c3O X", "SAO X", " S\u00c3O X", unicodedata.normalize("NFD", "S\u00c3O X"), "\u00c7\u00c3", None]
    assert len(set(once[:4])) == 4
    twice = [r.v for r in df.select(standardize_upper(standardize_upper("t")).alias("v")).collect()]
    assert twice == once


def test_calendar_parts_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 5, 6),), (dt.date(2024, 12, 31),)], "d date")
    rows = [tuple(r) for r in df.select(*calendar_parts("d")).collect()]
    assert rows == [(2017, 1, 1, 1), (2017, 5, 2, 7), (2024, 12, 4, 3)]
    assert dict(df.select(*calendar_parts("d")).dtypes) == {
        "year": "smallint", "month": "smallint", "quarter": "smallint", "day_of_week": "smallint"
    }


def test_money_total_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([("a", 1.005), ("b", -1.005), ("c", 0.125), ("c", 0.0), ("d", None)], "g string, v double")
    rows = {r.g: r.total for r in df.groupBy("g").agg(money_total("v").alias("total")).collect()}
    assert rows == {"a": Decimal("1.01"), "b": Decimal("-1.01"), "c": Decimal("0.13"), "d": None}


def test_money_total_does_not_depend_on_partitioning(spark):
    values = [(i % 7, (i * 37 % 1000) / 100.0 + 0.01) for i in range(3000)]
    df = spark.createDataFrame(values, "g int, v double")
    results = set()
    for partitions in (1, 3, 16):
        shuffled = df.repartition(partitions).orderBy(F.rand(partitions))
        results.add(tuple(sorted(tuple(r) for r in shuffled.groupBy("g").agg(money_total("v")).collect())))
    assert len(results) == 1


def test_time_with_a_final_line_break_is_null(spark):
    rows = spark.createDataFrame([("2022-01-02 03:04:05\n",)], "t string")
    assert rows.select(timestamp_from_text("t")).first()[0] is None


def test_an_amount_too_large_does_not_stop_a_total(spark):
    rows = spark.createDataFrame([(1e34,), (2.5,)], "v double")
    assert float(rows.agg(money_total("v")).first()[0]) == 2.5


def test_compact_text_is_short_for_hex_ids_and_gives_every_text_back(spark):
    # ids made up for the test: hex digits, capitals, a 16-byte text, and texts that differ in a last zero byte
    texts = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef", "", "São Paulo", "a" * 15, "a" * 15 + "\0", "é" * 16, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", compact_text("t").alias("c"))
    rows = df.select("t", "c", full_text("c").alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.c) for r in rows if r.c is not None}) == len(texts) - 1
    assert len(rows[0].c) == 16
