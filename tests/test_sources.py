"""CSV exports, bronze snapshots, silver tables and the load audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vendora.sources.audit import WrittenTable, load_audit
from vendora.sources.csv import read_csv_export
from vendora.sources.silver import silver_path, write_silver
from vendora.sources.snapshots import (
    ingest_datasets,
    latest_snapshot_dates,
    read_latest_snapshots,
    snapshot_path,
    write_snapshot,
)
from vendora.sources.writes import write_counted

# A review export in a spreadsheet's style, made up for the test: byte-order
# mark, CR LF line ends, a quoted comma, a doubled quote, a line break inside
# a field and NULL tokens.
REVIEWS_CSV = (
    "﻿\"review_id\",\"order_id\",\"review_score\",\"message\",\"flag\"\r\n"
    "\"r1\",\"o1\",4.0,\"good, \"\"really\"\"\r\nvery\",true\r\n"
    "\"r2\",\"o2\",NA,null,false\r\n"
    "\"r3\",\"NA\",5.0,,\r\n"
)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_export_round_trip(spark, workdir):
    path = os.path.join(workdir, "reviews.csv")
    _write(path, REVIEWS_CSV)
    df = read_csv_export(spark, path)
    assert df.columns == ["review_id", "order_id", "review_score", "message", "flag"]
    assert dict(df.dtypes) == {"review_id": "string", "order_id": "string", "review_score": "double",
                               "message": "string", "flag": "boolean"}
    rows = [tuple(r) for r in df.collect()]
    assert rows[0][:3] == ("r1", "o1", 4.0)
    assert rows[0][3].replace("\r\n", "\n") == 'good, "really"\nvery'
    assert rows[1:] == [("r2", "o2", None, None, False), ("r3", None, 5.0, None, None)]


def test_csv_inference_falls_back_to_text_and_keeps_integers(spark, workdir):
    path = os.path.join(workdir, "mixed.csv")
    _write(path, "a,b,c\n1,1.5,x\n2,NA,3\n,2,4\n")
    df = read_csv_export(spark, path)
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, 1.5, "x"), (2, None, "3"), (None, 2.0, "4")]


def test_header_only_csv_gives_no_rows(spark, workdir):
    path = os.path.join(workdir, "empty.csv")
    _write(path, '"a","b"\r\n')
    df = read_csv_export(spark, path)
    assert df.columns == ["a", "b"] and df.count() == 0


def test_declared_schema_types_columns_by_name(spark, workdir):
    from vendora.plans.schema import RAW_SCHEMAS

    path = os.path.join(workdir, "sellers.csv")
    _write(path, "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01234,campinas,sp\n")
    df = read_csv_export(spark, path, RAW_SCHEMAS["sellers"])
    assert [tuple(r) for r in df.collect()] == [("s1", "01234", "campinas", "sp")]


def test_ingest_stamps_rows_skips_missing_files_and_replaces_only_its_day(spark, workdir):
    raw, root = os.path.join(workdir, "raw"), os.path.join(workdir, "bronze")
    os.makedirs(raw)
    _write(os.path.join(raw, "sellers.csv"), "seller_id,seller_city\ns1,a\ns2,b\n")
    _write(os.path.join(raw, "empty.csv"), "x,y\n")
    first = ingest_datasets(spark, raw, ["sellers.csv", "empty.csv", "missing.csv"], root, "2024-01-01")
    assert [(r.table_name, r.row_count, r.status) for r in first] == [
        ("sellers", 2, "loaded"), ("empty", 0, "loaded"), ("missing", None, "missing")
    ]
    stored = spark.read.parquet(snapshot_path(root, "sellers", "2024-01-01"))
    assert stored.columns == ["seller_id", "seller_city", "_ingestion_date"]
    assert {r._ingestion_date for r in stored.collect()} == {"2024-01-01"}
    before = sorted(os.listdir(snapshot_path(root, "sellers", "2024-01-01")))
    _write(os.path.join(raw, "sellers.csv"), "seller_id,seller_city\ns3,c\n")
    ingest_datasets(spark, raw, ["sellers.csv"], root, "2024-01-02")
    assert sorted(os.listdir(snapshot_path(root, "sellers", "2024-01-01"))) == before
    ingest_datasets(spark, raw, ["sellers.csv"], root, "2024-01-02")
    assert spark.read.parquet(snapshot_path(root, "sellers", "2024-01-02")).count() == 1


def test_empty_snapshot_replaces_its_day(spark, workdir):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    write_snapshot(df, workdir, "t", "2024-01-02")
    write_snapshot(df.limit(0), workdir, "t", "2024-01-02")
    assert latest_snapshot_dates(spark, workdir, ["t"]) == {"t": "2024-01-02"}
    assert read_latest_snapshots(spark, workdir, ["t"])["t"].count() == 0


def test_latest_snapshot_ignores_other_entries_and_raises_on_missing_tables(spark, workdir):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    write_snapshot(df, workdir, "t", "2024-01-01")
    write_snapshot(df.limit(1), workdir, "t", "2024-01-03")
    write_snapshot(df, workdir, "t", "2024-01-02")
    df.write.parquet(os.path.join(workdir, "t", "zz_not_a_snapshot"))
    assert latest_snapshot_dates(spark, workdir, ["t"]) == {"t": "2024-01-03"}
    assert read_latest_snapshots(spark, workdir, ["t"])["t"].count() == 1
    os.makedirs(os.path.join(workdir, "u", "other"))
    with pytest.raises(FileNotFoundError, match="u"):
        latest_snapshot_dates(spark, workdir, ["t", "u"])


def test_silver_overwrite_leaves_only_the_latest_write(spark, workdir):
    df = spark.createDataFrame([("a",), ("f1",), ("b",)], "seller_id string")
    assert write_silver(df, workdir, "sellers") == 3
    assert write_silver(df.where(~F.col("seller_id").startswith("f")), workdir, "sellers") == 2
    assert sorted(r.seller_id for r in spark.read.parquet(silver_path(workdir, "sellers")).collect()) == ["a", "b"]


def test_load_audit_counts_rows_and_bytes(spark, workdir):
    df = spark.createDataFrame([(i, str(i)) for i in range(100)], "a int, b string")
    rows = write_silver(df, workdir, "numbers")
    empty = write_silver(df.limit(0), workdir, "nothing")
    audit = load_audit(spark, [WrittenTable("silver", "numbers", silver_path(workdir, "numbers"), rows),
                               WrittenTable("silver", "nothing", silver_path(workdir, "nothing"), empty)])
    found = {r.table_name: (r.layer, r.row_count, r.bytes) for r in audit.collect()}
    assert found["numbers"][:2] == ("silver", 100) and found["numbers"][2] > 0
    assert found["nothing"][1] == 0


def test_changed_exports_are_read_by_column_name(spark, workdir):
    from vendora.plans.schema import RAW_SCHEMAS

    path = f"{workdir}/sellers.csv"
    with open(path, "w") as handle:
        handle.write("remark,seller_state,seller_id\n1d,SP,a\n")
    df = read_csv_export(spark, path, RAW_SCHEMAS["sellers"], multi_line=False)
    assert df.columns == ["seller_id", "seller_state", "remark"]
    assert [tuple(r) for r in df.collect()] == [("a", "SP", "1d")]


def test_a_csv_file_in_pieces_reads_as_one(spark, workdir):
    # Made-up rows; only the first piece has the header, and a field holds a line break.
    for name, text in {"part-0": '\ufeff"id","note"\r\n"1","a\nb"\r\n', "part-1": '"2","id"\r\n', "part-2": '"3",NA\r\n'}.items():
        with open(f"{workdir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = read_csv_export(spark, workdir, pieces=True)
    assert got.dtypes == [("id", "bigint"), ("note", "string")]
    assert sorted(map(tuple, got.collect())) == [(1, "a\nb"), (2, "id"), (3, None)]


def test_stored_tables_are_packed_with_zstd(spark, workdir):
    assert write_counted(spark.range(5), f"{workdir}/table") == 5
    assert all(".zstd." in name for name in os.listdir(f"{workdir}/table") if name.endswith(".parquet"))
