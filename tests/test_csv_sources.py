"""CSV reads, folder ingestion, sorted export and SQL over the loaded warehouse."""

import os
import tempfile

import pandas as pd
import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from navlytics.operators import warehouse
from navlytics.plans import performance
from navlytics.sources import csv
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_table_name_drops_order_prefix():
    assert csv.table_name("/x/03_aum_by_fund_house.csv") == "aum_by_fund_house"
    assert csv.table_name("nav_history.csv") == "nav_history"


def test_read_csv_types_missing_values_and_file_order(spark):
    folder = scratch()
    path = os.path.join(folder, "02_nav_history.csv")
    # Columns out of declared order, an empty nav, a text nav and an extra column.
    lines = ["seq,nav,amfi_code,date,note"]
    for i in range(400):
        nav = "" if i == 7 else ("n/a" if i == 8 else f"{10 + i / 100:.2f}")
        lines.append(f"{i},{nav},{100 + i % 3},{i % 28 + 1:02d}-01-2024,x")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        df = csv.read_csv(spark, path, csv.RAW_SCHEMAS["nav_history"])
        seq = spark.read.option("header", True).csv(path).select(F.col("seq").cast("int"))
        assert seq.rdd.getNumPartitions() > 1
        got = df.toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert list(df.columns) == ["amfi_code", "date", "nav", "line_no"]
    assert len(got) == 400
    ordered = got.sort_values("line_no").reset_index(drop=True)
    assert ordered.line_no.is_unique
    assert list(ordered.date) == [f"{i % 28 + 1:02d}-01-2024" for i in range(400)]
    assert ordered.line_no.max() < os.path.getsize(path)
    assert pd.isna(ordered.nav[7]) and pd.isna(ordered.nav[8])
    assert ordered.nav[9] == pytest.approx(10.09)


def _write_csv_folder(src: str, tables: list[str]) -> str:
    folder = scratch()
    for i, name in enumerate(tables, start=1):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if "line_no" in table.column_names:
            order = table.column("line_no").to_numpy().argsort(kind="stable")
            table = table.take(order).drop(["line_no"])
        pacsv.write_csv(table, os.path.join(folder, f"{i:02d}_{name}.csv"))
    with open(os.path.join(folder, "99_notes.csv"), "w") as f:
        f.write("note\nnot a table\n")
    return folder


def test_file_order_runs_across_files(spark):
    folder = scratch()
    for name, rows in [("b.csv", range(50, 80)), ("a.csv", range(0, 50))]:
        with open(os.path.join(folder, name), "w") as f:
            f.write("seq\n" + "".join(f"{i}\n" for i in rows))
    got = (csv.with_file_order(spark.read.option("header", True).csv(folder))
           .toPandas().sort_values("line_no"))
    assert [int(v) for v in got.seq] == list(range(80))
    total = sum(os.path.getsize(os.path.join(folder, n)) for n in ["a.csv", "b.csv"])
    assert got.line_no.max() < total


def test_ingested_csv_folder_gives_the_same_results(spark):
    src = data_dir("odd")
    tables = ["fund_master", "nav_history", "benchmark_indices", "scheme_performance"]
    folder = _write_csv_folder(src, tables)
    out = scratch()
    report = csv.ingest_directory(spark, folder, out).toPandas().set_index("table_name")
    assert report.loc["notes", "status"] == "unknown table"
    for name in tables:
        original = pq.read_table(os.path.join(src, f"{name}.parquet")).to_pandas()
        assert report.loc[name, "status"] == "loaded"
        assert report.loc[name, "rows"] == len(original)
    landed_nav = spark.read.parquet(os.path.join(out, "nav_history.parquet")).toPandas()
    original_nav = pq.read_table(os.path.join(src, "nav_history.parquet")).to_pandas()
    by_file = landed_nav.sort_values("line_no").drop(columns="line_no").reset_index(drop=True)
    by_line = original_nav.sort_values("line_no").drop(columns="line_no").reset_index(drop=True)
    # An empty field is a missing value once written as CSV.
    by_line["date"] = by_line["date"].replace("", None)
    pd.testing.assert_frame_equal(by_file, by_line, check_dtype=False)
    expect = performance.fund_scorecard(spark, src).toPandas()
    got = performance.fund_scorecard(spark, out).toPandas()
    assert_same_rows(got, expect, rel=1e-12)


def test_csv_export_is_sorted_and_replaced(spark):
    out = os.path.join(scratch(), "report")
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"),
                                    F.lit("a,b").alias("text")).repartition(5)
    csv.csv_export(df, out, [F.col("k").desc()])
    csv.csv_export(df, out, [F.col("k").desc()])
    parts = sorted(p for p in os.listdir(out) if p.endswith(".csv"))
    back = pd.concat([pd.read_csv(os.path.join(out, p)) for p in parts], ignore_index=True)
    assert list(back.k) == list(range(499, -1, -1))
    assert set(back.text) == {"a,b"}
