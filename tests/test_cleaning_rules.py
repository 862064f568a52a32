"""Cleaning rules on small hand-built rows, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from navlytics.functions.dates import parse_mixed_date
from navlytics.functions.numeric import parse_plain_decimal
from navlytics.operators import cleaning

D = dt.date


def test_mixed_dates_day_first_and_month_first(spark):
    rows = [("03/04/2024",), ("13/04/2024",), ("2024-04-03",), ("04-13-2024",), ("31/02/2024",),
            ("2024-4-3",), ("junk",), ("",), (None,), ("03/04-2024",)]
    df = spark.createDataFrame(rows, "d string")
    got = df.select(parse_mixed_date("d", True).alias("nav"),
                    parse_mixed_date("d", False).alias("txn")).collect()
    nav = [r.nav for r in got]
    txn = [r.txn for r in got]
    assert nav == [D(2024, 4, 3), D(2024, 4, 13), D(2024, 4, 3), D(2024, 4, 13), None,
                   None, None, None, None, None]
    assert txn == [D(2024, 3, 4), D(2024, 4, 13), D(2024, 4, 3), D(2024, 4, 13), None,
                   None, None, None, None, None]


def test_plain_decimal(spark):
    rows = [("12.5",), ("-3",), ("1e3",), ("+0.5",), ("N/A",), ("--",), ("NaN",), ("12%",),
            ("1,200",), ("",), (None,), (" 5",)]
    got = [r.v for r in spark.createDataFrame(rows, "s string")
           .select(parse_plain_decimal("s").alias("v")).collect()]
    assert got == [12.5, -3.0, 1000.0, 0.5, None, None, None, None, None, None, None, None]


def test_invalid_first_duplicate_yields_to_valid_second(spark):
    # Friday -1, Friday 10, Friday 11, Monday 12, in file order.
    rows = [(1, "2024-01-05", -1.0, 1), (1, "2024-01-05", 10.0, 2), (1, "2024-01-05", 11.0, 3),
            (1, "2024-01-08", 12.0, 4)]
    raw = spark.createDataFrame(rows, "amfi_code bigint, date string, nav double, line_no bigint")
    got = cleaning.clean_nav_history(raw).orderBy("date").collect()
    assert [(r.date, r.nav) for r in got] == [
        (D(2024, 1, 5), 10.0), (D(2024, 1, 6), 10.0), (D(2024, 1, 7), 10.0), (D(2024, 1, 8), 12.0)]


def test_nav_cleaning_drops_bad_values_and_is_idempotent(spark):
    rows = [(7, "2024-01-01", 5.0, 1), (7, "02/01/2024", float("nan"), 2), (7, "03-01-2024", 0.0, 3),
            (7, "04/01/2024", None, 4), (7, "junk", 9.0, 5), (7, "2024-01-05", 6.0, 6),
            (8, "2024-01-03", 2.0, 7), (7, "2024-01-01", 5.5, 8)]
    raw = spark.createDataFrame(rows, "amfi_code bigint, date string, nav double, line_no bigint")
    clean = cleaning.clean_nav_history(raw)
    got = sorted((r.amfi_code, r.date, r.nav) for r in clean.collect())
    assert got == [(7, D(2024, 1, 1), 5.0), (7, D(2024, 1, 2), 5.0), (7, D(2024, 1, 3), 5.0),
                   (7, D(2024, 1, 4), 5.0), (7, D(2024, 1, 5), 6.0), (8, D(2024, 1, 3), 2.0)]
    rejects = cleaning.nav_date_rejects(raw).collect()
    assert [r.line_no for r in rejects] == [5]
    again = clean.select("amfi_code", F.date_format("date", "yyyy-MM-dd").alias("date"), "nav",
                         F.lit(1).cast("bigint").alias("line_no"))
    assert sorted(cleaning.clean_nav_history(again).collect()) == sorted(clean.collect())


def test_transaction_labels_and_numbering(spark):
    # Made-up log rows for the test.
    rows = [("INV1", "2024-01-02", 1, " sip ", 100.0, " verified", 10),
            ("INV1", "01/02/2024", 1, "switch", 50.0, "verified", 11),
            ("INV2", "2024-01-03", None, None, 70.0, None, 12),
            ("INV2", "2024-01-03", 2, "Sip\t", 0.0, "PENDING", 13),
            ("INV3", "bad", 2, "LUMPSUM", 10.0, "REJECTED", 14),
            ("INV3", "2024-01-04", 2, "redemption", float("nan"), "pending", 15),
            ("INV3", "2024-01-05", 2, "Redemption\t", 5.0, "pending", 16),
            ("INV3", "2024-01-05", 2, "Redemption\t", 5.0, "pending", 17)]
    raw = spark.createDataFrame(rows, "investor_id string, transaction_date string, amfi_code bigint, "
                                      "transaction_type string, amount_inr double, kyc_status string, "
                                      "line_no bigint")
    for c in ["state", "city", "city_tier", "age_group", "gender", "payment_mode"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("annual_income_lakh", F.lit(None).cast("double"))
    got = cleaning.clean_transactions(raw).orderBy("transaction_id").collect()
    assert [r.transaction_id for r in got] == [1, 2, 3, 4, 5]
    assert [r.transaction_type for r in got] == ["SIP", "OTHER", "OTHER", "REDEMPTION", "REDEMPTION"]
    assert [r.kyc_status for r in got] == ["UNKNOWN", "VERIFIED", "UNKNOWN", "PENDING", "PENDING"]
    assert got[1].transaction_date == D(2024, 1, 2)
    assert cleaning.transaction_date_rejects(raw).count() == 1


def test_numbering_across_many_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 7).alias("line_no")).repartition(7)
    out = cleaning.number_rows(df, "line_no", "n", rows_per_bucket=97).collect()
    pairs = sorted((r.line_no, r.n) for r in out)
    assert [n for _, n in pairs] == list(range(1, 5001))


def test_numbering_deals_rows_evenly_to_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        numbered = cleaning.number_rows(spark.range(1_000_000), "id", "n")
        counts = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(counts) == 1_000_000 and max(counts) < 300_000


def test_performance_sheet_cleaning_and_anomalies(spark):
    rows = [(1, "12.5", "2,500", "N/A", "1000", 0.05), (1, "--", "15%", "-150", "-100", 3.0),
            (2, None, "NaN", "8", "", None)]
    raw = spark.createDataFrame(rows, "amfi_code bigint, return_1yr_pct string, return_3yr_pct string, "
                                      "return_5yr_pct string, benchmark_3yr_pct string, "
                                      "expense_ratio_pct double")
    for c in ["scheme_name", "fund_house", "category", "plan"]:
        raw = raw.withColumn(c, F.lit("x"))
    clean = cleaning.clean_scheme_performance(raw).collect()
    assert len(clean) == 3
    by_return_1y = {(r.amfi_code, r.return_1yr_pct): r.expense_ratio_pct for r in clean}
    assert by_return_1y == {(1, 12.5): 0.1, (1, None): 2.5, (2, None): None}
    assert "scheme_name" not in cleaning.clean_scheme_performance(raw).columns
    bad = cleaning.return_anomalies(raw).collect()
    flagged = sorted((r.amfi_code, r.column_name, r.raw_value) for r in bad)
    assert (1, "return_5yr_pct", "-150") in flagged
    assert (1, "benchmark_3yr_pct", "1000") not in flagged
    assert (1, "benchmark_3yr_pct", "-100") not in flagged
    assert (2, "return_1yr_pct", None) in flagged
    assert all(r.value is None or r.value > 1000 or r.value < -100 for r in bad)
    assert not any(isinstance(r.value, float) and math.isnan(r.value) for r in bad)
