"""Investor jobs on small hand-built logs with known answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.operators import distributions, investors, recommend

D = dt.date
TXN = ("investor_id string, transaction_date date, amfi_code bigint, transaction_type string, "
       "amount_inr double, kyc_status string, line_no bigint, state string, age_group string")


def txn(spark, rows):
    full = [r + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, TXN)


def test_cohort_totals_include_redemptions(spark):
    # Made-up log rows for the test.
    df = txn(spark, [("INV1", D(2020, 5, 1), 1, "SIP", 100.0, "VERIFIED", 1),
                     ("INV1", D(2021, 1, 1), 2, "REDEMPTION", 40.0, "VERIFIED", 2)])
    funds = spark.createDataFrame([(1, "Fund one"), (2, "Fund two")],
                                  "amfi_code bigint, scheme_name string")
    row = investors.investor_cohorts(df, funds).first()
    assert (row.cohort_year, row.investor_count, row.total_invested, row.avg_sip_amount) == \
        (2020, 1, 140.0, 100.0)
    assert (row.top_fund_code, row.top_fund) == (1, "Fund one")


def test_month_index_counts_calendar_months(spark):
    df = txn(spark, [("INV1", D(2024, 1, 31), 1, "SIP", 1.0, "VERIFIED", 1),
                     ("INV1", D(2024, 2, 1), 1, "SIP", 1.0, "VERIFIED", 2),
                     ("INV2", D(2024, 1, 5), 1, "SIP", 1.0, "VERIFIED", 3)])
    got = sorted((r.month_index, r.investors, r.retention)
                 for r in investors.cohort_retention(df).collect())
    assert got == [(0, 2, 1.0), (1, 1, 0.5)]


def test_sip_continuity_boundaries(spark):
    rows = []
    line = 0
    for inv, n, gap in [("FIVE", 5, 30), ("HEALTHY", 6, 35), ("RISK", 6, 36)]:
        for i in range(n):
            line += 1
            rows.append((inv, D(2023, 1, 1) + dt.timedelta(days=gap * i), 1, "SIP", 10.0,
                         "VERIFIED", line))
    got = {r.investor_id: r.status for r in investors.sip_continuity(txn(spark, rows)).collect()}
    assert got == {"HEALTHY": "healthy", "RISK": "at-risk"}
    rate = investors.sip_continuity_rate(investors.sip_continuity(txn(spark, rows))).first()
    assert (rate.eligible, rate.healthy, rate.at_risk, rate.rate_pct) == (2, 1, 1, 50.0)
    empty = investors.sip_continuity_rate(investors.sip_continuity(txn(spark, rows[:5]))).first()
    assert (empty.eligible, empty.rate_pct) == (0, 0.0)


def test_history_recommendation_skips_traded_funds(spark):
    funds = spark.createDataFrame(
        [(1, "Equity", "E1", 0.5), (2, "Equity", "E2", 0.1), (3, "Debt", "D3", 0.2),
         (4, "Equity", "E4", None), (5, "Equity", "E5", 0.3), (6, "Equity", "E6", 0.3)],
        "amfi_code bigint, category string, scheme_name string, expense_ratio_pct double")
    df = txn(spark, [("ALL", D(2024, 1, 1), c, "SIP", 10.0, "VERIFIED", i)
                     for i, c in enumerate([1, 2, 4, 5, 6])]
             + [("ONE", D(2024, 1, 1), 2, "SIP", 10.0, "VERIFIED", 9),
                ("ONE", D(2024, 1, 2), 3, "SIP", 5.0, "VERIFIED", 10),
                ("NONE", D(2024, 1, 1), 99, "SIP", 10.0, "VERIFIED", 11)])
    got = sorted((r.investor_id, r.rank, r.amfi_code)
                 for r in recommend.recommend_by_history(df, funds).collect())
    assert got == [("ONE", 1, 5), ("ONE", 2, 6), ("ONE", 3, 1)]


def test_risk_recommendation_by_appetite(spark):
    sharpes = spark.createDataFrame(
        [(1, 2.0, "A", "Low"), (2, 1.0, "B", "Moderately Low"), (3, None, "C", "Low"),
         (4, 3.0, "D", "Very High"), (5, 0.5, "E", "Moderately High")],
        "amfi_code bigint, sharpe_ratio double, scheme_name string, risk_category string")
    table = recommend.appetite_table(spark)
    low = recommend.recommend_by_risk(sharpes, table, " low ").collect()
    assert [(r.appetite, r.rank, r.amfi_code) for r in low] == [("Low", 1, 1), ("Low", 2, 2)]
    assert recommend.recommend_by_risk(sharpes, table, "reckless").count() == 0


def test_latest_kyc_and_profile(spark):
    df = txn(spark, [("INV1", D(2024, 1, 1), 1, "SIP", 10.0, "PENDING", 1),
                     ("INV1", D(2024, 2, 1), 2, "LUMPSUM", 5.0, "VERIFIED", 2),
                     ("INV1", D(2024, 2, 1), None, "OTHER", 1.0, "REJECTED", 3)])
    row = investors.investor_profile(df).first()
    assert row.latest_kyc == "REJECTED"
    assert (row.txn_count, row.funds, row.sip_amount, row.redemption_amount) == (3, 2, 10.0, 0.0)
    assert row.sip_status is None


def test_approximate_distinct_within_bound(spark):
    rows = [(f"INV{i % 900}", D(2024, 1, 1), 1, "SIP", 1.0, "VERIFIED", i, "S" if i % 3 else None)
            for i in range(3000)]
    got = {(r.state, r.year): r for r in investors.investors_by_state_approx(txn(spark, rows)).collect()}
    exact_s = len({i % 900 for i in range(3000) if i % 3})
    assert abs(got[("S", 2024)].investors - exact_s) <= 0.05 * exact_s
    assert got[(None, 2024)].txn_count == 1000


def test_approximate_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(9)
    amounts = rng.integers(100, 100000, 5000).astype(float)
    rows = [("X", D(2024, 1, 1), 1, "SIP", float(a), "VERIFIED", i, "S", "25-35")
            for i, a in enumerate(amounts)]
    row = distributions.sip_amount_quantiles_approx(txn(spark, rows)).first()
    ordered = np.sort(amounts)
    n = len(ordered)
    for p, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)]:
        ranks = np.where(ordered == value)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n
    assert row.n == n


def test_box_stats_whiskers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = txn(spark, [("X", D(2024, 1, 1), 1, "SIP", v, "VERIFIED", i, None, "25-35")
                     for i, v in enumerate(values)]
             + [("Y", D(2024, 1, 1), 1, "SIP", 7.0, "VERIFIED", 99, None, None)])
    row = distributions.sip_amount_box_stats(df, investors.AGE_GROUPS).first()
    q1, q3 = np.percentile(values, [25, 75])
    assert (row.q1, row.q3) == (pytest.approx(q1), pytest.approx(q3))
    assert (row.whisker_lo, row.whisker_hi, row.outliers) == (1.0, 5.0, 1)
    assert row.p95_all == pytest.approx(np.percentile(values + [7.0], 95))


def test_demographic_share_sums_to_100(spark):
    df = txn(spark, [("X", D(2024, 1, 1), 1, "SIP", 1.0, "VERIFIED", i, None,
                      ["18-25", "25-35", None][i % 3]) for i in range(30)])
    df = df.withColumn("gender", F.when(F.col("line_no") % 2 == 0, "M"))
    got = distributions.share_by_dimensions(df, ["age_group", "gender"]).collect()
    for dim in ["age_group", "gender"]:
        assert sum(r.pct for r in got if r.dimension == dim) == pytest.approx(100.0)
