"""Return and risk metrics on small hand-built series with known answers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.operators import distributions, metrics, portfolio, series

D = dt.date


def nav_frame(spark, rows):
    return spark.createDataFrame(rows, "amfi_code bigint, date date, nav double")


def levels_frame(spark, rows):
    return spark.createDataFrame(rows, "index_name string, date date, close_value double")


def daily(start, values, code=1):
    return [(code, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]


def test_moments_of_known_values(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 9.0, 20.0]], "r double")
    row = distributions.return_moments(df).first()
    assert row.skewness == pytest.approx(0.999603, abs=1e-6)
    assert row.kurtosis == pytest.approx(-0.526142, abs=1e-6)
    assert row.std == pytest.approx(np.std([1, 2, 4, 9, 20]))


def test_drawdown_earliest_worst_date(spark):
    nav = nav_frame(spark, daily(D(2024, 1, 1), [100, 120, 90, 90, 130]))
    lv = levels_frame(spark, [("NIFTY50", D(2024, 1, 1), 1.0)])
    row = metrics.alpha_beta_report(nav, lv).first()
    assert row.max_drawdown == pytest.approx(-0.25)
    assert row.worst_dd_date == D(2024, 1, 3)


def test_constant_nav_gives_null_ratios(spark):
    nav = nav_frame(spark, daily(D(2024, 1, 1), [10] * 30))
    lv = levels_frame(spark, [("NIFTY50", D(2024, 1, 1) + dt.timedelta(days=i), 100.0 + i)
                              for i in range(30)])
    row = metrics.fund_risk_profile(nav, lv).first()
    assert row.sharpe is None and row.sortino is None
    assert row.ann_volatility == 0.0


def test_sortino_uses_spread_of_losses(spark):
    navs = [100.0]
    for r in [-0.01, -0.03, 0.05, 0.03]:
        navs.append(navs[-1] * (1 + r))
    nav = nav_frame(spark, daily(D(2024, 1, 1), navs))
    lv = levels_frame(spark, [("NIFTY50", D(2024, 1, 1), 1.0)])
    row = metrics.fund_risk_profile(nav, lv).first()
    assert row.sortino == pytest.approx(10.935439, rel=1e-5)


def test_regression_needs_more_than_100_pairs(spark):
    rng = np.random.default_rng(3)
    for n_pairs, expect in [(100, None), (101, 2.0)]:
        b = rng.normal(0, 0.01, n_pairs)
        r = 0.001 + 2 * b
        closes = [100.0]
        for x in b:
            closes.append(float(closes[-1] * (1 + x)))
        navs = [50.0]
        for x in r:
            navs.append(float(navs[-1] * (1 + x)))
        start = D(2020, 1, 1)
        nav = nav_frame(spark, daily(start, navs))
        lv = levels_frame(spark, [("NIFTY50", start + dt.timedelta(days=i), c)
                                  for i, c in enumerate(closes)])
        row = metrics.fund_risk_profile(nav, lv).first()
        if expect is None:
            assert row.beta is None and row.alpha is None
        else:
            assert row.beta == pytest.approx(2.0, rel=1e-9)
            assert row.alpha == pytest.approx(0.252, rel=1e-9)


def test_benchmark_prefers_first_listed_index_with_rows(spark):
    lv = levels_frame(spark, [("NIFTY100", D(2024, 1, 1), 1.0), ("NIFTY100", D(2024, 1, 2), 2.0),
                              ("NIFTY50", D(2024, 1, 1), 10.0), ("NIFTY50", D(2024, 1, 2), 11.0),
                              ("NIFTY50", D(2024, 1, 2), 11.0), ("NIFTY50", D(2024, 1, 3), None)])
    got = series.benchmark_returns(lv).collect()
    assert [(r.date, round(r.b, 9)) for r in got] == [(D(2024, 1, 2), 0.1)]


def test_trailing_growth_uses_nominal_years(spark):
    nav = nav_frame(spark, [(1, D(2022, 1, 1), 100.0), (1, D(2024, 1, 1), 121.0)])
    lv = levels_frame(spark, [("NIFTY50", D(2022, 1, 1), 1.0)])
    row = metrics.fund_risk_profile(nav, lv).first()
    assert row.cagr_3y == pytest.approx(1.21 ** (1 / 3) - 1)
    assert row.cagr_5y == pytest.approx(1.21 ** (1 / 5) - 1)


def test_strict_growth_needs_coverage(spark):
    panel = nav_frame(spark, [(1, D(2022, 1, 1), 100.0), (1, D(2024, 1, 1), 121.0)])
    lv = levels_frame(spark, [("NIFTY50", D(2022, 1, 1), 1.0)])
    row = metrics.strict_risk_profile(panel, lv).first()
    years = (D(2024, 1, 1) - D(2022, 1, 1)).days / 365.25
    assert row.cagr_3y is None
    assert row.cagr_1y is None
    assert row.cagr_5y is None
    assert years < 2.7


def test_panel_fill_carries_forward_never_backward(spark):
    rows = (daily(D(2024, 1, 1), [1, 2], code=1) + daily(D(2024, 1, 1), [5, 6, 7, 8], code=2)
            + daily(D(2024, 1, 3), [9, 10], code=3))
    got = sorted((r.amfi_code, r.date.day, r.nav)
                 for r in series.fill_panel(nav_frame(spark, rows)).collect())
    assert got == [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 2.0), (1, 4, 2.0),
                   (2, 1, 5.0), (2, 2, 6.0), (2, 3, 7.0), (2, 4, 8.0),
                   (3, 3, 9.0), (3, 4, 10.0)]


def test_rolling_sharpe_waits_for_full_window(spark):
    navs = [100.0 * (1.001 ** i) * (1 + 0.01 * ((-1) ** i)) for i in range(92)]
    rets = series.daily_returns(nav_frame(spark, daily(D(2024, 1, 1), navs)))
    got = series.rolling_sharpe(rets).orderBy("date").collect()
    assert len(got) == 91
    assert all(r.rolling_sharpe is None for r in got[:89])
    assert got[89].rolling_sharpe is not None and got[90].rolling_sharpe is not None


def test_var_and_cvar(spark):
    df = spark.createDataFrame([(1, v) for v in [-0.10, -0.05, 0.0, 0.05, 0.10]],
                               "amfi_code bigint, r double")
    row = metrics.var_cvar(df).first()
    assert row.var_95 == pytest.approx(-0.09)
    assert row.cvar_95 == pytest.approx(-0.10)


def test_sector_hhi_not_renormalised(spark):
    holdings = spark.createDataFrame(
        [(1, "A", "Banks", 30.0, D(2025, 3, 31)), (1, "B", "Banks", 20.0, D(2025, 3, 31)),
         (1, "C", "IT", 50.0, D(2025, 3, 31)), (1, "D", None, None, D(2025, 3, 31)),
         (2, "E", "IT", 60.0, D(2025, 3, 31))],
        "amfi_code bigint, stock_symbol string, sector string, weight_pct double, portfolio_date date")
    funds = spark.createDataFrame([(1, "Equity", "F1"), (2, "Debt", "F2")],
                                  "amfi_code bigint, category string, scheme_name string")
    got = portfolio.sector_concentration(holdings, funds).collect()
    assert len(got) == 1 and got[0].hhi == pytest.approx(0.5)


def test_portfolio_arithmetic(spark):
    cov = spark.createDataFrame(
        [(1, 1, 1, 0.04, 0.1), (1, 1, 2, 0.0, 0.1), (1, 2, 1, 0.0, 0.2), (1, 2, 2, 0.09, 0.2)],
        "basket int, fund_a bigint, fund_b bigint, cov double, mean_a double")
    row = portfolio.portfolio_performance(cov, size=2).first()
    assert row.portfolio_return == pytest.approx(0.15)
    assert row.portfolio_volatility == pytest.approx(0.180278, abs=1e-6)
    assert row.sharpe == pytest.approx(0.443760, abs=1e-6)


def test_histogram_constant_input_single_bin(spark):
    df = spark.createDataFrame([(0.01,)] * 4, "r double")
    got = distributions.return_histogram(spark, df).orderBy("bin").collect()
    assert len(got) == 100
    assert [r.n for r in got if r.n] == [4] and got[0].n == 4


def test_density_matches_numpy(spark):
    values = np.random.default_rng(1).normal(0, 0.01, 500)
    df = spark.createDataFrame([(float(v),) for v in values], "r double").repartition(3)
    got = distributions.return_density(df, points=20).orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 20)
    expect = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(1) / (
        len(values) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in got], expect, rtol=1e-9)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.exponential(1000, 777), 0)
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 5.0)], "g string, v double")
    got = {r.g: r for r in distributions.exact_quantiles(
        df, ["g"], "v", {"q1": 0.25, "p95": 0.95}).collect()}
    assert got["a"].q1 == pytest.approx(np.percentile(values, 25))
    assert got["a"].p95 == pytest.approx(np.percentile(values, 95))
    assert got["b"].q1 == 5.0 and got["b"].n == 1


def test_exact_quantiles_across_value_ranges(spark):
    # Few value ranges, so each group's sorted values span several window partitions;
    # a null group is a group of its own and null values are not counted.
    rng = np.random.default_rng(8)
    values = np.round(rng.normal(50, 20, 1500), 1)
    rows = [(None, float(v)) for v in values] + [(None, None), ("c", 2.0), ("c", 2.0), ("c", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    probs = {"p05": 0.05, "q1": 0.25, "median": 0.5, "p95": 0.95, "top": 1.0}
    got = {r.g: r for r in distributions.exact_quantiles(df, ["g"], "v", probs, buckets=4).collect()}
    assert got[None].n == len(values)
    for name, p in probs.items():
        assert getattr(got[None], name) == pytest.approx(np.percentile(values, 100 * p))
        assert getattr(got["c"], name) == pytest.approx(np.percentile([2.0, 2.0, 9.0], 100 * p))
