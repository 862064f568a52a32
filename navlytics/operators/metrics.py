"""Per-fund return and risk metrics.

Each metric is a ``Column`` expression over a fund's daily rows, so any
selection of them runs in one ``groupBy('amfi_code').agg(...)`` after one
window pass (return, running peak) over each fund.  The benchmark side is one
row per trading date of one index, a table bounded by the calendar, and is
broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlytics.operators.series import (BENCHMARK_PREFERENCE, BROAD_INDEX, TRADING_DAYS,
                                        benchmark_returns, daily_returns, index_levels,
                                        index_returns, preferred_index, returns_and_drawdown, with_benchmark)
from navlytics.session import materialize

RF_STANDARD = 0.065   # annual risk-free rate of the scorecard profiles
RF_SUMMARY = 0.07     # annual risk-free rate of the summary and portfolio reports
MIN_REGRESSION_PAIRS = 101
CAGR_YEARS = (1, 3, 5)
SQRT_DAYS = math.sqrt(TRADING_DAYS)

PROFILE_COLUMNS = ["amfi_code", "cagr_full", "cagr_1y", "cagr_3y", "cagr_5y",
                   "ann_return", "ann_volatility", "sharpe", "sortino", "alpha",
                   "beta", "max_drawdown", "worst_dd_date"]


def global_last_date(nav: DataFrame) -> Column:
    """The last NAV date over all funds, as a scalar subquery."""
    return nav.agg(F.max("date")).scalar()


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _worst_drawdown() -> Column:
    """Least drawdown and the earliest date it occurs, as a struct."""
    return F.min(F.struct(F.col("drawdown"), F.col("date")))


def fund_risk_profile(nav: DataFrame, levels: DataFrame, rf: float = RF_STANDARD,
                      prefer: list[str] = BENCHMARK_PREFERENCE, last: Column | None = None) -> DataFrame:
    """Whole-history growth, return, risk and regression metrics per fund.

    ``last`` is the last NAV date of all funds, where the caller has a cheaper way to it.

    One window pass (return, running peak), one broadcast join to the
    benchmark's returns and one aggregate.  Trailing growth rates start N
    calendar years before the global last NAV date.
    """
    bench = benchmark_returns(levels, prefer)
    rows = (with_benchmark(returns_and_drawdown(nav), bench)
            .withColumn("global_last", global_last_date(nav) if last is None else last))
    return profile_rows(rows, ["amfi_code"], rf)


def profile_rows(rows: DataFrame, keys: list[str], rf: float = RF_STANDARD) -> DataFrame:
    """The metrics of each fund and further ``keys``, from daily rows with return, drawdown and benchmark.

    ``global_last`` is the date from which trailing growth rates look back.  Only
    ``worst_dd_date`` needs rows sorted by ``keys``; callers that leave it out save the sort.
    """
    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("nav", "date").alias("_first"),
        F.max_by("nav", "date").alias("_last"),
        F.datediff(F.max("date"), F.min("date")).alias("_days"),
        F.avg("r").alias("_mean"),
        F.stddev_samp("r").alias("_sd"),
        F.stddev_samp(F.when(F.col("r") < 0, F.col("r"))).alias("_sd_down"),
        F.regr_slope("r", "b").alias("_slope"),
        F.regr_intercept("r", "b").alias("_intercept"),
        F.regr_count("r", "b").alias("_pairs"),
        F.min("drawdown").alias("_least"),
        _worst_drawdown().alias("_dd"),
    ]
    for n in CAGR_YEARS:
        start = F.add_months(F.col("global_last"), -12 * n)
        aggs.append(F.min_by("nav", F.when(F.col("date") >= start, F.col("date"))).alias(f"_first_{n}"))
    per_fund = rows.groupBy(*keys).agg(*aggs).filter(F.col("_rows") >= 2)
    ann_return = F.col("_mean") * TRADING_DAYS
    vol = F.col("_sd") * SQRT_DAYS
    down = F.col("_sd_down") * SQRT_DAYS
    enough = F.col("_pairs") >= MIN_REGRESSION_PAIRS
    out = {
        "cagr_full": F.when(F.col("_days") > 0,
                            F.pow(F.col("_last") / F.col("_first"), 365.25 / F.col("_days")) - 1),
        **{f"cagr_{n}y": F.pow(F.col("_last") / F.col(f"_first_{n}"), 1.0 / n) - 1
           for n in CAGR_YEARS},
        "ann_return": ann_return,
        "ann_volatility": vol,
        "sharpe": _ratio(ann_return - rf, vol),
        "sortino": _ratio(ann_return - rf, down),
        "alpha": F.when(enough, F.col("_intercept") * TRADING_DAYS),
        "beta": F.when(enough, F.col("_slope")),
        "max_drawdown": F.col("_least"),
        "worst_dd_date": F.col("_dd.date"),
    }
    return per_fund.select(*keys, *[v.alias(k) for k, v in out.items()])


def alpha_beta_report(nav: DataFrame, levels: DataFrame) -> DataFrame:
    """Regression alpha and beta with maximum drawdown and its date, per fund."""
    return fund_risk_profile(nav, levels).select(
        "amfi_code", "alpha", "beta", "max_drawdown", "worst_dd_date")


def strict_risk_profile(panel: DataFrame, levels: DataFrame, rf: float = RF_STANDARD,
                        min_returns: int = TRADING_DAYS, coverage: float = 0.9,
                        prefer: list[str] = BENCHMARK_PREFERENCE) -> DataFrame:
    """Metrics of the strict profile over a forward-filled panel.

    Growth rates run from each fund's last date minus N years to that date,
    annualised by the actual span, and are null when the span is under
    ``coverage * N`` years.  Ratios need ``min_returns`` returns.
    """
    bench = benchmark_returns(levels, prefer)
    whole = Window.partitionBy("amfi_code")
    rows = (with_benchmark(returns_and_drawdown(panel), bench)
            .withColumn("_fund_last", F.max("date").over(whole)))
    aggs = [
        F.count("r").alias("_n"),
        F.max_by("nav", "date").alias("_last"),
        F.avg("r").alias("_mean"),
        F.stddev_samp("r").alias("_sd"),
        F.stddev_samp(F.when(F.col("r") < 0, F.col("r"))).alias("_sd_down"),
        F.regr_slope("r", "b").alias("_slope"),
        F.regr_intercept("r", "b").alias("_intercept"),
        F.regr_count("r", "b").alias("_pairs"),
        _worst_drawdown().alias("_dd"),
        F.max("date").alias("_last_date"),
    ]
    for n in CAGR_YEARS:
        in_range = F.col("date") >= F.add_months(F.col("_fund_last"), -12 * n)
        aggs.append(F.min_by("nav", F.when(in_range, F.col("date"))).alias(f"_first_{n}"))
        aggs.append(F.min(F.when(in_range, F.col("date"))).alias(f"_start_{n}"))
    per_fund = rows.groupBy("amfi_code").agg(*aggs)
    ann_return = F.col("_mean") * TRADING_DAYS
    vol = F.col("_sd") * SQRT_DAYS
    down = F.col("_sd_down") * SQRT_DAYS
    enough_returns = F.col("_n") >= min_returns
    enough_pairs = F.col("_pairs") >= MIN_REGRESSION_PAIRS
    out = {}
    for n in CAGR_YEARS:
        years = F.datediff("_last_date", f"_start_{n}") / 365.25
        out[f"cagr_{n}y"] = F.when(
            (years >= coverage * n) & (years > 0),
            F.pow(F.col("_last") / F.col(f"_first_{n}"), 1.0 / years) - 1)
    out.update({
        "sharpe": F.when(enough_returns, _ratio(ann_return - rf, vol)),
        "sortino": F.when(enough_returns, _ratio(ann_return - rf, down)),
        "alpha": F.when(enough_pairs, F.col("_intercept") * TRADING_DAYS),
        "beta": F.when(enough_pairs, F.col("_slope")),
        "max_drawdown": F.col("_dd.drawdown"),
        "worst_dd_date": F.col("_dd.date"),
    })
    return per_fund.select("amfi_code", *[v.alias(k) for k, v in out.items()])


def fund_returns(nav: DataFrame) -> DataFrame:
    """Daily returns per fund, first rows (no return) dropped."""
    return daily_returns(nav).filter(F.col("r").isNotNull()).select("amfi_code", "date", "r")


def sharpe_zero_rate(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """Annual return over annual volatility (no risk-free rate), with name and risk."""
    per_fund = fund_returns(nav).groupBy("amfi_code").agg(
        F.avg("r").alias("_mean"), F.stddev_samp("r").alias("_sd"))
    sharpe = _ratio(F.col("_mean") * TRADING_DAYS, F.col("_sd") * SQRT_DAYS)
    names = funds.select("amfi_code", "scheme_name", "risk_category")
    return (per_fund.join(names, "amfi_code")
            .select("amfi_code", sharpe.alias("sharpe_ratio"), "scheme_name", "risk_category"))


def var_cvar(returns: DataFrame, level: float = 0.95) -> DataFrame:
    """Exact historical VaR (interpolated percentile) and CVaR per fund.

    The percentile is evaluated as a window aggregate over each fund, so the
    CVaR pass reuses the same partitioning: one shuffle, no join back.
    """
    whole = Window.partitionBy("amfi_code")
    q = 1.0 - level
    with_var = returns.withColumn("_var", F.percentile("r", q).over(whole))
    return with_var.groupBy("amfi_code").agg(
        F.first("_var").alias("var_95"),
        F.avg(F.when(F.col("r") <= F.col("_var"), F.col("r"))).alias("cvar_95"))


def var_cvar_report(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """VaR and CVaR with fund names, most negative VaR first."""
    names = funds.select(F.col("amfi_code"), F.col("scheme_name").alias("fund_name"))
    return (var_cvar(fund_returns(nav)).join(names, "amfi_code")
            .select(F.col("amfi_code").alias("fund_id"), "fund_name", "var_95", "cvar_95")
            .orderBy(F.col("var_95").asc(), F.col("fund_id").asc()))


def historical_var_approx(nav: DataFrame, level: float = 0.95,
                          accuracy: int = 10000) -> DataFrame:
    """VaR from an approximate percentile (bounded memory per fund) plus exact CVaR.

    ``percentile_approx`` keeps a fixed-size summary per group whatever the
    history length; the rank error is at most ``n / accuracy``.
    """
    whole = Window.partitionBy("amfi_code")
    q = 1.0 - level
    rets = fund_returns(nav).withColumn(
        "_var", F.percentile_approx("r", q, accuracy).over(whole))
    return rets.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_var").alias("var_95"),
        F.avg(F.when(F.col("r") <= F.col("_var"), F.col("r"))).alias("cvar_95"))


def performance_summary(nav: DataFrame, levels: DataFrame, funds: DataFrame,
                        rf: float = RF_SUMMARY) -> DataFrame:
    """Row-count growth rate, volatility, Sharpe, covariance beta and VaR per fund."""
    bench = benchmark_returns(levels, [BROAD_INDEX])
    whole = Window.partitionBy("amfi_code")
    rows = (with_benchmark(daily_returns(nav), bench)
            .withColumn("_var", F.percentile("r", 0.05).over(whole)))
    per_fund = rows.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("r").alias("_n"),
        F.min_by("nav", "date").alias("_first"),
        F.max_by("nav", "date").alias("_last"),
        F.stddev_samp("r").alias("_sd"),
        F.covar_samp(F.when(F.col("b").isNotNull(), F.col("r")),
                     F.when(F.col("r").isNotNull(), F.col("b"))).alias("_cov"),
        F.var_samp(F.when(F.col("r").isNotNull(), F.col("b"))).alias("_var_b"),
        F.count(F.when(F.col("r").isNotNull() & F.col("b").isNotNull(), 1)).alias("_pairs"),
        F.first("_var").alias("historical_var_95"))
    cagr = F.when(F.col("_first") > 0,
                  F.pow(F.col("_last") / F.col("_first"), TRADING_DAYS / F.col("_rows")) - 1)
    vol = F.col("_sd") * SQRT_DAYS
    names = funds.select("amfi_code", "scheme_name", "category", "sub_category")
    return (per_fund.filter(F.col("_n") >= 2).join(names, "amfi_code")
            .select("amfi_code", "scheme_name", "category", "sub_category",
                    cagr.alias("cagr"), vol.alias("annualized_volatility"),
                    _ratio(cagr - rf, vol).alias("sharpe_ratio"),
                    F.when((F.col("_pairs") >= 2) & (F.col("_var_b") > 0),
                           F.col("_cov") / F.col("_var_b")).alias("beta"),
                    "historical_var_95"))


def tracking_error(nav: DataFrame, levels: DataFrame, years: int = 3,
                   names: list[str] = BENCHMARK_PREFERENCE,
                   last: Column | None = None) -> DataFrame:
    """sqrt(252) * sd(r - b) per fund and index over the trailing range.

    Fund returns come from the whole history and are then cut to the range;
    index closes are cut first and differenced after.
    """
    last = global_last_date(nav) if last is None else last
    start = F.add_months(last, -12 * years)
    rets = fund_returns(nav).filter(F.col("date").between(start, last))
    idx = index_levels(levels, names).filter(F.col("date").between(start, last))
    idx_r = index_returns(idx).filter(F.col("b").isNotNull()).select("index_name", "date", "b")
    paired = rets.join(F.broadcast(idx_r), "date")
    return (paired.groupBy("amfi_code", "index_name")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.stddev_samp(F.col("r") - F.col("b")).alias("_sd"))
            .filter(F.col("_n") >= 2)
            .select("amfi_code", "index_name", (F.col("_sd") * SQRT_DAYS).alias("tracking_error")))


def rolling_returns(nav: DataFrame, horizons: tuple[int, ...] = CAGR_YEARS) -> DataFrame:
    """What every possible holding period of N years earned, summed up per fund and N.

    ``nav`` has no gaps, so the day N calendar years later is one of two or three rows
    further on (leap days decide which), and no join is needed.  29 February leads to 28
    February where that year has no 29th.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    rows = nav
    for n in horizons:
        end = F.add_months("date", 12 * n)
        later = [F.when(F.lead("date", days).over(w) == end, F.lead("nav", days).over(w))
                 for days in range(365 * n, 365 * n + n // 4 + 2)]
        rows = rows.withColumn(f"_grown_{n}", F.coalesce(*later) / F.col("nav"))
    aggs = []
    for n in horizons:
        grown = F.col(f"_grown_{n}")
        earned = F.pow(grown, 1.0 / n) - 1
        aggs.append(F.struct(
            F.lit(n).alias("years"), F.count(grown).alias("periods"), F.min(earned).alias("worst"),
            F.percentile(earned, F.lit(0.5)).alias("median"), F.avg(earned).alias("mean"), F.max(earned).alias("best"),
            F.avg((grown < 1).cast("double")).alias("loss_share")))
    return (rows.groupBy("amfi_code").agg(F.array(*aggs).alias("_found")).select("amfi_code", F.inline("_found"))
            .filter(F.col("periods") > 0))


def hedged_returns(nav: DataFrame, levels: DataFrame, months: int = 12,
                   prefer: list[str] = BENCHMARK_PREFERENCE) -> DataFrame:
    """Each fund's monthly return with its beta's worth of the market index sold against it.

    A month's beta is fitted on the ``months`` before it.  Each month keeps the sums that a
    regression needs, so moving on by a month adds up a few rows instead of a year of days.
    """
    index = materialize(preferred_index(levels, prefer))
    moves = index_returns(index).filter(F.col("b").isNotNull()).select("date", "b")
    month = F.trunc("date", "month")
    number = (12 * F.year("month") + F.month("month")).alias("number")
    closes = index.groupBy(month.alias("month")).agg(F.max_by("close_value", "date").alias("close")).select("*", number)
    in_order = Window.partitionBy(F.lit(0)).orderBy("number").rangeBetween(-1, -1)  # one row for each month
    index_moves = closes.select("month", (F.col("close") / F.first("close").over(in_order) - 1).alias("index_return"))

    r, b = F.col("r"), F.when(F.col("r").isNotNull(), F.col("b"))
    both = b.isNotNull()
    sums = {"n": F.count(b), "sr": F.sum(F.when(both, r)), "sb": F.sum(b), "srb": F.sum(r * b), "sbb": F.sum(b * b),
            "low": F.min(b), "high": F.max(b)}
    monthly = (with_benchmark(daily_returns(nav), moves).groupBy("amfi_code", month.alias("month"))
               .agg(*(total.alias(name) for name, total in sums.items()), F.max("date").alias("_end"),
                    F.max_by("nav", "date").alias("_nav"))
               .select("*", number, F.when(F.col("_end") == F.last_day("month"), F.col("_nav")).alias("close")))
    fund = Window.partitionBy("amfi_code").orderBy("number")
    before = fund.rangeBetween(-months, -1)
    total = {name: F.sum(name).over(before) for name in ("n", "sr", "sb", "srb", "sbb")}
    varies = (total["n"] >= MIN_REGRESSION_PAIRS) & (F.max("high").over(before) > F.min("low").over(before))
    slope = ((total["n"] * total["srb"] - total["sr"] * total["sb"])
             / (total["n"] * total["sbb"] - total["sb"] * total["sb"]))
    found = monthly.select("amfi_code", "month", F.when(varies, slope).alias("beta"),
                           (F.col("close") / F.first("close").over(fund.rangeBetween(-1, -1)) - 1).alias("fund_return"))
    return (found.join(F.broadcast(index_moves), "month")
            .withColumn("hedged_return", F.col("fund_return") - F.col("beta") * F.col("index_return"))
            .dropna().select("amfi_code", "month", "beta", "fund_return", "index_return", "hedged_return"))
