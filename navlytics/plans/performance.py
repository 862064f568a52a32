"""Fund performance jobs: risk profile, scorecards, VaR, tracking error."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlytics.operators import backtest, metrics, recommend, reports, scoring, series, style
from navlytics.plans.inputs import (CLEAN_NAV_CTE, DIM_FUND_CTE, clean_nav, daily_prices, dim_fund, levels,
                                    nav_calendar, raw)
from navlytics.session import job_dir, materialize

log = logging.getLogger(__name__)


def _report(df: DataFrame, root: str, job: str, order: list[Column], out: str | None) -> DataFrame:
    """Write a report of one row per fund in ``order``, replacing the last one; return it as written."""
    target = out or job_dir(df.sparkSession, root, job)
    df.orderBy(*order).coalesce(1).write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def _scorecard_reports(profile: DataFrame, card: DataFrame, root: str, job: str, out: str | None) -> DataFrame:
    """The scorecard by its last column, the total, and beside it the alpha and drawdown report of the same funds."""
    target = out or job_dir(card.sparkSession, root, job)
    _report(profile.select("amfi_code", "alpha", "beta", "max_drawdown", "worst_dd_date"), root, job,
            [F.col("amfi_code")], f"{target}/alpha_beta")
    return _report(card, root, job, [F.col(card.columns[-1]).desc_nulls_last(), F.col("amfi_code")],
                   f"{target}/scorecard")


def fund_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every whole-history return and risk metric of the standard profile, per fund."""
    return metrics.fund_risk_profile(clean_nav(spark, root), levels(spark, root), last=nav_calendar(spark, root)[1])


def fund_scorecard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Standard scorecard, best composite score first; writes it and the alpha report."""
    profile = materialize(fund_risk_profile(spark, root))
    return _scorecard_reports(profile, scoring.fund_scorecard(profile, dim_fund(spark, root)),
                              root, "fund_scorecard", out)


def nav_panel_fill(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned NAV carried forward over every date seen in any fund."""
    return series.fill_panel(daily_prices(spark, root))


def fund_scorecard_strict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Strict scorecard over the forward-filled panel; writes it and the alpha report."""
    funds = dim_fund(spark, root)
    panel = series.fill_panel(daily_prices(spark, root)).join(
        funds.select("amfi_code"), "amfi_code", "left_semi")
    profile = materialize(metrics.strict_risk_profile(panel, levels(spark, root)))
    return _scorecard_reports(profile, scoring.fund_scorecard_strict(profile, funds),
                              root, "fund_scorecard_strict", out)


def scorecard_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether funds that scored well at a year's end earned more in the year that followed."""
    return backtest.scorecard_backtest(daily_prices(spark, root), levels(spark, root), dim_fund(spark, root))


def alpha_beta_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alpha, beta and worst drawdown per fund, written as a report."""
    return _report(metrics.alpha_beta_report(clean_nav(spark, root), levels(spark, root)),
                   root, "alpha_beta_report", [F.col("amfi_code")], out)


def performance_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Growth, risk, beta and VaR per fund, written as a report."""
    summary = metrics.performance_summary(clean_nav(spark, root), levels(spark, root), dim_fund(spark, root))
    return _report(summary, root, "performance_summary", [F.col(summary.columns[0])], out)


def var_cvar_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Value at risk and conditional value at risk per fund, worst first, written as a report."""
    return _report(metrics.var_cvar_report(clean_nav(spark, root), dim_fund(spark, root)), root,
                   "var_cvar_report", [F.col("var_95").asc_nulls_last(), F.col("fund_id")], out)


def historical_var_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.historical_var_approx(clean_nav(spark, root))


def sharpe_recommender_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Zero-rate Sharpe ratio per fund, written as the input of risk-based recommendations."""
    return _report(metrics.sharpe_zero_rate(clean_nav(spark, root), dim_fund(spark, root)), root,
                   "sharpe_recommender_table", [F.col("amfi_code")], out)


def tracking_error(spark: SparkSession, root: str) -> DataFrame:
    return metrics.tracking_error(clean_nav(spark, root), levels(spark, root), last=nav_calendar(spark, root)[1])


def recommend_by_risk(spark: SparkSession, root: str, appetite: str | None = None) -> DataFrame:
    """Top three funds by zero-rate Sharpe for each risk appetite (or one appetite)."""
    sharpes = metrics.sharpe_zero_rate(clean_nav(spark, root), dim_fund(spark, root))
    return recommend.recommend_by_risk(sharpes, recommend.appetite_table(spark), appetite)


def rolling_sharpe_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """90-row rolling Sharpe series of the five best funds by zero-rate Sharpe.

    The leaders are chosen on one row per fund, and the NAV is cut to them by
    a semi join before the rolling window runs.
    """
    nav = clean_nav(spark, root)
    sharpes = metrics.sharpe_zero_rate(nav, dim_fund(spark, root))
    leaders = reports.top_k(sharpes.filter(F.col("sharpe_ratio").isNotNull()),
                            [F.col("sharpe_ratio").desc(), F.col("amfi_code").asc()], k)
    picked = nav.join(leaders.select("amfi_code"), "amfi_code", "left_semi")
    return series.rolling_sharpe(series.daily_returns(picked))


def riskiest_funds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    report = metrics.var_cvar_report(clean_nav(spark, root), dim_fund(spark, root))
    return reports.top_k(report, [F.col("var_95").asc(), F.col("fund_id").asc()], k).select(
        "rank", "fund_id", "fund_name", "var_95", "cvar_95")


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each fall of a fund's price began, hit bottom and was made up for."""
    return series.drawdown_episodes(clean_nav(spark, root))


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """What holders earned over every possible one, three and five-year period."""
    return metrics.rolling_returns(clean_nav(spark, root))


def hedged_fund_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of each fund with its market risk sold off."""
    return metrics.hedged_returns(clean_nav(spark, root), levels(spark, root))


def fund_style_weights(spark: SparkSession, root: str) -> DataFrame:
    """The mix of market indices each fund behaved like, year by year."""
    return style.style_weights(clean_nav(spark, root), levels(spark, root), raw(spark, root, "benchmark_map"))


def fund_vs_benchmark(spark: SparkSession, root: str, code: int = 100001,
                      index_name: str = series.BROAD_INDEX) -> DataFrame:
    """One fund and the broad index on common dates, both rebased to 100."""
    nav = clean_nav(spark, root).filter(F.col("amfi_code") == code)
    closes = series.index_levels(levels(spark, root), [index_name])
    common = nav.join(closes.select("date", "close_value"), "date")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return common.select(
        "date", (100 * F.col("nav") / F.first("nav").over(w)).alias("fund_100"),
        (100 * F.col("close_value") / F.first("close_value").over(w)).alias("index_100")
    ).orderBy("date")


def top_funds_vs_benchmarks(spark: SparkSession, root: str, k: int = 5,
                            years: int = 3) -> DataFrame:
    """Trailing series of the best-scored funds and both indices, rebased to 100."""
    nav, lv = clean_nav(spark, root), levels(spark, root)
    card = scoring.fund_scorecard(metrics.fund_risk_profile(nav, lv), dim_fund(spark, root))
    return leaders_and_indices(card, nav, lv, k, years)


def leaders_and_indices(card: DataFrame, nav: DataFrame, lv: DataFrame, k: int = 5, years: int = 3) -> DataFrame:
    """The series of the scorecard's best funds over cleaned prices; each fund's tracking error is logged."""
    top = reports.top_k(card, [F.col("composite_score").desc_nulls_last(),
                               F.col("amfi_code").asc()], k).select("amfi_code", "scheme_name")
    last = metrics.global_last_date(nav)
    start = F.add_months(last, -12 * years)
    leaders = (nav.filter(F.col("date").between(start, last)).join(top, "amfi_code")
             .select(F.col("scheme_name").alias("series_name"), "amfi_code", "date",
                     F.col("nav").alias("value")))
    idx = (series.index_levels(lv, series.BENCHMARK_PREFERENCE)
           .filter(F.col("date").between(start, last))
           .select(F.col("index_name").alias("series_name"),
                   F.lit(None).cast("bigint").alias("amfi_code"), "date",
                   F.col("close_value").alias("value")))
    both = leaders.unionByName(idx)
    rebased = series.rebase_to_100(both, ["series_name", "amfi_code"], "value")
    if log.isEnabledFor(logging.INFO):
        te = metrics.tracking_error(nav.join(top.select("amfi_code"), "amfi_code", "left_semi"),
                                    lv, years)
        for row in te.collect():
            log.info("tracking error %s vs %s: %.6f", row.amfi_code, row.index_name,
                     row.tracking_error)
    return rebased.select("series_name", "amfi_code", "date", "value_100")


# DuckDB SQL stating what the performance jobs return, over the raw tables;
# the tests run it beside the Spark jobs and compare the results.

BENCHMARK_CTE = """
bench_levels AS (
  SELECT index_name, date, any_value(close_value) AS close_value FROM benchmark_indices
  WHERE index_name IN ('NIFTY 100', 'NIFTY50') AND close_value IS NOT NULL GROUP BY 1, 2
),
bench AS (
  SELECT date, close_value / lag(close_value) OVER (ORDER BY date) - 1 AS b
  FROM bench_levels
  WHERE index_name = (SELECT CASE WHEN count(*) FILTER (WHERE index_name = 'NIFTY 100') > 0
                                  THEN 'NIFTY 100' ELSE 'NIFTY50' END FROM bench_levels)
)"""

RISK_PROFILE_CTE = f"""{CLEAN_NAV_CTE}, {BENCHMARK_CTE},
profile_rows AS (
  SELECT n.amfi_code, n.date, n.nav, n.r, bench.b,
         n.nav / max(n.nav) OVER (PARTITION BY n.amfi_code ORDER BY n.date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM nav_returns n LEFT JOIN bench USING (date)
),
profile_rows2 AS (
  SELECT *, min(dd) OVER (PARTITION BY amfi_code) AS fund_mdd,
         (SELECT max(date) FROM clean_nav) AS g FROM profile_rows
),
per_fund AS (
  SELECT amfi_code, count(*) AS nrows, arg_min(nav, date) AS first_nav,
         arg_max(nav, date) AS last_nav, max(date) - min(date) AS days,
         avg(r) AS m, stddev_samp(r) AS sd, stddev_samp(CASE WHEN r < 0 THEN r END) AS sd_down,
         regr_slope(r, b) AS slope, regr_intercept(r, b) AS icpt, regr_count(r, b) AS pairs,
         regr_sxx(r, b) AS sxx, min(dd) AS mdd, min(date) FILTER (WHERE dd = fund_mdd) AS mdd_date,
         arg_min(nav, date) FILTER (WHERE date >= g - INTERVAL 1 YEAR) AS f1,
         arg_min(nav, date) FILTER (WHERE date >= g - INTERVAL 3 YEAR) AS f3,
         arg_min(nav, date) FILTER (WHERE date >= g - INTERVAL 5 YEAR) AS f5
  FROM profile_rows2 GROUP BY amfi_code
),
risk_profile AS (
  SELECT amfi_code,
         CASE WHEN days > 0 THEN pow(last_nav / first_nav, 365.25 / days) - 1 END AS cagr_full,
         pow(last_nav / f1, 1.0) - 1 AS cagr_1y,
         pow(last_nav / f3, 1.0 / 3) - 1 AS cagr_3y,
         pow(last_nav / f5, 1.0 / 5) - 1 AS cagr_5y,
         m * 252 AS ann_return, sd * sqrt(252) AS ann_volatility,
         CASE WHEN sd > 0 THEN (m * 252 - 0.065) / (sd * sqrt(252)) END AS sharpe,
         CASE WHEN sd_down > 0 THEN (m * 252 - 0.065) / (sd_down * sqrt(252)) END AS sortino,
         CASE WHEN pairs > 100 AND sxx > 0 THEN icpt * 252 END AS alpha,
         CASE WHEN pairs > 100 AND sxx > 0 THEN slope END AS beta,
         mdd AS max_drawdown, mdd_date AS worst_dd_date
  FROM per_fund WHERE nrows >= 2
)"""

FUND_RISK_PROFILE_SQL = f"""WITH {RISK_PROFILE_CTE}
SELECT * FROM risk_profile"""

ALPHA_BETA_REPORT_SQL = f"""WITH {RISK_PROFILE_CTE}
SELECT amfi_code, alpha, beta, max_drawdown, worst_dd_date FROM risk_profile"""

FUND_SCORECARD_SQL = f"""WITH {RISK_PROFILE_CTE}, {DIM_FUND_CTE},
j AS (
  SELECT f.amfi_code, f.scheme_name, f.expense_ratio_pct, p.* EXCLUDE (amfi_code)
  FROM dim_fund f LEFT JOIN risk_profile p USING (amfi_code)
  WHERE p.cagr_3y IS NOT NULL AND p.sharpe IS NOT NULL AND p.alpha IS NOT NULL
    AND f.expense_ratio_pct IS NOT NULL AND p.max_drawdown IS NOT NULL
),
r AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY cagr_3y) + (count(*) OVER (PARTITION BY cagr_3y) - 1) / 2.0 AS r3,
    rank() OVER (ORDER BY sharpe) + (count(*) OVER (PARTITION BY sharpe) - 1) / 2.0 AS rs,
    rank() OVER (ORDER BY alpha) + (count(*) OVER (PARTITION BY alpha) - 1) / 2.0 AS ra,
    rank() OVER (ORDER BY expense_ratio_pct DESC)
      + (count(*) OVER (PARTITION BY expense_ratio_pct) - 1) / 2.0 AS re,
    rank() OVER (ORDER BY max_drawdown) + (count(*) OVER (PARTITION BY max_drawdown) - 1) / 2.0 AS rd
  FROM j
),
s AS (
  SELECT * EXCLUDE (n, r3, rs, ra, re, rd),
    CASE WHEN n > 1 THEN (r3 - 1) / (n - 1) * 100 * 0.30 END AS score_3y,
    CASE WHEN n > 1 THEN (rs - 1) / (n - 1) * 100 * 0.25 END AS score_sharpe,
    CASE WHEN n > 1 THEN (ra - 1) / (n - 1) * 100 * 0.20 END AS score_alpha,
    CASE WHEN n > 1 THEN (re - 1) / (n - 1) * 100 * 0.15 END AS score_expense,
    CASE WHEN n > 1 THEN (rd - 1) / (n - 1) * 100 * 0.10 END AS score_dd
  FROM r
)
SELECT *, score_3y + score_sharpe + score_alpha + score_expense + score_dd AS composite_score FROM s"""

SHARPE_ZERO_RATE_CTE = f"""{CLEAN_NAV_CTE}, {DIM_FUND_CTE},
sharpes AS (
  SELECT n.amfi_code,
         CASE WHEN stddev_samp(r) > 0 THEN avg(r) * 252 / (stddev_samp(r) * sqrt(252)) END
           AS sharpe_ratio,
         any_value(f.scheme_name) AS scheme_name, any_value(f.risk_category) AS risk_category
  FROM nav_returns n JOIN dim_fund f USING (amfi_code)
  WHERE r IS NOT NULL GROUP BY n.amfi_code
)"""

SHARPE_RECOMMENDER_TABLE_SQL = f"""WITH {SHARPE_ZERO_RATE_CTE}
SELECT amfi_code, sharpe_ratio, scheme_name, risk_category FROM sharpes"""

RECOMMEND_BY_RISK_SQL = f"""WITH {SHARPE_ZERO_RATE_CTE},
appetites(appetite, risk_category) AS (VALUES ('Low', 'Low'), ('Low', 'Moderately Low'),
  ('Moderate', 'Moderate'), ('Moderate', 'Moderately High'), ('High', 'High'),
  ('High', 'Very High')),
r AS (
  SELECT a.appetite, row_number() OVER (PARTITION BY a.appetite
                                        ORDER BY s.sharpe_ratio DESC, s.amfi_code) AS rank,
         s.amfi_code, s.scheme_name, s.risk_category, s.sharpe_ratio
  FROM sharpes s JOIN appetites a USING (risk_category) WHERE s.sharpe_ratio IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3"""

VAR_CVAR_CTE = f"""{CLEAN_NAV_CTE}, {DIM_FUND_CTE},
v AS (SELECT amfi_code, quantile_cont(r, 0.05) AS var_95 FROM nav_returns
      WHERE r IS NOT NULL GROUP BY amfi_code),
var_report AS (
  SELECT v.amfi_code AS fund_id, any_value(f.scheme_name) AS fund_name, any_value(v.var_95) AS var_95,
         avg(n.r) FILTER (WHERE n.r <= v.var_95) AS cvar_95
  FROM v JOIN nav_returns n USING (amfi_code) JOIN dim_fund f ON f.amfi_code = v.amfi_code
  WHERE n.r IS NOT NULL GROUP BY v.amfi_code
)"""

VAR_CVAR_REPORT_SQL = f"""WITH {VAR_CVAR_CTE}
SELECT fund_id, fund_name, var_95, cvar_95 FROM var_report"""

RISKIEST_FUNDS_SQL = f"""WITH {VAR_CVAR_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY var_95, fund_id) AS rank, fund_id, fund_name,
                      var_95, cvar_95 FROM var_report) WHERE rank <= 5"""

PERFORMANCE_SUMMARY_SQL = f"""WITH {CLEAN_NAV_CTE}, {DIM_FUND_CTE},
nifty AS (
  SELECT date, close_value / lag(close_value) OVER (ORDER BY date) - 1 AS b
  FROM (SELECT date, any_value(close_value) AS close_value FROM benchmark_indices
        WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL GROUP BY date)
),
per AS (
  SELECT n.amfi_code, count(*) AS nrows, count(r) AS nret, arg_min(nav, n.date) AS first_nav,
         arg_max(nav, n.date) AS last_nav, stddev_samp(r) AS sd,
         covar_samp(r, b) FILTER (WHERE r IS NOT NULL AND b IS NOT NULL) AS cov,
         var_samp(b) FILTER (WHERE r IS NOT NULL AND b IS NOT NULL) AS var_b,
         count(*) FILTER (WHERE r IS NOT NULL AND b IS NOT NULL) AS pairs,
         quantile_cont(r, 0.05) AS var95
  FROM nav_returns n LEFT JOIN nifty USING (date) GROUP BY n.amfi_code
)
SELECT p.amfi_code, f.scheme_name, f.category, f.sub_category,
       pow(last_nav / first_nav, 252.0 / nrows) - 1 AS cagr,
       sd * sqrt(252) AS annualized_volatility,
       CASE WHEN sd > 0 THEN (pow(last_nav / first_nav, 252.0 / nrows) - 1 - 0.07) / (sd * sqrt(252))
       END AS sharpe_ratio,
       CASE WHEN pairs >= 2 AND var_b > 0 THEN cov / var_b END AS beta,
       var95 AS historical_var_95
FROM per p JOIN dim_fund f USING (amfi_code) WHERE nret >= 2"""

TRACKING_ERROR_SQL = f"""WITH {CLEAN_NAV_CTE},
rng AS (SELECT max(date) AS last, CAST(max(date) - INTERVAL 3 YEAR AS DATE) AS start FROM clean_nav),
idx AS (
  SELECT index_name, date, close_value / lag(close_value) OVER (PARTITION BY index_name ORDER BY date) - 1 AS b
  FROM (SELECT index_name, date, any_value(close_value) AS close_value FROM benchmark_indices
        WHERE index_name IN ('NIFTY 100', 'NIFTY50') AND close_value IS NOT NULL
          AND date BETWEEN (SELECT start FROM rng) AND (SELECT last FROM rng)
        GROUP BY 1, 2)
)
SELECT n.amfi_code, i.index_name, stddev_samp(n.r - i.b) * sqrt(252) AS tracking_error
FROM nav_returns n JOIN idx i USING (date)
WHERE n.r IS NOT NULL AND i.b IS NOT NULL
  AND n.date BETWEEN (SELECT start FROM rng) AND (SELECT last FROM rng)
GROUP BY 1, 2 HAVING count(*) >= 2"""

FUND_VS_BENCHMARK_SQL = f"""WITH {CLEAN_NAV_CTE},
c AS (
  SELECT n.date, n.nav, i.close_value FROM clean_nav n
  JOIN (SELECT date, any_value(close_value) AS close_value FROM benchmark_indices
        WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL GROUP BY date) i USING (date)
  WHERE n.amfi_code = 100001
)
SELECT date, 100 * nav / first_value(nav) OVER (ORDER BY date) AS fund_100,
       100 * close_value / first_value(close_value) OVER (ORDER BY date) AS index_100
FROM c"""

NAV_PANEL_FILL_SQL = f"""WITH {CLEAN_NAV_CTE},
d AS (SELECT DISTINCT date FROM clean_nav),
f AS (SELECT amfi_code, min(date) AS first_date FROM clean_nav GROUP BY amfi_code),
grid AS (SELECT f.amfi_code, d.date FROM f JOIN d ON d.date >= f.first_date)
SELECT g.amfi_code, g.date,
       last_value(n.nav IGNORE NULLS) OVER (PARTITION BY g.amfi_code ORDER BY g.date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
FROM grid g LEFT JOIN clean_nav n USING (amfi_code, date)"""

ROLLING_SHARPE_LEADERS_SQL = f"""WITH {SHARPE_ZERO_RATE_CTE},
leaders AS (SELECT amfi_code FROM sharpes WHERE sharpe_ratio IS NOT NULL
            ORDER BY sharpe_ratio DESC, amfi_code LIMIT 5),
r AS (
  SELECT amfi_code, date,
         count(r) OVER w AS k, avg(r) OVER w AS m, stddev_samp(r) OVER w AS s
  FROM nav_returns WHERE r IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM leaders)
  WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
SELECT amfi_code, date, CASE WHEN k >= 90 THEN m END AS rolling_mean,
       CASE WHEN k >= 90 THEN s END AS rolling_sd,
       CASE WHEN k >= 90 AND s > 0 THEN m / s * sqrt(252) END AS rolling_sharpe
FROM r"""

DRAWDOWN_EPISODES_SQL = f"""WITH {CLEAN_NAV_CTE},
peaks AS (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak FROM clean_nav),
runs AS (SELECT *, sum(CASE WHEN nav = peak THEN 1 ELSE 0 END) OVER (PARTITION BY amfi_code ORDER BY date) AS run,
                max(date) OVER (PARTITION BY amfi_code) AS last_date FROM peaks)
SELECT amfi_code, min(date) - 1 AS peak_date, arg_min(date, (nav, date)) AS trough_date,
       CASE WHEN max(date) < any_value(last_date) THEN max(date) + 1 END AS recovery_date, min(nav) / any_value(peak) - 1 AS depth
FROM runs WHERE nav < peak GROUP BY amfi_code, run"""

ROLLING_RETURNS_SQL = f"""WITH {CLEAN_NAV_CTE},
periods AS (
  SELECT a.amfi_code, y.years, b.nav / a.nav AS grown
  FROM clean_nav a CROSS JOIN (SELECT unnest([1, 3, 5]) AS years) y
  JOIN clean_nav b ON b.amfi_code = a.amfi_code AND b.date = CAST(a.date + to_years(y.years) AS DATE)
)
SELECT amfi_code, years, count(*) AS periods, min(grown) ** (1.0 / years) - 1 AS worst,
       median(grown ** (1.0 / years) - 1) AS median, avg(grown ** (1.0 / years) - 1) AS mean,
       max(grown) ** (1.0 / years) - 1 AS best, avg(CASE WHEN grown < 1 THEN 1.0 ELSE 0.0 END) AS loss_share
FROM periods GROUP BY 1, 2"""

HEDGED_FUND_RETURNS_SQL = f"""WITH {CLEAN_NAV_CTE},
closes AS (
  SELECT DISTINCT date, close_value FROM benchmark_indices WHERE close_value IS NOT NULL AND index_name =
    (SELECT min(index_name) FROM benchmark_indices WHERE index_name IN ('NIFTY 100', 'NIFTY50') AND close_value IS NOT NULL)
),
moves AS (SELECT date, close_value / lag(close_value) OVER (ORDER BY date) - 1 AS b FROM closes),
days AS (SELECT amfi_code, date, r, b FROM nav_returns JOIN moves USING (date) WHERE r IS NOT NULL AND b IS NOT NULL),
index_months AS (SELECT date_trunc('month', date) AS month, arg_max(close_value, date) AS close FROM closes GROUP BY 1),
ends AS (SELECT amfi_code, date_trunc('month', date) AS month, nav FROM clean_nav WHERE date = last_day(date)),
months AS (
  SELECT e.amfi_code, e.month, e.nav / p.nav - 1 AS fund_return, i.close / j.close - 1 AS index_return
  FROM ends e JOIN ends p ON p.amfi_code = e.amfi_code AND p.month = e.month - INTERVAL 1 MONTH
  JOIN index_months i ON i.month = e.month JOIN index_months j ON j.month = e.month - INTERVAL 1 MONTH
),
fits AS (
  SELECT m.amfi_code, m.month, fund_return, index_return, regr_slope(r, b) AS beta
  FROM months m JOIN days d ON d.amfi_code = m.amfi_code AND d.date < m.month AND d.date >= m.month - INTERVAL 12 MONTH
  GROUP BY ALL HAVING count(*) > 100 AND min(b) < max(b)
)
SELECT amfi_code, CAST(month AS DATE) AS month, beta, fund_return, index_return,
       fund_return - beta * index_return AS hedged_return FROM fits"""
