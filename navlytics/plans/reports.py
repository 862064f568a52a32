"""Warehouse and dashboard report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlytics.operators import calendar, reports
from navlytics.plans.inputs import (CLEAN_NAV_CTE, CLEAN_PERFORMANCE_CTE, CLEAN_TRANSACTIONS_CTE,
                                    DIM_FUND_CTE, clean_nav, clean_perf, clean_txn_rows, dim_fund,
                                    levels, nav_calendar, raw)

DEFAULT_FUND = 100001


def sip_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.sip_by_state(clean_txn_rows(spark, root))


def inflow_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.inflow_by_type(clean_txn_rows(spark, root))


def kyc_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.kyc_distribution(clean_txn_rows(spark, root))


def sip_city_tier_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.sip_city_tier_share(clean_txn_rows(spark, root))


def transaction_type_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.transaction_type_split(clean_txn_rows(spark, root))


def average_sip_by_age(spark: SparkSession, root: str) -> DataFrame:
    return reports.average_sip_by_age(clean_txn_rows(spark, root))


def monthly_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_transaction_volume(clean_txn_rows(spark, root))


def investor_slices(spark: SparkSession, root: str) -> DataFrame:
    return reports.investor_slices(clean_txn_rows(spark, root))


def top_states_by_sip(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_states_by_sip(clean_txn_rows(spark, root))


def top_states_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_states_by_amount(clean_txn_rows(spark, root))


def low_cost_high_return_funds(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_cost_high_return_funds(dim_fund(spark, root), clean_perf(spark, root))


def best_sharpe_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_sharpe_per_category(dim_fund(spark, root), clean_perf(spark, root))


def risk_return_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_return_points(dim_fund(spark, root), clean_perf(spark, root))


def fund_performance_table(spark: SparkSession, root: str, houses: list[str] | None = None,
                           categories: list[str] | None = None,
                           plans: list[str] | None = None) -> DataFrame:
    return reports.fund_performance_table(dim_fund(spark, root), clean_perf(spark, root),
                                          houses, categories, plans)


def top_funds_by_aum(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_funds_by_aum(dim_fund(spark, root), clean_perf(spark, root))


def top_equity_funds(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_equity_funds(dim_fund(spark, root), clean_perf(spark, root))


def monthly_aum_by_house(spark: SparkSession, root: str) -> DataFrame:
    first, last = nav_calendar(spark, root)
    return reports.monthly_aum_by_house(raw(spark, root, "aum_by_fund_house"), first, last)


def peak_aum_by_year(spark: SparkSession, root: str, first_year: int = 2022,
                     last_year: int = 2025) -> DataFrame:
    first, last = nav_calendar(spark, root)
    return reports.peak_aum_by_year(raw(spark, root, "aum_by_fund_house"), first, last,
                                    first_year, last_year)


def sip_inflow_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.sip_inflow_series(raw(spark, root, "monthly_sip_inflows"))


def folio_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.folio_series(raw(spark, root, "industry_folio_count"))


def sector_allocation(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_allocation(raw(spark, root, "portfolio_holdings"))


def industry_aum_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.industry_aum_trend(raw(spark, root, "aum_by_fund_house"))


def top_houses_latest_aum(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_houses_latest_aum(raw(spark, root, "aum_by_fund_house"))


def top_categories_by_inflow(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories_by_inflow(raw(spark, root, "category_inflows"))


def category_inflow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_inflow_matrix(raw(spark, root, "category_inflows"))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_kpis(raw(spark, root, "aum_by_fund_house"),
                                  raw(spark, root, "monthly_sip_inflows"),
                                  raw(spark, root, "industry_folio_count"), dim_fund(spark, root))


def sip_vs_index(spark: SparkSession, root: str) -> DataFrame:
    return reports.sip_vs_index(raw(spark, root, "monthly_sip_inflows"), levels(spark, root))


def nav_trend(spark: SparkSession, root: str, first_year: int = 2022,
              last_year: int = 2026) -> DataFrame:
    return calendar.nav_trend(clean_nav(spark, root), dim_fund(spark, root),
                              first_year, last_year)


def monthly_average_nav(spark: SparkSession, root: str, code: int = DEFAULT_FUND) -> DataFrame:
    return calendar.monthly_average_nav(clean_nav(spark, root), code)


def fund_nav_history(spark: SparkSession, root: str, code: int = DEFAULT_FUND) -> DataFrame:
    return calendar.fund_nav_history(clean_nav(spark, root), code)


def nav_wide(spark: SparkSession, root: str, codes: list[int] | None = None) -> DataFrame:
    """Cleaned NAV pivoted to one column per fund; default the five lowest codes."""
    nav = clean_nav(spark, root)
    if codes is None:
        rows = nav.select("amfi_code").distinct().orderBy("amfi_code").limit(5).collect()
        codes = [r.amfi_code for r in rows]
    return calendar.nav_wide(nav, codes)


# DuckDB SQL stating what each report returns, over the raw tables; the
# tests run it beside the Spark job and compare the results.

SIP_BY_STATE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT state, count(*) AS total_sips, sum(amount_inr) AS total_sip_amount
FROM clean_txn WHERE transaction_type = 'SIP' GROUP BY state"""

INFLOW_BY_TYPE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT transaction_type, sum(amount_inr) AS total_inflow
FROM clean_txn WHERE transaction_type IN ('SIP', 'LUMPSUM') GROUP BY transaction_type"""

KYC_DISTRIBUTION_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT kyc_status, count(DISTINCT investor_id) AS total_investors FROM clean_txn GROUP BY kyc_status"""

SIP_CITY_TIER_SHARE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
t AS (SELECT city_tier, sum(amount_inr) AS amount FROM clean_txn
      WHERE transaction_type = 'SIP' AND city_tier IS NOT NULL GROUP BY city_tier)
SELECT city_tier, amount, 100.0 * amount / sum(amount) OVER () AS pct FROM t"""

TRANSACTION_TYPE_SPLIT_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
t AS (SELECT transaction_type, sum(amount_inr) AS amount FROM clean_txn GROUP BY transaction_type)
SELECT transaction_type, amount, 100.0 * amount / sum(amount) OVER () AS pct FROM t"""

AVERAGE_SIP_BY_AGE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT age_group, avg(amount_inr) AS avg_amount FROM clean_txn
WHERE transaction_type = 'SIP' GROUP BY age_group"""

MONTHLY_TRANSACTION_VOLUME_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT strftime(transaction_date, '%Y-%m') AS month, sum(amount_inr) AS volume
FROM clean_txn GROUP BY 1"""

TOP_STATES_BY_SIP_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
t AS (SELECT state, sum(amount_inr) AS amount FROM clean_txn
      WHERE transaction_type = 'SIP' AND state IS NOT NULL GROUP BY state)
SELECT * FROM (SELECT row_number() OVER (ORDER BY amount DESC, state ASC) AS rank, state, amount FROM t)
WHERE rank <= 10"""

TOP_STATES_BY_AMOUNT_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
t AS (SELECT state, sum(amount_inr) AS amount FROM clean_txn GROUP BY state)
SELECT * FROM (SELECT row_number() OVER (ORDER BY amount DESC, state ASC NULLS LAST) AS rank,
                      state, amount FROM t)
WHERE rank <= 10"""

INVESTOR_SLICES_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT state, age_group, city_tier,
       grouping(state) = 1 AS all_state, grouping(age_group) = 1 AS all_age_group,
       grouping(city_tier) = 1 AS all_city_tier, sum(amount_inr) AS amount, count(*) AS n
FROM clean_txn GROUP BY CUBE (state, age_group, city_tier)"""

LOW_COST_HIGH_RETURN_FUNDS_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE}
SELECT f.amfi_code, f.scheme_name, f.expense_ratio_pct, p.return_5yr_pct
FROM dim_fund f JOIN clean_perf p USING (amfi_code)
WHERE f.expense_ratio_pct < 1.0 AND p.return_5yr_pct > 15.0"""

BEST_SHARPE_PER_CATEGORY_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE},
j AS (SELECT f.category, f.amfi_code, f.scheme_name, p.sharpe_ratio
      FROM dim_fund f JOIN clean_perf p USING (amfi_code)),
r AS (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY sharpe_ratio DESC NULLS LAST, amfi_code) AS rn FROM j)
SELECT category, sharpe_ratio AS max_sharpe,
       CASE WHEN sharpe_ratio IS NOT NULL THEN amfi_code END AS amfi_code,
       CASE WHEN sharpe_ratio IS NOT NULL THEN scheme_name END AS scheme_name
FROM r WHERE rn = 1"""

RISK_RETURN_POINTS_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE}
SELECT p.amfi_code, p.return_3yr_pct, p.std_dev_ann_pct, p.aum_crore, f.category
FROM clean_perf p JOIN dim_fund f USING (amfi_code)
WHERE p.return_3yr_pct IS NOT NULL AND p.std_dev_ann_pct IS NOT NULL"""

FUND_PERFORMANCE_TABLE_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE}
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.plan, p.return_1yr_pct,
       p.return_3yr_pct, p.return_5yr_pct, p.std_dev_ann_pct, p.alpha, p.beta
FROM dim_fund f JOIN clean_perf p USING (amfi_code)"""

TOP_FUNDS_BY_AUM_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code) AS rank,
         p.amfi_code, f.scheme_name, p.aum_crore
  FROM clean_perf p JOIN dim_fund f USING (amfi_code)) WHERE rank <= 5"""

TOP_EQUITY_FUNDS_SQL = f"""WITH {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY p.return_3yr_pct DESC NULLS LAST, p.amfi_code) AS rank,
         p.amfi_code, f.scheme_name, p.return_3yr_pct, p.alpha
  FROM clean_perf p JOIN dim_fund f USING (amfi_code) WHERE f.category = 'Equity') WHERE rank <= 5"""

MONTHLY_AUM_BY_HOUSE_SQL = f"""WITH {CLEAN_NAV_CTE}
SELECT year(a.date) AS year, month(a.date) AS month, a.fund_house, sum(a.aum_crore) AS total_aum
FROM aum_by_fund_house a
WHERE a.date BETWEEN (SELECT min(date) FROM clean_nav) AND (SELECT max(date) FROM clean_nav)
GROUP BY 1, 2, 3"""

PEAK_AUM_BY_YEAR_SQL = f"""WITH {CLEAN_NAV_CTE}
SELECT year(a.date) AS year, a.fund_house, max(a.aum_lakh_crore) AS peak_aum
FROM aum_by_fund_house a
WHERE a.date BETWEEN (SELECT min(date) FROM clean_nav) AND (SELECT max(date) FROM clean_nav)
  AND year(a.date) BETWEEN 2022 AND 2025
GROUP BY 1, 2"""

SIP_INFLOW_SERIES_SQL = """
SELECT month, sip_inflow_crore,
       sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM monthly_sip_inflows) AS is_peak
FROM monthly_sip_inflows"""

FOLIO_SERIES_SQL = """
SELECT month, total_folios_crore,
       month = (SELECT min(month) FROM industry_folio_count) AS is_first,
       month = (SELECT max(month) FROM industry_folio_count) AS is_last
FROM industry_folio_count"""

SECTOR_ALLOCATION_SQL = """
WITH t AS (SELECT sector, sum(market_value_cr) AS market_value FROM portfolio_holdings GROUP BY sector)
SELECT sector, market_value, 100.0 * market_value / sum(market_value) OVER () AS pct FROM t"""

INDUSTRY_AUM_TREND_SQL = """
SELECT date, sum(aum_crore) AS total_aum FROM aum_by_fund_house GROUP BY date"""

TOP_HOUSES_LATEST_AUM_SQL = """
WITH t AS (SELECT fund_house, sum(aum_crore) AS aum FROM aum_by_fund_house
           WHERE date = (SELECT max(date) FROM aum_by_fund_house) GROUP BY fund_house)
SELECT * FROM (SELECT row_number() OVER (ORDER BY aum DESC NULLS LAST, fund_house) AS rank,
                      fund_house, aum FROM t) WHERE rank <= 10"""

TOP_CATEGORIES_BY_INFLOW_SQL = """
WITH t AS (SELECT category, sum(net_inflow_crore) AS total_inflow FROM category_inflows GROUP BY category)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_inflow DESC, category) AS rank,
                      category, total_inflow FROM t) WHERE rank <= 5"""

CATEGORY_INFLOW_MATRIX_SQL = """
WITH cells AS (SELECT category, month, sum(net_inflow_crore) AS v FROM category_inflows GROUP BY 1, 2),
grid AS (SELECT c.category, m.month FROM (SELECT DISTINCT category FROM category_inflows) c,
                                           (SELECT DISTINCT month FROM category_inflows) m)
SELECT g.category, g.month, coalesce(cells.v, 0.0) AS net_inflow_crore, cells.v IS NULL AS filled
FROM grid g LEFT JOIN cells USING (category, month)"""

DASHBOARD_KPIS_SQL = f"""WITH {DIM_FUND_CTE}
SELECT (SELECT sum(aum_lakh_crore) FROM aum_by_fund_house) AS total_aum_lakh_crore,
       (SELECT sum(sip_inflow_crore) FROM monthly_sip_inflows) AS total_sip_inflow_crore,
       (SELECT max(total_folios_crore) FROM industry_folio_count) AS total_folios_crore,
       (SELECT count(DISTINCT amfi_code) FROM dim_fund) AS total_schemes,
       (SELECT avg(yoy_growth_pct) FROM monthly_sip_inflows) AS sip_yoy_growth_pct"""

SIP_VS_INDEX_SQL = """
WITH c AS (SELECT strftime(date, '%Y-%m') AS month, arg_max(close_value, date) AS index_close
           FROM benchmark_indices WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL GROUP BY 1)
SELECT s.month, s.sip_inflow_crore, c.index_close FROM monthly_sip_inflows s LEFT JOIN c USING (month)"""

NAV_TREND_SQL = f"""WITH {CLEAN_NAV_CTE}, {DIM_FUND_CTE}
SELECT n.date, n.amfi_code, f.scheme_name, n.nav FROM clean_nav n JOIN dim_fund f USING (amfi_code)
WHERE year(n.date) BETWEEN 2022 AND 2026"""

MONTHLY_AVERAGE_NAV_SQL = f"""WITH {CLEAN_NAV_CTE}
SELECT year(date) AS year, month(date) AS month, avg(nav) AS avg_nav FROM clean_nav
WHERE amfi_code = 100001 GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 12"""

FUND_NAV_HISTORY_SQL = f"""WITH {CLEAN_NAV_CTE}
SELECT date, nav FROM clean_nav WHERE amfi_code = 100001"""
