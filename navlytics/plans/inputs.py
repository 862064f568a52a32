"""Shared inputs of the named jobs: raw tables and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlytics.operators import cleaning
from navlytics.session import materialize
from navlytics.sources.raw import read_table


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table)


def clean_nav(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, gap-free daily NAV (the fact_nav table)."""
    return cleaning.clean_nav_history(raw(spark, root, "nav_history"))


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price of each fund and priced day, without gaps filled, written once for several readers."""
    return materialize(cleaning.first_valid_nav(raw(spark, root, "nav_history")))


def clean_txn(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions numbered in load order (the fact_transactions table)."""
    return cleaning.clean_transactions(raw(spark, root, "investor_transactions"))


def clean_txn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions without the load-order number (no ordering pass)."""
    return cleaning.clean_transaction_rows(raw(spark, root, "investor_transactions"))


def clean_perf(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned performance sheet (the fact_performance table)."""
    return cleaning.clean_scheme_performance(raw(spark, root, "scheme_performance"))


def dim_fund(spark: SparkSession, root: str) -> DataFrame:
    """Fund master rows that carry a code (the dim_fund table)."""
    return cleaning.reference_funds(raw(spark, root, "fund_master"))


def nav_calendar(spark: SparkSession, root: str) -> tuple[Column, Column]:
    """First and last cleaned NAV date, as scalar subqueries.

    The gap fill never extends a fund beyond its own first and last valid
    price, so the span is read from the valid raw rows without the fill.
    """
    valid = cleaning.valid_nav_rows(raw(spark, root, "nav_history"))
    return (valid.agg(F.min("parsed_date")).scalar(),
            valid.agg(F.max("parsed_date")).scalar())


def levels(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "benchmark_indices")


# DuckDB SQL of the same cleaning rules, used as a cross-engine check of the
# jobs.  Each is a list of common table expressions over the raw tables.

def _duckdb_date(col: str, day_first: bool) -> str:
    """Mixed-layout date parsing in DuckDB: ISO, else a/b/yyyy or a-b-yyyy."""
    day_month = (r"CAST(try_strptime(regexp_extract({c}, '(\d{{4}})$', 1) || '-' || "
                 r"lpad(regexp_extract({c}, '^\d{{1,2}}[/-](\d{{1,2}})', 1), 2, '0') || '-' || "
                 r"lpad(regexp_extract({c}, '^(\d{{1,2}})', 1), 2, '0'), '%Y-%m-%d') AS DATE)")
    month_day = (r"CAST(try_strptime(regexp_extract({c}, '(\d{{4}})$', 1) || '-' || "
                 r"lpad(regexp_extract({c}, '^(\d{{1,2}})', 1), 2, '0') || '-' || "
                 r"lpad(regexp_extract({c}, '^\d{{1,2}}[/-](\d{{1,2}})', 1), 2, '0'), '%Y-%m-%d') AS DATE)")
    first, second = (day_month, month_day) if day_first else (month_day, day_month)
    template = (r"CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}$') "
                r"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
                r"WHEN regexp_matches({c}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') "
                r"OR regexp_matches({c}, '^\d{{1,2}}-\d{{1,2}}-\d{{4}}$') "
                "THEN coalesce(" + first + ", " + second + ") END")
    return template.format(c=col)


CLEAN_NAV_CTE = f"""
nav_valid AS (
  SELECT amfi_code, nav, line_no, {_duckdb_date('date', True)} AS d
  FROM nav_history
),
nav_first AS (
  SELECT amfi_code, d AS date, arg_min(nav, line_no) AS nav
  FROM nav_valid
  WHERE d IS NOT NULL AND nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
  GROUP BY amfi_code, d
),
nav_spans AS (
  SELECT amfi_code, date, nav,
         lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS next_date
  FROM nav_first
),
clean_nav AS (
  SELECT amfi_code, CAST(g.day AS DATE) AS date, nav
  FROM nav_spans,
       LATERAL (SELECT unnest(generate_series(CAST(date AS TIMESTAMP),
                CAST(coalesce(next_date - 1, date) AS TIMESTAMP), INTERVAL 1 DAY)) AS day) g
),
nav_returns AS (
  SELECT amfi_code, date, nav,
         nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS r
  FROM clean_nav
)"""

CLEAN_TRANSACTIONS_CTE = f"""
txn_parsed AS (
  SELECT *, {_duckdb_date('transaction_date', False)} AS d,
         upper(regexp_replace(transaction_type, '^\\s+|\\s+$', '', 'g')) AS t
  FROM investor_transactions
),
clean_txn AS (
  SELECT line_no, investor_id, d AS transaction_date, amfi_code,
         CASE WHEN t IN ('SIP', 'LUMPSUM', 'REDEMPTION') THEN t ELSE 'OTHER' END AS transaction_type,
         amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode,
         CASE WHEN upper(kyc_status) IN ('VERIFIED', 'PENDING', 'REJECTED') THEN upper(kyc_status)
              ELSE 'UNKNOWN' END AS kyc_status
  FROM txn_parsed
  WHERE d IS NOT NULL AND amount_inr IS NOT NULL AND NOT isnan(amount_inr) AND amount_inr > 0
)"""

DIM_FUND_CTE = """
dim_fund AS (SELECT DISTINCT * FROM fund_master WHERE amfi_code IS NOT NULL)"""

CLEAN_PERFORMANCE_CTE = r"""
clean_perf AS (
  SELECT amfi_code,
         CASE WHEN regexp_matches(return_1yr_pct, '^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$')
              THEN TRY_CAST(return_1yr_pct AS DOUBLE) END AS return_1yr_pct,
         CASE WHEN regexp_matches(return_3yr_pct, '^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$')
              THEN TRY_CAST(return_3yr_pct AS DOUBLE) END AS return_3yr_pct,
         CASE WHEN regexp_matches(return_5yr_pct, '^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$')
              THEN TRY_CAST(return_5yr_pct AS DOUBLE) END AS return_5yr_pct,
         CASE WHEN regexp_matches(benchmark_3yr_pct, '^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$')
              THEN TRY_CAST(benchmark_3yr_pct AS DOUBLE) END AS benchmark_3yr_pct,
         alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct, max_drawdown_pct, aum_crore,
         CASE WHEN expense_ratio_pct < 0.1 THEN 0.1 WHEN expense_ratio_pct > 2.5 THEN 2.5
              ELSE expense_ratio_pct END AS expense_ratio_pct,
         morningstar_rating, risk_grade
  FROM scheme_performance
)"""
