"""Data-quality jobs over the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlytics.operators import quality
from navlytics.plans.inputs import (CLEAN_NAV_CTE, CLEAN_PERFORMANCE_CTE, CLEAN_TRANSACTIONS_CTE,
                                    DIM_FUND_CTE, clean_nav, clean_perf, clean_txn_rows, dim_fund,
                                    raw)
from navlytics.sources.raw import read_stored
from navlytics.sources.schemas import RAW_TABLES

DOMAIN_COLUMNS = ["fund_house", "category", "sub_category", "risk_category"]


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_tables({t: read_stored(spark, root, t) for t in RAW_TABLES})


def distinct_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_domains(raw(spark, root, "fund_master"), DOMAIN_COLUMNS)


def funds_missing_nav(spark: SparkSession, root: str) -> DataFrame:
    return quality.funds_missing_nav(raw(spark, root, "fund_master"),
                                     raw(spark, root, "nav_history"))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    facts = {
        "fact_nav": clean_nav(spark, root),
        "fact_transactions": clean_txn_rows(spark, root),
        "fact_performance": clean_perf(spark, root),
        "portfolio_holdings": raw(spark, root, "portfolio_holdings"),
    }
    return quality.foreign_key_orphans(facts, dim_fund(spark, root))


# DuckDB SQL stating what the quality jobs return, over the raw tables.

DISTINCT_DOMAINS_SQL = """
WITH p AS (
  SELECT 'fund_house' AS column_name, fund_house AS value FROM fund_master
  UNION ALL SELECT 'category', category FROM fund_master
  UNION ALL SELECT 'sub_category', sub_category FROM fund_master
  UNION ALL SELECT 'risk_category', risk_category FROM fund_master
),
c AS (SELECT column_name, value, count(*) AS n_funds FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_distinct, n_funds FROM c"""

FUNDS_MISSING_NAV_SQL = """
SELECT amfi_code, any_value(scheme_name) AS scheme_name,
       (SELECT count(DISTINCT amfi_code) FROM fund_master) AS master_codes,
       (SELECT count(DISTINCT amfi_code) FROM nav_history) AS nav_codes
FROM fund_master
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM nav_history)
GROUP BY amfi_code"""

FOREIGN_KEY_ORPHANS_SQL = f"""WITH {CLEAN_NAV_CTE}, {CLEAN_TRANSACTIONS_CTE}, {CLEAN_PERFORMANCE_CTE},
{DIM_FUND_CTE},
f AS (
  SELECT 'fact_nav' AS fact_table, amfi_code FROM clean_nav
  UNION ALL SELECT 'fact_transactions', amfi_code FROM clean_txn
  UNION ALL SELECT 'fact_performance', amfi_code FROM clean_perf
  UNION ALL SELECT 'portfolio_holdings', amfi_code FROM portfolio_holdings
)
SELECT fact_table, amfi_code, count(*) AS n FROM f
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM dim_fund)
GROUP BY 1, 2"""
