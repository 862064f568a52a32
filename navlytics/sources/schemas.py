"""Declared schemas of the raw fund tables, as their jobs receive them."""

from __future__ import annotations

def _schema(spec: str) -> str:
    return spec


# Declared schemas as DDL strings, accepted by every reader.
RAW_SCHEMAS: dict[str, str] = {
    "fund_master": _schema(
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, "
        "sub_category STRING, plan STRING, launch_date DATE, benchmark STRING, "
        "expense_ratio_pct DOUBLE, exit_load_pct DOUBLE, min_sip_amount BIGINT, "
        "min_lumpsum_amount BIGINT, fund_manager STRING, risk_category STRING, "
        "sebi_category_code STRING"),
    "nav_history": _schema(
        "amfi_code BIGINT, date STRING, nav DOUBLE, line_no BIGINT"),
    "investor_transactions": _schema(
        "investor_id STRING, transaction_date STRING, amfi_code BIGINT, "
        "transaction_type STRING, amount_inr DOUBLE, state STRING, city STRING, "
        "city_tier STRING, age_group STRING, gender STRING, annual_income_lakh DOUBLE, "
        "payment_mode STRING, kyc_status STRING, line_no BIGINT"),
    "nav_feed": _schema(
        "scheme_code BIGINT, scheme_name STRING, fetched_at TIMESTAMP, payload STRING"),
    "scheme_performance": _schema(
        "amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING, "
        "plan STRING, return_1yr_pct STRING, return_3yr_pct STRING, "
        "return_5yr_pct STRING, benchmark_3yr_pct STRING, alpha DOUBLE, beta DOUBLE, "
        "sharpe_ratio DOUBLE, sortino_ratio DOUBLE, std_dev_ann_pct DOUBLE, "
        "max_drawdown_pct DOUBLE, aum_crore DOUBLE, expense_ratio_pct DOUBLE, "
        "morningstar_rating INT, risk_grade STRING"),
    "portfolio_holdings": _schema(
        "amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, "
        "weight_pct DOUBLE, market_value_cr DOUBLE, current_price_inr DOUBLE, "
        "portfolio_date DATE"),
    "benchmark_map": _schema("benchmark_label STRING, index_name STRING"),
    "benchmark_indices": _schema(
        "index_name STRING, date DATE, close_value DOUBLE"),
    "aum_by_fund_house": _schema(
        "date DATE, fund_house STRING, aum_lakh_crore DOUBLE, aum_crore DOUBLE, "
        "num_schemes BIGINT"),
    "monthly_sip_inflows": _schema(
        "month STRING, sip_inflow_crore DOUBLE, active_sip_accounts_crore DOUBLE, "
        "new_sip_accounts_lakh DOUBLE, sip_aum_lakh_crore DOUBLE, yoy_growth_pct DOUBLE"),
    "category_inflows": _schema(
        "month STRING, category STRING, net_inflow_crore DOUBLE"),
    "industry_folio_count": _schema(
        "month STRING, total_folios_crore DOUBLE, equity_folios_crore DOUBLE, "
        "debt_folios_crore DOUBLE, hybrid_folios_crore DOUBLE, others_folios_crore DOUBLE"),
}

# The ten tables landed by the batch job, in landing order.
LANDED_TABLES = [
    "fund_master", "nav_history", "investor_transactions", "scheme_performance",
    "portfolio_holdings", "benchmark_indices", "aum_by_fund_house",
    "monthly_sip_inflows", "category_inflows", "industry_folio_count",
]

# Every raw table, the feed included, in profiling order.
RAW_TABLES = [
    "fund_master", "nav_history", "investor_transactions", "nav_feed",
    "scheme_performance", "portfolio_holdings", "benchmark_indices",
    "aum_by_fund_house", "monthly_sip_inflows", "category_inflows",
    "industry_folio_count",
]
