"""Report jobs agree with DuckDB SQL stating the same results."""

import pytest

from navlytics.plans import reports
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "sip_by_state": (reports.sip_by_state, reports.SIP_BY_STATE_SQL),
    "inflow_by_type": (reports.inflow_by_type, reports.INFLOW_BY_TYPE_SQL),
    "kyc_distribution": (reports.kyc_distribution, reports.KYC_DISTRIBUTION_SQL),
    "sip_city_tier_share": (reports.sip_city_tier_share, reports.SIP_CITY_TIER_SHARE_SQL),
    "transaction_type_split": (reports.transaction_type_split, reports.TRANSACTION_TYPE_SPLIT_SQL),
    "average_sip_by_age": (reports.average_sip_by_age, reports.AVERAGE_SIP_BY_AGE_SQL),
    "monthly_transaction_volume": (reports.monthly_transaction_volume,
                                   reports.MONTHLY_TRANSACTION_VOLUME_SQL),
    "top_states_by_sip": (reports.top_states_by_sip, reports.TOP_STATES_BY_SIP_SQL),
    "top_states_by_amount": (reports.top_states_by_amount, reports.TOP_STATES_BY_AMOUNT_SQL),
    "investor_slices": (reports.investor_slices, reports.INVESTOR_SLICES_SQL),
    "low_cost_high_return_funds": (reports.low_cost_high_return_funds,
                                   reports.LOW_COST_HIGH_RETURN_FUNDS_SQL),
    "best_sharpe_per_category": (reports.best_sharpe_per_category,
                                 reports.BEST_SHARPE_PER_CATEGORY_SQL),
    "risk_return_points": (reports.risk_return_points, reports.RISK_RETURN_POINTS_SQL),
    "fund_performance_table": (reports.fund_performance_table, reports.FUND_PERFORMANCE_TABLE_SQL),
    "top_funds_by_aum": (reports.top_funds_by_aum, reports.TOP_FUNDS_BY_AUM_SQL),
    "top_equity_funds": (reports.top_equity_funds, reports.TOP_EQUITY_FUNDS_SQL),
    "monthly_aum_by_house": (reports.monthly_aum_by_house, reports.MONTHLY_AUM_BY_HOUSE_SQL),
    "peak_aum_by_year": (reports.peak_aum_by_year, reports.PEAK_AUM_BY_YEAR_SQL),
    "sip_inflow_series": (reports.sip_inflow_series, reports.SIP_INFLOW_SERIES_SQL),
    "folio_series": (reports.folio_series, reports.FOLIO_SERIES_SQL),
    "sector_allocation": (reports.sector_allocation, reports.SECTOR_ALLOCATION_SQL),
    "industry_aum_trend": (reports.industry_aum_trend, reports.INDUSTRY_AUM_TREND_SQL),
    "top_houses_latest_aum": (reports.top_houses_latest_aum, reports.TOP_HOUSES_LATEST_AUM_SQL),
    "top_categories_by_inflow": (reports.top_categories_by_inflow,
                                 reports.TOP_CATEGORIES_BY_INFLOW_SQL),
    "category_inflow_matrix": (reports.category_inflow_matrix, reports.CATEGORY_INFLOW_MATRIX_SQL),
    "dashboard_kpis": (reports.dashboard_kpis, reports.DASHBOARD_KPIS_SQL),
    "sip_vs_index": (reports.sip_vs_index, reports.SIP_VS_INDEX_SQL),
    "nav_trend": (reports.nav_trend, reports.NAV_TREND_SQL),
    "monthly_average_nav": (reports.monthly_average_nav, reports.MONTHLY_AVERAGE_NAV_SQL),
    "fund_nav_history": (reports.fund_nav_history, reports.FUND_NAV_HISTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), duckdb_result(folder, sql))
