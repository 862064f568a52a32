"""Performance jobs agree with DuckDB SQL stating the same results."""

import pytest

from navlytics.plans import performance as perf
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

CASES = {
    "fund_risk_profile": (perf.fund_risk_profile, perf.FUND_RISK_PROFILE_SQL),
    "alpha_beta_report": (perf.alpha_beta_report, perf.ALPHA_BETA_REPORT_SQL),
    "fund_scorecard": (perf.fund_scorecard, perf.FUND_SCORECARD_SQL),
    "sharpe_recommender_table": (perf.sharpe_recommender_table, perf.SHARPE_RECOMMENDER_TABLE_SQL),
    "recommend_by_risk": (perf.recommend_by_risk, perf.RECOMMEND_BY_RISK_SQL),
    "var_cvar_report": (perf.var_cvar_report, perf.VAR_CVAR_REPORT_SQL),
    "riskiest_funds": (perf.riskiest_funds, perf.RISKIEST_FUNDS_SQL),
    "performance_summary": (perf.performance_summary, perf.PERFORMANCE_SUMMARY_SQL),
    "tracking_error": (perf.tracking_error, perf.TRACKING_ERROR_SQL),
    "fund_vs_benchmark": (perf.fund_vs_benchmark, perf.FUND_VS_BENCHMARK_SQL),
    "nav_panel_fill": (perf.nav_panel_fill, perf.NAV_PANEL_FILL_SQL),
    "drawdown_episodes": (perf.drawdown_episodes, perf.DRAWDOWN_EPISODES_SQL),
    "rolling_returns": (perf.rolling_returns, perf.ROLLING_RETURNS_SQL),
    "hedged_fund_returns": (perf.hedged_fund_returns, perf.HEDGED_FUND_RETURNS_SQL),
    "rolling_sharpe_leaders": (perf.rolling_sharpe_leaders, perf.ROLLING_SHARPE_LEADERS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_performance_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), duckdb_result(folder, sql))
