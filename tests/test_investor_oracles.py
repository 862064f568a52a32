"""Investor jobs agree with DuckDB SQL stating the same results."""

import pytest

from navlytics.plans import investors as inv
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

CASES = {
    "investor_cohorts": (inv.investor_cohorts, inv.INVESTOR_COHORTS_SQL),
    "cohort_retention": (inv.cohort_retention, inv.COHORT_RETENTION_SQL),
    "sip_continuity": (inv.sip_continuity, inv.SIP_CONTINUITY_SQL),
    "sip_continuity_rate": (inv.sip_continuity_rate, inv.SIP_CONTINUITY_RATE_SQL),
    "sip_yoy_growth": (inv.sip_yoy_growth, inv.SIP_YOY_GROWTH_SQL),
    "sip_demographic_share": (inv.sip_demographic_share, inv.SIP_DEMOGRAPHIC_SHARE_SQL),
    "investor_profile": (inv.investor_profile, inv.INVESTOR_PROFILE_SQL),
    "investor_holdings": (inv.investor_holdings, inv.INVESTOR_HOLDINGS_SQL),
    "realised_gains_fifo": (inv.realised_gains_fifo, inv.REALISED_GAINS_FIFO_SQL),
    "sip_survival_curve": (inv.sip_survival_curve, inv.SIP_SURVIVAL_CURVE_SQL),
    "recommend_by_history": (inv.recommend_by_history, inv.RECOMMEND_BY_HISTORY_SQL),
    "sip_amount_box_stats": (inv.sip_amount_box_stats, inv.SIP_AMOUNT_BOX_STATS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_investor_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), duckdb_result(folder, sql))
