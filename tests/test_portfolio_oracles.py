"""Distribution and portfolio jobs agree with DuckDB SQL stating the same results."""

import pytest

from navlytics.plans import portfolio as pf
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

CASES = {
    "return_moments": (pf.return_moments, pf.RETURN_MOMENTS_SQL),
    "return_outliers": (pf.return_outliers, pf.RETURN_OUTLIERS_SQL),
    "return_histogram": (pf.return_histogram, pf.RETURN_HISTOGRAM_SQL),
    "return_density": (pf.return_density, pf.RETURN_DENSITY_SQL),
    "sector_concentration": (pf.sector_concentration, pf.SECTOR_CONCENTRATION_SQL),
    "concentration_extremes": (pf.concentration_extremes, pf.CONCENTRATION_EXTREMES_SQL),
    "return_covariance": (pf.return_covariance, pf.RETURN_COVARIANCE_SQL),
    "portfolio_performance": (pf.portfolio_performance, pf.PORTFOLIO_PERFORMANCE_SQL),
    "return_correlation": (pf.return_correlation, pf.RETURN_CORRELATION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_portfolio_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), duckdb_result(folder, sql), rel=1e-6)
