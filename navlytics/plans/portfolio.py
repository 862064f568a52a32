"""Portfolio and distribution jobs over cleaned NAV and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlytics.operators import cleaning, distributions, metrics, portfolio
from navlytics.operators.cleaning import first_valid_nav, valid_nav_rows
from navlytics.plans.inputs import (CLEAN_NAV_CTE, CLEAN_PERFORMANCE_CTE, DIM_FUND_CTE, clean_nav,
                                    clean_perf, dim_fund, raw)
from navlytics.session import materialize


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fund_returns(clean_nav(spark, root))


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    return distributions.return_moments(_returns(spark, root))


def return_outliers(spark: SparkSession, root: str) -> DataFrame:
    return distributions.return_outliers(_returns(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distributions.return_histogram(spark, _returns(spark, root))


def return_density(spark: SparkSession, root: str) -> DataFrame:
    return distributions.return_density(_returns(spark, root))


def _nav_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes present in cleaned NAV (every fund with one valid price)."""
    return valid_nav_rows(raw(spark, root, "nav_history")).select("amfi_code").distinct()


def return_correlation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Correlation matrix of the ten largest funds by supplied AUM.

    The selection is the first ``k`` performance rows by AUM whose codes are
    in the fund master and have a valid price.  It holds at most ``k`` codes,
    a bound fixed by the request, not by the data: it is taken with a
    map-side top-k, brought to the driver once, and reaches the NAV scan as
    a pushed-down ``IN`` filter.  NAV cleaning works fund by fund, so only
    the chosen funds' rows are read and cleaned; the work follows the size
    of the selection, not of the whole NAV file.
    """
    perf = clean_perf(spark, root)
    first_rows = (perf.orderBy(F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc())
                  .select("amfi_code").limit(k))
    top = first_rows.join(dim_fund(spark, root).select("amfi_code"), "amfi_code", "left_semi")
    codes = sorted({row.amfi_code for row in top.collect()})
    raw_nav = raw(spark, root, "nav_history").filter(F.col("amfi_code").isin(codes))
    priced = sorted(row.amfi_code for row in
                    first_valid_nav(raw_nav).select("amfi_code").distinct().collect())
    code_type = raw_nav.schema["amfi_code"].dataType.simpleString()
    selected = spark.createDataFrame([(i + 1, c) for i, c in enumerate(priced)],
                                     f"position int, amfi_code {code_type}")
    returns = metrics.fund_returns(cleaning.clean_nav_history(raw_nav))
    return portfolio.return_correlation(returns, selected)


def _covariance(spark: SparkSession, root: str) -> DataFrame:
    """Covariances of the baskets; only their members' prices are cleaned."""
    baskets = materialize(portfolio.equity_baskets(dim_fund(spark, root), _nav_codes(spark, root)))
    members = raw(spark, root, "nav_history").join(baskets.select("amfi_code"), "amfi_code", "left_semi")
    return portfolio.return_covariance(metrics.fund_returns(cleaning.clean_nav_history(members)), baskets)


def return_covariance(spark: SparkSession, root: str) -> DataFrame:
    return _covariance(spark, root)


def portfolio_performance(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_performance(_covariance(spark, root))


def frontier_candidates(spark: SparkSession, root: str, n: int = 2000,
                        seed: int = 42) -> DataFrame:
    return portfolio.frontier_candidates(_covariance(spark, root), n, seed)


def max_sharpe_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.max_sharpe_portfolio(_covariance(spark, root))


def nav_projection_bands(spark: SparkSession, root: str, steps: int = 1260,
                         paths: int = 1000, seed: int = 42) -> DataFrame:
    return portfolio.nav_projection_bands(clean_nav(spark, root), steps, paths, seed)


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.sector_concentration(raw(spark, root, "portfolio_holdings"),
                                          dim_fund(spark, root))


def concentration_extremes(spark: SparkSession, root: str) -> DataFrame:
    holdings = raw(spark, root, "portfolio_holdings")
    latest = holdings.agg(F.max("portfolio_date")).scalar()
    hhi = portfolio.sector_concentration(holdings, dim_fund(spark, root))
    return portfolio.concentration_extremes(hhi, latest)


# DuckDB SQL stating what the distribution and portfolio jobs return, over
# the raw tables; the tests run it beside the Spark jobs and compare.

RETURN_MOMENTS_SQL = f"""WITH {CLEAN_NAV_CTE},
r AS (SELECT r FROM nav_returns WHERE r IS NOT NULL),
m AS (SELECT count(*) AS n, avg(r) AS mean FROM r),
c AS (SELECT avg(pow(r - mean, 2)) AS m2, avg(pow(r - mean, 3)) AS m3, avg(pow(r - mean, 4)) AS m4
      FROM r, m)
SELECT n, mean, sqrt(m2) AS std, m3 / pow(m2, 1.5) AS skewness, m4 / pow(m2, 2) - 3 AS kurtosis
FROM m, c"""

RETURN_OUTLIERS_SQL = f"""WITH {CLEAN_NAV_CTE},
r AS (SELECT r FROM nav_returns WHERE r IS NOT NULL),
s AS (SELECT avg(r) AS m, stddev_pop(r) AS sd, count(*) AS n FROM r)
SELECT count(*) FILTER (WHERE r > m + 3 * sd OR r < m - 3 * sd) AS outliers,
       100.0 * count(*) FILTER (WHERE r > m + 3 * sd OR r < m - 3 * sd) / any_value(n) AS pct
FROM r, s"""

RETURN_HISTOGRAM_SQL = f"""WITH {CLEAN_NAV_CTE},
r AS (SELECT r FROM nav_returns WHERE r IS NOT NULL),
s AS (SELECT min(r) AS lo, (max(r) - min(r)) / 100 AS w FROM r),
b AS (SELECT CASE WHEN w > 0 THEN least(CAST(floor((r - lo) / w) AS BIGINT) + 1, 100) ELSE 1 END
             AS bin FROM r, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INT) AS bin FROM range(1, 101))
SELECT g.bin, lo + (g.bin - 1) * w AS lo, lo + g.bin * w AS hi, coalesce(c.n, 0) AS n
FROM g CROSS JOIN s LEFT JOIN c USING (bin)"""

RETURN_DENSITY_SQL = f"""WITH {CLEAN_NAV_CTE},
r AS (SELECT r FROM nav_returns WHERE r IS NOT NULL),
s AS (SELECT count(*) AS n, min(r) AS lo, max(r) AS hi,
             stddev_samp(r) * pow(count(*), -0.2) AS h FROM r),
g AS (SELECT CAST(range AS INT) AS point, lo + (hi - lo) * (range - 1) / 199.0 AS x
      FROM range(1, 201), s)
SELECT point, any_value(x) AS x,
       sum(exp(-0.5 * pow((x - r) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, r, s GROUP BY point"""

SECTOR_CONCENTRATION_SQL = f"""WITH {DIM_FUND_CTE},
eq AS (SELECT amfi_code, any_value(scheme_name) AS fund_name FROM dim_fund
       WHERE category = 'Equity' GROUP BY amfi_code),
s AS (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w FROM portfolio_holdings
      WHERE amfi_code IN (SELECT amfi_code FROM eq) GROUP BY 1, 2, 3)
SELECT s.amfi_code, s.portfolio_date, eq.fund_name, sum(pow(w / 100.0, 2)) AS hhi
FROM s JOIN eq USING (amfi_code) GROUP BY 1, 2, 3"""

CONCENTRATION_EXTREMES_SQL = f"""WITH {DIM_FUND_CTE},
eq AS (SELECT amfi_code, any_value(scheme_name) AS fund_name FROM dim_fund
       WHERE category = 'Equity' GROUP BY amfi_code),
s AS (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w FROM portfolio_holdings
      WHERE amfi_code IN (SELECT amfi_code FROM eq)
        AND portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings)
      GROUP BY 1, 2, 3),
h AS (SELECT s.amfi_code, eq.fund_name, sum(pow(w / 100.0, 2)) AS hhi
      FROM s JOIN eq USING (amfi_code) GROUP BY 1, 2)
SELECT * FROM (
  SELECT 'most' AS label, row_number() OVER (ORDER BY hhi DESC, amfi_code) AS rank, amfi_code,
         fund_name, hhi FROM h
  UNION ALL
  SELECT 'least', row_number() OVER (ORDER BY hhi ASC, amfi_code), amfi_code, fund_name, hhi FROM h)
WHERE rank <= 5"""

BASKET_COVARIANCE_CTE = f"""{CLEAN_NAV_CTE}, {DIM_FUND_CTE},
eligible AS (SELECT DISTINCT amfi_code FROM dim_fund WHERE category = 'Equity'
             AND amfi_code IN (SELECT amfi_code FROM clean_nav)),
numbered AS (SELECT amfi_code, row_number() OVER (ORDER BY amfi_code) - 1 AS i FROM eligible),
members AS (SELECT CAST(i // 5 + 1 AS INT) AS basket, amfi_code FROM numbered
            WHERE i < (SELECT count(*) // 5 * 5 FROM eligible)),
br AS (SELECT m.basket, n.amfi_code, n.date, n.r FROM nav_returns n JOIN members m USING (amfi_code)
       WHERE n.r IS NOT NULL),
full_dates AS (SELECT basket, date FROM br GROUP BY 1, 2 HAVING count(*) = 5),
cr AS (SELECT br.* FROM br JOIN full_dates USING (basket, date)),
cov AS (
  SELECT a.basket, a.amfi_code AS fund_a, b.amfi_code AS fund_b,
         CASE WHEN count(*) >= 2 THEN 252 * covar_samp(a.r, b.r) END AS cov,
         CASE WHEN count(*) >= 2 THEN 252 * avg(a.r) END AS mean_a
  FROM cr a JOIN cr b ON a.basket = b.basket AND a.date = b.date GROUP BY 1, 2, 3
)"""

RETURN_COVARIANCE_SQL = f"""WITH {BASKET_COVARIANCE_CTE}
SELECT basket, fund_a, fund_b, cov, mean_a FROM cov"""

PORTFOLIO_PERFORMANCE_SQL = f"""WITH {BASKET_COVARIANCE_CTE},
p AS (SELECT basket, sum(0.2 * mean_a) FILTER (WHERE fund_a = fund_b) AS portfolio_return,
             sqrt(sum(0.04 * cov)) AS portfolio_volatility FROM cov GROUP BY basket)
SELECT basket, portfolio_return, portfolio_volatility,
       CASE WHEN portfolio_volatility > 0 THEN (portfolio_return - 0.07) / portfolio_volatility END
         AS sharpe
FROM p"""

RETURN_CORRELATION_SQL = f"""WITH {CLEAN_NAV_CTE}, {DIM_FUND_CTE}, {CLEAN_PERFORMANCE_CTE},
top AS (SELECT amfi_code FROM clean_perf ORDER BY aum_crore DESC NULLS LAST, amfi_code LIMIT 10),
sel AS (SELECT DISTINCT amfi_code FROM top
        WHERE amfi_code IN (SELECT amfi_code FROM dim_fund)
          AND amfi_code IN (SELECT amfi_code FROM clean_nav)),
k AS (SELECT count(*) AS k FROM sel),
sr AS (SELECT n.amfi_code, n.date, n.r FROM nav_returns n JOIN sel USING (amfi_code)
       WHERE n.r IS NOT NULL),
d AS (SELECT date FROM sr GROUP BY date HAVING count(*) = (SELECT k FROM k)),
cr AS (SELECT sr.* FROM sr JOIN d USING (date)),
pairs AS (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b FROM sel a, sel b),
c AS (
  SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b,
         CASE WHEN count(*) >= 2 AND stddev_samp(a.r) > 0 AND stddev_samp(b.r) > 0
              THEN covar_samp(a.r, b.r) / (stddev_samp(a.r) * stddev_samp(b.r)) END AS corr
  FROM cr a JOIN cr b ON a.date = b.date GROUP BY 1, 2
)
SELECT pairs.fund_a, pairs.fund_b, c.corr FROM pairs LEFT JOIN c USING (fund_a, fund_b)"""
