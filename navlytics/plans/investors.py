"""Investor jobs over the cleaned transaction log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from navlytics.operators import distributions, forecast, gains, investors, positions, recommend, reports
from navlytics.plans.inputs import (CLEAN_NAV_CTE, CLEAN_TRANSACTIONS_CTE, DIM_FUND_CTE,
                                    clean_nav, clean_txn, clean_txn_rows, dim_fund, nav_calendar)

log = logging.getLogger(__name__)


def investor_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return investors.investor_cohorts(clean_txn_rows(spark, root), dim_fund(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return investors.cohort_retention(clean_txn_rows(spark, root))


def sip_continuity(spark: SparkSession, root: str) -> DataFrame:
    """SIP continuity per eligible investor; the headline rate is logged."""
    result = investors.sip_continuity(clean_txn_rows(spark, root))
    if log.isEnabledFor(logging.INFO):
        rate = investors.sip_continuity_rate(result).first()
        log.info("SIP continuity: %d eligible, %d healthy, %d at risk, %.2f%% healthy",
                 rate.eligible, rate.healthy, rate.at_risk, rate.rate_pct)
    return result


def sip_continuity_rate(spark: SparkSession, root: str) -> DataFrame:
    return investors.sip_continuity_rate(investors.sip_continuity(clean_txn_rows(spark, root)))


def investor_profile(spark: SparkSession, root: str) -> DataFrame:
    return investors.investor_profile(clean_txn_rows(spark, root))


def investors_by_state_approx(spark: SparkSession, root: str) -> DataFrame:
    return investors.investors_by_state_approx(clean_txn_rows(spark, root))


def recommend_by_history(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_by_history(clean_txn_rows(spark, root), dim_fund(spark, root))


def sip_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    first, last = nav_calendar(spark, root)
    return reports.sip_yoy_growth(clean_txn_rows(spark, root), first, last)


def sip_amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return distributions.sip_amount_box_stats(clean_txn_rows(spark, root),
                                              investors.AGE_GROUPS)


def sip_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return distributions.sip_amount_quantiles_approx(clean_txn_rows(spark, root))


def sip_demographic_share(spark: SparkSession, root: str) -> DataFrame:
    sips = clean_txn_rows(spark, root).filter("transaction_type = 'SIP'")
    return distributions.share_by_dimensions(sips, ["age_group", "gender"])


def investor_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Units and present value of every investor's position in every fund."""
    return positions.investor_holdings(clean_txn_rows(spark, root), clean_nav(spark, root))


def investor_returns(spark: SparkSession, root: str) -> DataFrame:
    """The annual return each investor earned, given when they bought and redeemed."""
    return positions.investor_returns(clean_txn_rows(spark, root), clean_nav(spark, root),
                                      nav_calendar(spark, root)[1])


def realised_gains_fifo(spark: SparkSession, root: str) -> DataFrame:
    """The gain of every redemption against the investor's oldest purchases of the fund."""
    return gains.realised_gains(clean_txn(spark, root), clean_nav(spark, root))


def sip_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long investors keep up their SIPs, by the year in which they began."""
    return investors.sip_survival_curve(clean_txn_rows(spark, root))


def sip_lapse_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Which active SIP investors will stop paying, with a test on the last ninety days."""
    return forecast.sip_lapse_forecast(clean_txn_rows(spark, root))


# DuckDB SQL stating what the investor jobs return, over the raw tables; the
# tests run it beside the Spark jobs and compare the results.

INVESTOR_COHORTS_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}, {DIM_FUND_CTE},
c AS (SELECT investor_id, year(min(transaction_date)) AS cohort_year FROM clean_txn GROUP BY 1),
t AS (SELECT x.*, c.cohort_year FROM clean_txn x JOIN c USING (investor_id)),
per AS (
  SELECT cohort_year, count(DISTINCT investor_id) AS investor_count,
         avg(amount_inr) FILTER (WHERE transaction_type = 'SIP') AS avg_sip_amount,
         sum(amount_inr) AS total_invested
  FROM t GROUP BY 1
),
fund_sums AS (
  SELECT cohort_year, amfi_code, sum(amount_inr) AS s FROM t WHERE amfi_code IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT cohort_year, amfi_code AS top_fund_code FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_year ORDER BY s DESC, amfi_code) AS rn
    FROM fund_sums) WHERE rn = 1
)
SELECT p.cohort_year, p.investor_count, p.avg_sip_amount, p.total_invested,
       p.total_invested / p.investor_count AS avg_investment_per_investor, top.top_fund_code,
       (SELECT any_value(scheme_name) FROM dim_fund f WHERE f.amfi_code = top.top_fund_code) AS top_fund
FROM per p LEFT JOIN top USING (cohort_year)"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
a AS (SELECT DISTINCT investor_id, date_trunc('month', transaction_date) AS m FROM clean_txn),
c AS (SELECT investor_id, min(m) AS cohort_month FROM a GROUP BY 1),
cells AS (
  SELECT c.cohort_month,
         CAST(12 * (year(a.m) - year(c.cohort_month)) + month(a.m) - month(c.cohort_month) AS INT)
           AS month_index,
         count(*) AS investors
  FROM a JOIN c USING (investor_id) GROUP BY 1, 2
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, month_index, investors,
       investors / max(investors) FILTER (WHERE month_index = 0) OVER (PARTITION BY cohort_month)
         AS retention
FROM cells"""

SIP_CONTINUITY_CTE = f"""{CLEAN_TRANSACTIONS_CTE},
sip_continuity AS (
  SELECT investor_id, count(*) AS sip_count,
         (max(transaction_date) - min(transaction_date)) / (count(*) - 1) AS avg_gap_days,
         CASE WHEN (max(transaction_date) - min(transaction_date)) / (count(*) - 1) > 35
              THEN 'at-risk' ELSE 'healthy' END AS status
  FROM clean_txn WHERE transaction_type = 'SIP' GROUP BY investor_id HAVING count(*) >= 6
)"""

SIP_CONTINUITY_SQL = f"""WITH {SIP_CONTINUITY_CTE}
SELECT * FROM sip_continuity"""

SIP_CONTINUITY_RATE_SQL = f"""WITH {SIP_CONTINUITY_CTE}
SELECT count(*) AS eligible, count(*) FILTER (WHERE status = 'healthy') AS healthy,
       count(*) FILTER (WHERE status = 'at-risk') AS at_risk,
       coalesce(100.0 * count(*) FILTER (WHERE status = 'healthy') / nullif(count(*), 0), 0.0)
         AS rate_pct
FROM sip_continuity"""

SIP_YOY_GROWTH_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}, {CLEAN_NAV_CTE},
y AS (
  SELECT year(transaction_date) AS year, sum(amount_inr) AS total_sip FROM clean_txn
  WHERE transaction_type = 'SIP'
    AND transaction_date BETWEEN (SELECT min(date) FROM clean_nav) AND (SELECT max(date) FROM clean_nav)
  GROUP BY 1
),
l AS (SELECT *, lag(total_sip) OVER (ORDER BY year) AS prev_year_sip FROM y)
SELECT year, total_sip, prev_year_sip,
       round(100.0 * (total_sip - prev_year_sip) / prev_year_sip, 2) AS yoy_growth_pct
FROM l"""

SIP_DEMOGRAPHIC_SHARE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
p AS (
  SELECT 'age_group' AS dimension, age_group AS value FROM clean_txn WHERE transaction_type = 'SIP'
  UNION ALL
  SELECT 'gender', gender FROM clean_txn WHERE transaction_type = 'SIP'
),
c AS (SELECT dimension, value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, value, n, 100.0 * n / sum(n) OVER (PARTITION BY dimension) AS pct FROM c"""

INVESTOR_PROFILE_SQL = f"""WITH {SIP_CONTINUITY_CTE}
SELECT t.investor_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       year(min(transaction_date)) AS cohort_year, count(*) AS txn_count,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0.0) AS sip_amount,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'LUMPSUM'), 0.0) AS lumpsum_amount,
       coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'REDEMPTION'), 0.0)
         AS redemption_amount,
       count(DISTINCT amfi_code) AS funds, any_value(s.status) AS sip_status,
       arg_max(kyc_status, (transaction_date, line_no)) AS latest_kyc
FROM clean_txn t LEFT JOIN sip_continuity s USING (investor_id)
GROUP BY t.investor_id"""

RECOMMEND_BY_HISTORY_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE}, {DIM_FUND_CTE},
cat_sums AS (
  SELECT t.investor_id, f.category, sum(t.amount_inr) AS s
  FROM clean_txn t JOIN dim_fund f USING (amfi_code) WHERE f.category IS NOT NULL GROUP BY 1, 2
),
fav AS (
  SELECT investor_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY s DESC, category) AS rn
    FROM cat_sums) WHERE rn = 1
),
traded AS (SELECT DISTINCT investor_id, amfi_code FROM clean_txn WHERE amfi_code IS NOT NULL),
cand AS (
  SELECT fav.investor_id, f.amfi_code, f.scheme_name, f.category, f.expense_ratio_pct
  FROM fav JOIN dim_fund f USING (category)
  WHERE NOT EXISTS (SELECT 1 FROM traded x WHERE x.investor_id = fav.investor_id
                                              AND x.amfi_code = f.amfi_code)
)
SELECT * FROM (
  SELECT investor_id, row_number() OVER (PARTITION BY investor_id
                                         ORDER BY expense_ratio_pct NULLS LAST, amfi_code) AS rank,
         amfi_code, scheme_name, category, expense_ratio_pct FROM cand)
WHERE rank <= 3"""

SIP_AMOUNT_BOX_STATS_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
s AS (SELECT age_group, amount_inr FROM clean_txn WHERE transaction_type = 'SIP'),
q AS (
  SELECT age_group, quantile_cont(amount_inr, 0.25) AS q1, quantile_cont(amount_inr, 0.5) AS median,
         quantile_cont(amount_inr, 0.75) AS q3
  FROM s WHERE age_group IN ('18-25', '25-35', '35-45', '45-55', '55+') GROUP BY 1
)
SELECT q.age_group, q1, median, q3,
       min(amount_inr) FILTER (WHERE amount_inr >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(amount_inr) FILTER (WHERE amount_inr <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE amount_inr < q1 - 1.5 * (q3 - q1) OR amount_inr > q3 + 1.5 * (q3 - q1))
         AS outliers,
       (SELECT quantile_cont(amount_inr, 0.95) FROM s) AS p95_all
FROM q JOIN s USING (age_group) GROUP BY q.age_group, q1, median, q3"""

INVESTOR_HOLDINGS_SQL = f"""WITH {CLEAN_NAV_CTE}, {CLEAN_TRANSACTIONS_CTE},
last_prices AS (SELECT amfi_code, arg_max(nav, date) AS last_nav FROM clean_nav GROUP BY 1),
trades AS (
  SELECT t.investor_id, t.amfi_code, t.amount_inr AS amount, t.transaction_type = 'REDEMPTION' AS sold, n.nav
  FROM clean_txn t LEFT JOIN clean_nav n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date
  WHERE t.transaction_type <> 'OTHER' AND t.amfi_code IS NOT NULL
),
held AS (
  SELECT investor_id, amfi_code, coalesce(sum(CASE WHEN sold THEN -amount ELSE amount END / nav), 0) AS units,
         coalesce(sum(amount) FILTER (WHERE NOT sold AND nav IS NOT NULL), 0) AS invested,
         coalesce(sum(amount) FILTER (WHERE sold AND nav IS NOT NULL), 0) AS redeemed,
         count(*) FILTER (WHERE nav IS NULL) AS unpriced_rows
  FROM trades GROUP BY 1, 2
)
SELECT h.*, last_nav, units * last_nav AS current_value FROM held h LEFT JOIN last_prices USING (amfi_code)"""

SIP_SURVIVAL_CURVE_SQL = f"""WITH {CLEAN_TRANSACTIONS_CTE},
sips AS (SELECT * FROM clean_txn WHERE transaction_type = 'SIP'),
spans AS (
  SELECT year(min(transaction_date)) AS start_year,
         12 * (year(max(transaction_date)) - year(min(transaction_date)))
           + month(max(transaction_date)) - month(min(transaction_date)) AS length,
         max(transaction_date) <= (SELECT max(transaction_date) FROM sips) - 90 AS gone
  FROM sips GROUP BY investor_id
),
months AS (SELECT start_year, unnest(range(max(length) + 1)) AS month FROM spans GROUP BY 1),
counts AS (
  SELECT m.start_year, m.month, count(*) AS at_risk, count(*) FILTER (WHERE gone AND length = m.month) AS stopped
  FROM months m JOIN spans s ON s.start_year = m.start_year AND s.length >= m.month GROUP BY 1, 2
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY start_year ORDER BY month) AS survival FROM counts"""

# Purchases and redemptions as stretches on a line of units, joined where they overlap.
REALISED_GAINS_FIFO_SQL = f"""WITH {CLEAN_NAV_CTE}, {CLEAN_TRANSACTIONS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY line_no) AS id FROM clean_txn),
trades AS (
  SELECT investor_id, t.amfi_code, id, n.date, n.nav, transaction_type = 'REDEMPTION' AS sold, amount_inr / n.nav AS units
  FROM numbered t JOIN clean_nav n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date WHERE transaction_type <> 'OTHER'
),
totals AS (
  SELECT *, coalesce(sum(units) FILTER (WHERE NOT sold) OVER w, 0) AS bought, coalesce(sum(units) FILTER (WHERE sold) OVER w, 0) AS asked
  FROM trades WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY date, id ROWS UNBOUNDED PRECEDING)
),
limited AS (SELECT *, asked + least(0, min(bought - asked) OVER (PARTITION BY investor_id, amfi_code ORDER BY date, id)) AS taken FROM totals),
lines AS (SELECT *, coalesce(lag(taken) OVER (PARTITION BY investor_id, amfi_code ORDER BY date, id), 0) AS before FROM limited),
pieces AS (
  SELECT r.investor_id, r.amfi_code, r.id AS redemption_id, r.date AS redemption_date, r.nav, p.id AS purchase_id,
         p.date AS purchase_date, p.nav AS paid, least(r.taken, p.bought) - greatest(r.before, p.bought - p.units) AS units
  FROM lines r JOIN lines p ON p.investor_id = r.investor_id AND p.amfi_code = r.amfi_code AND r.sold AND NOT p.sold
  UNION ALL
  SELECT investor_id, amfi_code, id, date, nav, NULL, NULL, NULL, units - (taken - before) FROM lines WHERE sold
)
SELECT investor_id, amfi_code, redemption_id, redemption_date, purchase_id, purchase_date, units, units * nav AS proceeds,
       units * paid AS cost, units * nav - units * paid AS gain, redemption_date - purchase_date AS held_days
FROM pieces WHERE units >= 0.0001"""
