"""Streams over both table layouts, checked columns, strict text, kept baskets and written reports."""

import datetime
import os
import shutil
import tempfile

import pytest

from navlytics.functions.dates import parse_dmy_dash, parse_mixed_date
from navlytics.functions.numeric import parse_plain_decimal
from navlytics.operators import portfolio
from navlytics.plans import performance, quality
from navlytics.session import job_dir
from navlytics.sources.raw import read_table
from tests.conftest import data_dir


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and a.count() == b.count()


def test_job_folder_of_an_address_does_not_depend_on_the_working_folder(spark, scratch, monkeypatch):
    before = job_dir(spark, "s3a://bucket/raw/", "job")
    monkeypatch.chdir(scratch)
    assert job_dir(spark, "s3a://bucket/raw", "job") == before


def test_profile_shows_stored_columns(spark, scratch):
    for table in quality.RAW_TABLES:
        os.symlink(f"{data_dir('sf0.001')}/{table}.parquet", f"{scratch}/{table}.parquet")
    os.unlink(f"{scratch}/category_inflows.parquet")
    spark.range(3).toDF("unexpected").write.parquet(f"{scratch}/category_inflows.parquet")
    found = quality.table_profile(spark, scratch).filter("table_name = 'category_inflows'").collect()
    assert [(r.column_name, r.data_type, r.rows) for r in found] == [("unexpected", "bigint", 3)]


def test_text_after_a_value_is_not_ignored(spark):
    row = spark.createDataFrame([("12.5\n", "01-02-2024\n", "2024-02-01\n")], "n string, d string, i string").select(
        parse_plain_decimal("n"), parse_dmy_dash("d"), parse_mixed_date("i", True), parse_mixed_date("d", True)).first()
    assert list(row) == [None] * 4


def test_basket_without_common_dates_stays(spark):
    day = datetime.date(2024, 1, 1)
    returns = spark.createDataFrame([(c, day + datetime.timedelta(c), 0.01) for c in range(1, 6)],
                                    "amfi_code bigint, date date, r double")
    baskets = spark.createDataFrame([(1, c, c) for c in range(1, 6)], "basket int, position int, amfi_code bigint")
    cov = portfolio.return_covariance(returns, baskets)
    assert [(r.cov, r.mean_a) for r in cov.collect()] == [(None, None)] * 25
    assert list(portfolio.portfolio_performance(cov).first()) == [1, None, None, None]
    frontier = portfolio.frontier_candidates(cov)
    assert frontier.count() == frontier.filter("sharpe IS NULL AND portfolio_return IS NULL").count() == 2000
    assert portfolio.max_sharpe_portfolio(cov).isEmpty()


@pytest.mark.parametrize("job, written", [
    (performance.fund_scorecard, ["scorecard", "alpha_beta"]),
    (performance.fund_scorecard_strict, ["scorecard", "alpha_beta"]),
    (performance.alpha_beta_report, [""]), (performance.performance_summary, [""]),
    (performance.var_cvar_report, [""]), (performance.sharpe_recommender_table, [""])])
def test_reports_are_written_and_replaced(spark, scratch, job, written):
    first = job(spark, data_dir("sf0.001"), scratch).toPandas()
    again = job(spark, data_dir("sf0.001"), scratch).toPandas()
    assert len(first) and first.equals(again)
    assert spark.read.parquet(f"{scratch}/{written[0]}").toPandas().equals(first)
    assert all(spark.read.parquet(f"{scratch}/{name}").count() for name in written)


def test_var_report_is_worst_first(spark, scratch):
    report = performance.var_cvar_report(spark, data_dir("sf0.01"), scratch).toPandas()
    assert report["var_95"].dropna().is_monotonic_increasing


def test_approximate_var_has_nearly_the_right_rank(spark, sf0001):
    """The approximate percentile lies between close neighbours of the exact rank."""
    from navlytics.operators.metrics import fund_returns
    from navlytics.plans.inputs import clean_nav
    approximate = performance.historical_var_approx(spark, sf0001).toPandas()
    value = next(c for c in approximate.columns if c.startswith("var"))
    code = approximate.columns[0]
    returns = fund_returns(clean_nav(spark, sf0001)).toPandas().dropna().groupby("amfi_code")["r"]
    for row in approximate.dropna().to_dict("records"):
        own = returns.get_group(row[code])
        assert (own < row[value]).mean() <= 0.06 and (own <= row[value]).mean() >= 0.04


def test_top_funds_start_at_100(spark, sf001):
    series = performance.top_funds_vs_benchmarks(spark, sf001).toPandas()
    first = series.sort_values("date").groupby(["series_name", "amfi_code"], dropna=False)["value_100"].first()
    assert 3 <= len(first) <= 7 and (first == 100).all()
