"""Investor positions, money-weighted returns, merged prices and the lapse forecast."""

import datetime
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.operators import cleaning, forecast
from navlytics.plans import investors
from navlytics.plans.inputs import clean_txn_rows
from tests.conftest import data_dir

DAY = datetime.date(2020, 1, 1)
TRADES = "investor_id string, transaction_date date, amfi_code bigint, transaction_type string, amount_inr double"


def after(days: int) -> datetime.date:
    return DAY + datetime.timedelta(days)


def prices(spark, rows):
    return spark.createDataFrame([(1, after(d), nav) for d, nav in rows], "amfi_code bigint, date date, nav double")


def test_investor_returns_need_no_library_on_workers(tmp_path):
    """Runs from another folder, with the library on the driver's search path alone."""
    code = f"""
import sys
sys.path.insert(0, {os.getcwd()!r})
from navlytics.plans import investors
from navlytics.session import build_session
spark = build_session("local[2]", checkpoint_dir={str(tmp_path)!r})
assert investors.investor_returns(spark, {data_dir("sf0.001")!r}).toPandas().annual_return.notna().any()
"""
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "SPARK_HOME")}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)


def test_investor_returns_agree_with_positions(spark, sf001):
    held = investors.investor_holdings(spark, sf001).toPandas()
    held = held[held.invested + held.redeemed > 0].fillna({"current_value": 0})
    sums = held.groupby("investor_id")[["invested", "redeemed", "current_value"]].sum()
    found = investors.investor_returns(spark, sf001).toPandas().set_index("investor_id").loc[sums.index]
    assert np.allclose(found[sums.columns], sums)
    assert found.annual_return.notna().mean() > 0.5
    assert found.annual_return.dropna().between(-0.99, 10).all()


def test_feed_prices_fill_only_what_the_file_lacks(spark):
    of_file = prices(spark, [(0, 10.0), (3, 13.0)])
    fetched = spark.createDataFrame(
        [(1, after(0), 99.0), (1, after(1), 11.0), (1, after(2), 0.0), (1, after(4), 14.0), (2, after(0), 5.0)],
        "amfi_code bigint, date date, nav double")
    assert sorted(map(tuple, cleaning.merge_feed_prices(of_file, fetched).collect())) == [
        (1, after(0), 10.0, "file"), (1, after(1), 11.0, "feed"), (1, after(2), 11.0, "carried"),
        (1, after(3), 13.0, "file"), (1, after(4), 14.0, "feed"), (2, after(0), 5.0, "feed")]


def test_lapse_forecast_ranks_lapsed_investors_first(spark):
    found = investors.sip_lapse_forecast(spark, data_dir("sf0.1")).toPandas()
    assert not found.duplicated(["investor_id", "as_of"]).any()
    assert found.lapse_probability.between(0, 1).all()
    tested = found[found.lapsed.notna()]
    assert tested.as_of.nunique() == 1 and found.as_of.nunique() == 2
    lapsed = tested.lapsed.astype(bool)
    ranks, n = tested.lapse_probability.rank(), lapsed.sum()
    assert (ranks[lapsed].sum() - n * (n + 1) / 2) / (n * (len(tested) - n)) > 0.65


def test_lapse_forecast_knows_nothing_of_later_payments(spark, sf001):
    txn = clean_txn_rows(spark, sf001)
    tested = forecast.sip_lapse_forecast(txn).filter("lapsed is not null").toPandas()
    as_of = tested.as_of.iloc[0]
    # Ends the shortened log on the same day, with an investor of its own.
    last = spark.createDataFrame([("last", as_of, 1, "SIP", 1.0)], TRADES)
    earlier = txn.filter(F.col("transaction_date") <= F.lit(as_of)).select(*last.columns).union(last)
    again = forecast.sip_lapse_forecast(earlier).filter(F.col("as_of") == F.lit(as_of)).toPandas()
    scores = again[again.investor_id != "last"].set_index("investor_id").lapse_probability
    assert scores.to_dict() == tested.set_index("investor_id").lapse_probability.to_dict()


def test_lapse_forecast_with_little_history(spark):
    txn = spark.createDataFrame([("a", after(0), 1, "SIP", 1.0), ("b", after(-100), 1, "SIP", 1.0)], TRADES)
    found = {(r.investor_id, r.as_of): (r.lapse_probability, r.lapsed) for r in forecast.sip_lapse_forecast(txn).collect()}
    assert found[("b", after(-90))] == (0.5, True)
    assert found[("a", after(0))][1] is None and 0 < found[("a", after(0))][0] <= 1
    assert forecast.sip_lapse_forecast(txn.limit(0)).count() == 0
