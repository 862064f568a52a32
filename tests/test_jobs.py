"""Jobs without a SQL statement: checked by round trips, brute force and invariants."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from navlytics.operators import calendar, cleaning, portfolio
from navlytics.plans import performance, quality
from navlytics.plans import portfolio as portfolio_jobs
from navlytics.plans.inputs import clean_nav
from navlytics.sources.schemas import RAW_TABLES
from tests.conftest import data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_frontier_weights_and_metrics(spark):
    folder = data_dir("sf0.01")
    cov = portfolio_jobs.return_covariance(spark, folder).toPandas()
    front = portfolio_jobs.frontier_candidates(spark, folder, n=300).toPandas()
    assert len(front) == 300 * cov.basket.nunique()
    for basket, grp in front.groupby("basket"):
        c = cov[cov.basket == basket].sort_values(["fund_a", "fund_b"])
        k = int(np.sqrt(len(c)))
        matrix = c["cov"].to_numpy().reshape(k, k)
        means = c[c.fund_a == c.fund_b].sort_values("fund_a").mean_a.to_numpy()
        for row in grp.itertuples():
            w = np.array(row.weights)
            assert (w >= 0).all() and abs(w.sum() - 1) < 1e-12
            assert row.portfolio_return == pytest.approx(w @ means, rel=1e-9)
            assert row.portfolio_volatility == pytest.approx(np.sqrt(w @ matrix @ w), rel=1e-9)
    again = portfolio_jobs.frontier_candidates(spark, folder, n=300).repartition(5).toPandas()
    merged = front.merge(again, on=["basket", "portfolio"])
    assert np.allclose(np.stack(merged.weights_x), np.stack(merged.weights_y))


def test_max_sharpe_beats_brute_force(spark):
    folder = data_dir("sf0.01")
    cov = portfolio_jobs.return_covariance(spark, folder).toPandas()
    best = portfolio_jobs.max_sharpe_portfolio(spark, folder).toPandas()
    rng = np.random.default_rng(0)
    for basket, grp in best.groupby("basket"):
        grp = grp.sort_values("amfi_code")
        c = cov[cov.basket == basket].sort_values(["fund_a", "fund_b"])
        k = len(grp)
        matrix = c["cov"].to_numpy().reshape(k, k)
        means = c[c.fund_a == c.fund_b].sort_values("fund_a").mean_a.to_numpy()
        w = grp.weight.to_numpy()
        assert (w >= -1e-12).all() and abs(w.sum() - 1) < 1e-6
        implied = (w @ means - 0.07) / np.sqrt(w @ matrix @ w)
        assert grp.sharpe.iloc[0] == pytest.approx(implied, rel=1e-9)
        samples = rng.dirichlet(np.ones(k) * 0.3, 50000)
        sharpes = (samples @ means - 0.07) / np.sqrt(np.einsum("ij,jk,ik->i", samples, matrix, samples))
        assert grp.sharpe.iloc[0] >= sharpes.max() - 1e-9


def test_projection_bands_start_at_last_nav(spark):
    nav = clean_nav(spark, data_dir("sf0.001"))
    bands = portfolio.nav_projection_bands(nav, steps=50, paths=200, seed=7).toPandas()
    last = nav.groupBy("amfi_code").agg(F.max_by("nav", "date").alias("last")).toPandas()
    start = bands[bands.step == 0].merge(last, on="amfi_code")
    assert np.allclose(start.mean_nav, start["last"]) and np.allclose(start.p5, start["last"])
    assert (bands.p5 <= bands.p95 + 1e-12).all()
    again = portfolio.nav_projection_bands(nav.repartition(3), steps=50, paths=200, seed=7).toPandas()
    key = ["amfi_code", "step"]
    merged = bands.merge(again, on=key)
    assert np.allclose(merged.mean_nav_x, merged.mean_nav_y)


def test_nav_wide_matches_pandas_pivot(spark):
    folder = data_dir("sf0.01")
    nav = clean_nav(spark, folder)
    codes = [100003, 100001, 999999]
    wide = calendar.nav_wide(nav, codes).toPandas()
    pdf = nav.filter(F.col("amfi_code").isin(codes)).toPandas()
    pivot = pdf.pivot(index="date", columns="amfi_code", values="nav")
    assert len(wide) == len(pivot)
    merged = wide.set_index("date")
    for i, code in enumerate(codes, start=1):
        expect = pivot[code] if code in pivot else pd.Series(np.nan, index=pivot.index)
        got = merged[f"nav_{i}"].reindex(pivot.index)
        assert np.allclose(got.astype(float), expect.astype(float), equal_nan=True)
    dup = nav.filter(F.col("amfi_code") == 100001).limit(3)
    with pytest.raises(Exception):
        calendar.nav_wide(nav.unionByName(dup), [100001]).collect()


def test_table_profile_matches_pandas(spark):
    folder = data_dir("odd")
    prof = quality.table_profile(spark, folder).toPandas()
    assert set(prof.table_name) == set(RAW_TABLES)
    for table in ["investor_transactions", "scheme_performance", "nav_history"]:
        pdf = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        sub = prof[prof.table_name == table].set_index("column_name")
        for col in pdf.columns:
            assert sub.loc[col, "rows"] == len(pdf)
            assert sub.loc[col, "nulls"] == pdf[col].isna().sum()
        assert list(sub.sort_values("position").index) == list(pdf.columns)


def _split_into_files(folder: str, table: str, parts: int) -> list[str]:
    arrow = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    order = np.random.default_rng(3).permutation(arrow.num_rows)
    shuffled = arrow.take(order)
    chunks = np.array_split(np.arange(arrow.num_rows), parts)
    staged = scratch()
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(staged, f"part-{i}.parquet")
        pq.write_table(shuffled.slice(int(idx[0]), len(idx)), path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, job, table):
    folder = data_dir("sf0.001")
    parts = _split_into_files(folder, table, 4)
    landing = scratch()
    out = scratch()
    for p in parts[:2]:
        shutil.copy(p, landing)
    job(spark, landing, out, max_files_per_trigger=1)
    for p in parts[2:]:
        shutil.copy(p, landing)
    return job(spark, landing, out, max_files_per_trigger=1), folder


def test_strict_scorecard_by_brute_force(spark):
    folder = data_dir("sf0.001")
    card = performance.fund_scorecard_strict(spark, folder).toPandas().set_index("amfi_code")
    panel = performance.nav_panel_fill(spark, folder).toPandas()
    funds = pd.read_parquet(os.path.join(folder, "fund_master.parquet")).dropna(subset=["amfi_code"])
    panel = panel[panel.amfi_code.isin(funds.amfi_code)]
    for code, grp in panel.groupby("amfi_code"):
        s = grp.sort_values("date").set_index("date").nav
        r = s.pct_change().dropna()
        if code not in card.index:
            continue
        if len(r) >= 252:
            expect = (r.mean() * 252 - 0.065) / (r.std() * np.sqrt(252))
            assert card.loc[code, "sharpe"] == pytest.approx(expect, rel=1e-9)
        dd = (s / s.cummax() - 1)
        assert card.loc[code, "max_drawdown"] == pytest.approx(dd.min())
        end = s.index.max()
        window = s[s.index >= (pd.Timestamp(end) - pd.DateOffset(years=3)).date()]
        years = (window.index[-1] - window.index[0]).days / 365.25
        if years >= 2.7:
            assert card.loc[code, "cagr_3y"] == pytest.approx(
                (window.iloc[-1] / window.iloc[0]) ** (1 / years) - 1, rel=1e-9)
    assert card.total_score.is_monotonic_decreasing
