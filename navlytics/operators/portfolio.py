"""Portfolio analysis: holdings concentration, fund baskets, covariance,
portfolio scoring, random frontiers, the maximum-Sharpe portfolio and NAV
projection bands.

Pairwise statistics are computed per basket of a fixed, small size: the
basket's returns are pivoted into one column per member and every pair's
covariance is one aggregate expression, so no pair rows are generated from
fact rows.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlytics.operators.series import TRADING_DAYS

BASKET_SIZE = 5
RF_PORTFOLIO = 0.07


# ------------------------------------------------------------------ holdings

def sector_concentration(holdings: DataFrame, funds: DataFrame,
                         category: str = "Equity") -> DataFrame:
    """Herfindahl index of sector weights per fund and holdings snapshot."""
    members = funds.filter(F.col("category") == category).select(
        "amfi_code", F.col("scheme_name").alias("fund_name"))
    held = holdings.join(members.select("amfi_code"), "amfi_code", "left_semi")
    sectors = held.groupBy("amfi_code", "portfolio_date", "sector").agg(
        F.sum("weight_pct").alias("_w"))
    hhi = sectors.groupBy("amfi_code", "portfolio_date").agg(
        F.sum(F.pow(F.col("_w") / 100.0, 2)).alias("hhi"))
    return hhi.join(members, "amfi_code").select("amfi_code", "portfolio_date", "fund_name", "hhi")


def concentration_extremes(concentration: DataFrame, latest: Column, k: int = 5) -> DataFrame:
    """The ``k`` most and ``k`` least concentrated funds at the snapshot ``latest``."""
    at = concentration.filter(F.col("portfolio_date") == latest)
    most = Window.orderBy(F.col("hhi").desc(), F.col("amfi_code").asc())
    least = Window.orderBy(F.col("hhi").asc(), F.col("amfi_code").asc())
    top = at.withColumn("rank", F.row_number().over(most)).withColumn("label", F.lit("most"))
    bottom = at.withColumn("rank", F.row_number().over(least)).withColumn("label", F.lit("least"))
    cols = ["label", "rank", "amfi_code", "fund_name", "hhi"]
    return (top.filter(F.col("rank") <= k).select(*cols)
            .unionByName(bottom.filter(F.col("rank") <= k).select(*cols)))


# ------------------------------------------------------------------- baskets

def equity_baskets(funds: DataFrame, nav_codes: DataFrame, size: int = BASKET_SIZE,
                   category: str = "Equity") -> DataFrame:
    """(basket, position, amfi_code): consecutive groups of ``size`` funds by code.

    Ranks one row per fund in a single task; a last, incomplete group is
    no basket.
    """
    eligible = (funds.filter(F.col("category") == category).select("amfi_code").distinct()
                .join(nav_codes, "amfi_code", "left_semi"))
    idx = F.row_number().over(Window.orderBy("amfi_code")) - 1
    numbered = eligible.select("amfi_code", idx.alias("_i"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return (numbered.filter(F.col("_i") < F.floor(F.col("_n") / size) * size)
            .select((F.floor(F.col("_i") / size) + 1).cast("int").alias("basket"),
                    (F.col("_i") % size + 1).cast("int").alias("position"),
                    "amfi_code"))


def complete_case_wide(returns: DataFrame, members: DataFrame, size: int,
                       group: str = "basket") -> DataFrame:
    """One row per (group, date) on which every member has a return.

    Columns ``r1 .. r{size}`` hold the members' returns by position.
    """
    tagged = returns.join(members, "amfi_code")
    wide = (tagged.groupBy(group, "date")
            .pivot("position", list(range(1, size + 1)))
            .agg(F.first("r")))
    rename = {str(i): f"r{i}" for i in range(1, size + 1)}
    wide = wide.withColumnsRenamed(rename)
    complete = F.lit(True)
    for i in range(1, size + 1):
        complete = complete & F.col(f"r{i}").isNotNull()
    return wide.filter(complete)


def _pair_moments(wide: DataFrame, size: int, group: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(1, size + 1):
        aggs.append(F.avg(f"r{i}").alias(f"m{i}"))
        aggs.append(F.stddev_samp(f"r{i}").alias(f"s{i}"))
    for i, j in itertools.combinations_with_replacement(range(1, size + 1), 2):
        aggs.append(F.covar_samp(f"r{i}", f"r{j}").alias(f"c{i}_{j}"))
    return wide.groupBy(group).agg(*aggs)


def _pairs_long(moments: DataFrame, members: DataFrame, size: int, group: str,
                value: callable) -> DataFrame:
    # One array of size * size pair values in row-major order; a cell's
    # index gives both positions, so each pair row is one posexplode output.
    cells = [value(i, j, f"c{min(i, j)}_{max(i, j)}")
             for i in range(1, size + 1) for j in range(1, size + 1)]
    means = F.array(*[F.col(f"m{i}") for i in range(1, size + 1)])
    exploded = moments.select(group, "_n", means.alias("_means"),
                              F.posexplode(F.array(*cells)).alias("_k", "v"))
    pos_a = (F.floor(F.col("_k") / size) + 1).cast("int")
    long = exploded.select(group, "_n", "v", pos_a.alias("pos_a"),
                           (F.col("_k") % size + 1).cast("int").alias("pos_b"),
                           F.element_at("_means", pos_a).alias("mean"))
    ma = members.select(F.col(group), F.col("position").alias("pos_a"),
                        F.col("amfi_code").alias("fund_a"))
    mb = members.select(F.col(group), F.col("position").alias("pos_b"),
                        F.col("amfi_code").alias("fund_b"))
    return long.join(ma, [group, "pos_a"]).join(mb, [group, "pos_b"])


def return_covariance(returns: DataFrame, baskets: DataFrame,
                      size: int = BASKET_SIZE) -> DataFrame:
    """Annualised mean and covariance for every ordered pair in each basket."""
    moments = _pair_moments(complete_case_wide(returns, baskets, size), size, "basket")
    long = _pairs_long(moments, baskets, size, "basket", lambda i, j, c: F.col(c))
    enough = F.col("_n") >= 2
    values = long.select("basket", "fund_a", "fund_b",
                         F.when(enough, F.col("v") * TRADING_DAYS).alias("cov"),
                         F.when(enough, F.col("mean") * TRADING_DAYS).alias("mean_a"))
    # A basket whose members share no date has all its pairs, without values.
    pairs = (baskets.select("basket", F.col("amfi_code").alias("fund_a"))
             .join(baskets.select("basket", F.col("amfi_code").alias("fund_b")), "basket"))
    return pairs.join(values, ["basket", "fund_a", "fund_b"], "left")


def return_correlation(returns: DataFrame, selected: DataFrame) -> DataFrame:
    """Pearson correlation for every ordered pair of ``selected`` funds.

    ``selected`` holds (position, amfi_code) for a bounded list of funds; only
    dates on which every selected fund has a return are used.
    """
    size = selected.agg(F.max("position")).first()[0] or 0
    if size == 0:
        return returns.sparkSession.createDataFrame(
            [], "fund_a bigint, fund_b bigint, corr double")
    members = selected.withColumn("_g", F.lit(1))
    wide = complete_case_wide(returns, members, size, group="_g")
    moments = _pair_moments(wide, size, "_g")

    def corr(i: int, j: int, c: str) -> Column:
        den = F.col(f"s{i}") * F.col(f"s{j}")
        return F.when((F.col("_n") >= 2) & (den > 0), F.col(c) / den)
    long = _pairs_long(moments, members, size, "_g", corr)
    # Every ordered pair is listed, with null when no complete dates remain.
    codes = members.agg(F.collect_list("amfi_code")).scalar()
    pairs = members.select(F.col("amfi_code").alias("fund_a"), F.explode(codes).alias("fund_b"))
    return pairs.join(long.select("fund_a", "fund_b", F.col("v").alias("corr")),
                      ["fund_a", "fund_b"], "left")


# ------------------------------------------------------- portfolio arithmetic

def basket_matrices(cov: DataFrame) -> DataFrame:
    """One row per basket: member codes, mean vector and covariance matrix
    (row-major), members in ascending code order."""
    w = Window.partitionBy("basket").orderBy("fund_a", "fund_b")
    ordered = cov.withColumn("_k", F.row_number().over(w))
    return (ordered.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("_k", "fund_a", "fund_b", "cov", "mean_a")))
        .alias("_cells"))
        .select("basket",
                F.filter("_cells", lambda c: c["fund_a"] == c["fund_b"]).alias("_diag"),
                F.transform("_cells", lambda c: c["cov"]).alias("cov"))
        .select("basket",
                F.transform("_diag", lambda c: c["fund_a"]).alias("codes"),
                F.transform("_diag", lambda c: c["mean_a"]).alias("means"),
                "cov"))


def portfolio_metrics(weights: Column, means: Column, cov: Column, size: int,
                      rf: float = RF_PORTFOLIO) -> dict[str, Column]:
    """Return, volatility and Sharpe of a weight array, with array functions only."""
    ret = F.aggregate(F.zip_with(weights, means, lambda w, m: w * m), F.lit(0.0),
                      lambda acc, x: acc + x)
    terms = F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)),
                        lambda k: F.element_at(weights, (k / size).cast("int") + 1)
                        * F.element_at(weights, (k % size).cast("int") + 1)
                        * F.element_at(cov, k + 1))
    var = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    vol = F.sqrt(var)
    return {"portfolio_return": ret, "portfolio_volatility": vol,
            "sharpe": F.when(vol > 0, (ret - rf) / vol)}


def portfolio_performance(cov: DataFrame, size: int = BASKET_SIZE,
                          rf: float = RF_PORTFOLIO) -> DataFrame:
    """Equal-weight portfolio of each basket."""
    mats = basket_matrices(cov)
    weights = F.array(*[F.lit(1.0 / size)] * size)
    m = portfolio_metrics(weights, F.col("means"), F.col("cov"), size, rf)
    return mats.select("basket", *[v.alias(k) for k, v in m.items()])


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) from a hash of ``seed`` and the row's keys,
    so draws do not depend on partitioning or task order."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def frontier_candidates(cov: DataFrame, n: int = 2000, seed: int = 42,
                        size: int = BASKET_SIZE, rf: float = RF_PORTFOLIO) -> DataFrame:
    """``n`` random long-only portfolios per basket, scored (null without covariances)."""
    mats = basket_matrices(cov)
    ports = mats.select("basket", "means", "cov",
                        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("portfolio"))
    draws = F.array(*[uniform_draw(seed, F.col("basket"), F.col("portfolio"), F.lit(i))
                      for i in range(size)])
    with_w = ports.withColumn("_u", draws).withColumn(
        "weights", F.transform("_u", lambda u: u / F.aggregate("_u", F.lit(0.0),
                                                                lambda a, x: a + x)))
    m = portfolio_metrics(F.col("weights"), F.col("means"), F.col("cov"), size, rf)
    return with_w.select("basket", "portfolio", "weights", *[v.alias(k) for k, v in m.items()])


def _max_sharpe_solver(rf: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["fund_a", "fund_b"])
        codes = sorted(pdf["fund_a"].unique())
        k = len(codes)
        if pdf["cov"].isna().any() or k == 0:
            return pd.DataFrame(columns=["basket", "amfi_code", "weight", "sharpe",
                                         "portfolio_return", "portfolio_volatility"])
        cov = pdf["cov"].to_numpy(dtype=float).reshape(k, k)
        diag = pdf[pdf["fund_a"] == pdf["fund_b"]].sort_values("fund_a")
        mu = diag["mean_a"].to_numpy(dtype=float)
        excess = mu - rf
        best = None
        # The optimum's support S is one of the non-empty subsets; on S the
        # optimum solves min y'Cy subject to excess'y = 1, so trying every
        # subset (plus each single fund, which covers all-negative excess
        # returns, where the maximum sits at a vertex) finds it exactly.
        for r in range(1, k + 1):
            for subset in itertools.combinations(range(k), r):
                idx = list(subset)
                candidates = []
                if r == 1:
                    w = np.zeros(k)
                    w[idx[0]] = 1.0
                    candidates.append(w)
                sub = cov[np.ix_(idx, idx)]
                try:
                    y = np.linalg.solve(sub, excess[idx])
                except np.linalg.LinAlgError:
                    y = None
                if y is not None and np.all(y >= -1e-15) and y.sum() > 0:
                    w = np.zeros(k)
                    w[idx] = np.clip(y, 0, None) / np.clip(y, 0, None).sum()
                    candidates.append(w)
                for w in candidates:
                    var = float(w @ cov @ w)
                    if var <= 0:
                        continue
                    vol = math.sqrt(var)
                    ret = float(w @ mu)
                    s = (ret - rf) / vol
                    if best is None or s > best[0] + 1e-15:
                        best = (s, w, ret, vol)
        if best is None:
            return pd.DataFrame(columns=["basket", "amfi_code", "weight", "sharpe",
                                         "portfolio_return", "portfolio_volatility"])
        s, w, ret, vol = best
        return pd.DataFrame({"basket": pdf["basket"].iloc[0], "amfi_code": codes, "weight": w,
                             "sharpe": s, "portfolio_return": ret,
                             "portfolio_volatility": vol})
    return solve


def max_sharpe_portfolio(cov: DataFrame, rf: float = RF_PORTFOLIO) -> DataFrame:
    """Long-only weights maximising the Sharpe ratio, per basket.

    Each basket's covariance (size x size rows) is one group of a grouped
    map; the optimum is found exactly by enumerating the possible supports
    of the solution (2^size - 1 small linear systems).  Work per group is
    bounded by the basket size, and baskets run in parallel.
    """
    schema = ("basket int, amfi_code bigint, weight double, sharpe double, "
              "portfolio_return double, portfolio_volatility double")
    return cov.groupBy("basket").applyInPandas(_max_sharpe_solver(rf), schema)


# ---------------------------------------------------------------- projection

def _projection(steps: int, paths: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in pdf.itertuples(index=False):
            rng = np.random.default_rng([seed, int(row.amfi_code)])
            draws = rng.normal(row.mu, row.sd, size=(paths, steps - 1))
            levels = row.last_nav * np.cumprod(1.0 + draws, axis=1)
            levels = np.concatenate([np.full((paths, 1), row.last_nav), levels], axis=1)
            out.append(pd.DataFrame({
                "amfi_code": int(row.amfi_code),
                "step": np.arange(steps, dtype=np.int32),
                "mean_nav": levels.mean(axis=0),
                "p5": np.percentile(levels, 5, axis=0),
                "p95": np.percentile(levels, 95, axis=0)}))
        if not out:
            return pd.DataFrame(columns=["amfi_code", "step", "mean_nav", "p5", "p95"])
        return pd.concat(out, ignore_index=True)
    return run


def nav_projection_bands(nav: DataFrame, steps: int = 1260, paths: int = 1000,
                         seed: int = 42) -> DataFrame:
    """Monte Carlo NAV bands per fund: mean path and 5th / 95th percentiles.

    Step 0 is the fund's last NAV; each later step multiplies by
    1 + Normal(mean, sd) of the fund's daily returns.  Per-fund statistics
    come from one aggregate over the NAV table; each fund's simulation is
    one group of a grouped map (work bounded by steps x paths), seeded by
    the seed and the fund code so results do not depend on partitioning.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    rets = nav.withColumn("r", F.try_divide(F.col("nav"), F.lag("nav").over(w)) - 1)
    stats = (rets.groupBy("amfi_code")
             .agg(F.avg("r").alias("mu"), F.stddev_samp("r").alias("sd"),
                  F.max_by("nav", "date").alias("last_nav"))
             .filter(F.col("sd").isNotNull()))
    schema = "amfi_code bigint, step int, mean_nav double, p5 double, p95 double"
    return stats.groupBy("amfi_code").applyInPandas(_projection(steps, paths, seed), schema)
