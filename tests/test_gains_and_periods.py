"""Realised gains, falls, holding periods, hedges, style mixes, survival and price versions on small cases."""

import datetime
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.operators import metrics, series, style
from navlytics.operators.gains import realised_gains
from navlytics.operators.investors import sip_survival_curve

DAY = datetime.date(2020, 1, 1)
NAV = "amfi_code bigint, date date, nav double"
TRADES = ("transaction_id bigint, investor_id string, transaction_date date, amfi_code bigint, transaction_type string, "
          "amount_inr double")


def after(days: int) -> datetime.date:
    return DAY + datetime.timedelta(days)


def first_in_first_out(trades, nav):
    """Plain loop over (id, day, kind, amount): {(redemption, purchase): units}."""
    lots, out = deque(), {}
    for number, day, kind, amount in sorted(trades, key=lambda t: (t[1], t[0])):
        units = amount / nav[day]
        if kind != "REDEMPTION":
            lots.append([number, units])
            continue
        while units > 0 and lots:
            taken = min(units, lots[0][1])
            out[number, lots[0][0]] = out.get((number, lots[0][0]), 0) + taken
            units -= taken
            lots[0][1] -= taken
            if lots[0][1] <= 1e-9:
                lots.popleft()
        out[number, None] = units
    return {k: v for k, v in out.items() if v >= 1e-4}


def test_redemptions_take_the_oldest_purchases(spark):
    nav = {0: 10.0, 1: 12.0, 2: 20.0, 3: 7.0}
    prices = spark.createDataFrame([(1, after(d), v) for d, v in nav.items()], NAV)
    rng = np.random.default_rng(5)
    cases = {"example": [(1, 0, "SIP", 100.0), (2, 1, "LUMPSUM", 120.0), (3, 2, "REDEMPTION", 300.0)],
             "early": [(4, 0, "REDEMPTION", 50.0), (5, 0, "SIP", 100.0), (6, 1, "REDEMPTION", 240.0), (7, 2, "SIP", 20.0),
                       (8, 3, "REDEMPTION", 7.0), (9, 3, "REDEMPTION", 7.0)]}
    for k in range(30):
        kinds = rng.choice(["SIP", "LUMPSUM", "REDEMPTION"], 12)
        cases[f"random {k}"] = [(100 * k + 10 + i, int(rng.integers(4)), str(kind), float(rng.integers(1, 40) * 10))
                                for i, kind in enumerate(kinds)]
    rows = [(n, who, after(d), 1, kind, amount) for who, own in cases.items() for n, d, kind, amount in own]
    found = realised_gains(spark.createDataFrame(rows, TRADES).repartition(4), prices).toPandas()
    for who, own in cases.items():
        part = found[found.investor_id == who]
        got = {(r.redemption_id, None if np.isnan(r.purchase_id) else r.purchase_id): r.units for r in part.itertuples()}
        assert got == pytest.approx(first_in_first_out(own, nav))
    assert sorted(found[found.investor_id == "example"].gain) == pytest.approx([40, 100])
    sold = {n: amount for n, _, _, _, kind, amount in rows if kind == "REDEMPTION"}
    assert found.groupby("redemption_id").proceeds.sum().to_dict() == pytest.approx(sold, abs=0.01)


def test_falls_by_hand(spark):
    navs = {1: [10, 12, 9, 11, 12, 13, 12], 2: [1, 1, 2], 3: [5, 4, 4]}
    nav = spark.createDataFrame([(k, after(i), float(v)) for k, own in navs.items() for i, v in enumerate(own, 1)], NAV)
    assert sorted(map(tuple, series.drawdown_episodes(nav).collect())) == [
        (1, after(2), after(3), after(5), -0.25), (1, after(6), after(7), None, 12 / 13 - 1),
        (3, after(1), after(2), None, pytest.approx(-0.2))]


def test_holding_periods_meet_leap_days(spark):
    days = (datetime.date(2021, 3, 2) - DAY).days
    nav = spark.createDataFrame([(1, after(i), 100.0 + i) for i in range(days)] + [(2, DAY, 1.0)], NAV)
    row = metrics.rolling_returns(nav).collect()
    assert [(r.amfi_code, r.years) for r in row] == [(1, 1)]
    pairs = []
    for i in range(days):
        start = after(i)
        end = datetime.date(2021, start.month, 28 if (start.month, start.day) == (2, 29) else start.day)
        if start.year == 2020 and end <= after(days - 1):
            pairs.append((100 + (end - DAY).days) / (100 + i) - 1)
    assert row[0].periods == len(pairs) == 61
    assert [row[0].worst, row[0].median, row[0].mean, row[0].best, row[0].loss_share] == pytest.approx(
        [min(pairs), np.median(pairs), np.mean(pairs), max(pairs), 0])


def test_fund_that_is_the_index_is_hedged_away(spark):
    moves = np.random.default_rng(1).normal(0, 0.01, 800)
    nav = spark.createDataFrame([(1, after(i), float(v)) for i, v in enumerate(100 * np.cumprod(1 + moves))], NAV)
    levels = nav.select(F.lit("NIFTY50").alias("index_name"), "date", F.col("nav").alias("close_value"))
    found = metrics.hedged_returns(nav, levels).toPandas()
    # over 100 returns before the month for the first time in May; February 2022 is the last whole month
    assert len(found) == 22 and found.month.min() == datetime.date(2020, 5, 1)
    assert np.allclose(found.beta, 1) and np.allclose(found.hedged_return, 0)
    steady = levels.withColumn("close_value", F.lit(5.0))
    assert metrics.hedged_returns(nav, steady).isEmpty()


def test_style_weights_recover_a_known_mix(spark):
    rng = np.random.default_rng(2)
    common = rng.normal(0, 0.01, 365)
    moves = {name: common + rng.normal(0, 0.004, 365) for name in ("A", "B", "C")}
    mix = 0.7 * moves["A"] + 0.3 * moves["C"]
    nav = spark.createDataFrame([(1, after(i), float(v)) for i, v in enumerate(np.cumprod(1 + mix))], NAV)
    levels = spark.createDataFrame([(name, after(i), float(v)) for name, own in moves.items()
                                    for i, v in enumerate(np.cumprod(1 + own))], "index_name string, date date, close_value double")
    labels = spark.createDataFrame([("a", "A"), ("a2", "A"), ("b", "B"), ("c", "C"), ("none", None), ("gone", "D")],
                                   "benchmark_label string, index_name string")
    found = {r.index_name: r for r in style.style_weights(nav, levels, labels).collect()}
    assert {k: r.weight for k, r in found.items()} == pytest.approx({"A": 0.7, "B": 0, "C": 0.3}, abs=1e-3)
    assert found["A"].tracking_error < 1e-4 and found["A"].pairs == 364 and found["A"].year == 2020


def test_best_mix_beats_all_others():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 60, 4)) + rng.normal(size=(40, 60, 1))
    y = rng.normal(size=(40, 60)) + x @ [0.5, 0.8, -0.4, 0.1]
    target = np.concatenate([np.einsum("rni,rn->ri", x, y), (y ** 2).sum(axis=1)[:, None]], axis=1)
    weight = style.best_mixes(np.einsum("rni,rnj->rij", x, x), target, np.arange(4) < rng.integers(2, 5, 40)[:, None])
    assert (weight >= 0).all() and np.allclose(weight.sum(axis=1), 1)

    def left(w):
        return ((y - np.einsum("rni,ri->rn", x, w)) ** 2).sum(axis=1)

    for _ in range(2000):
        other = rng.dirichlet(np.full(4, 0.3), 40) * (weight > 0)
        other = np.where(other.sum(axis=1, keepdims=True) > 1e-9, other, weight)
        assert (left(weight) <= left(other / other.sum(axis=1, keepdims=True)) * (1 + 1e-5)).all()


def test_survival_counts_those_still_paying(spark):
    def own(who, first, last):
        return [(0, who, first, 1, "SIP", 1.0), (0, who, last, 1, "SIP", 1.0)]
    day = datetime.date
    rows = (own("a", day(2020, 1, 5), day(2020, 1, 9)) + own("b", day(2020, 11, 30), day(2020, 12, 1))
            + own("c", day(2020, 1, 5), day(2020, 3, 1)) + own("d", day(2020, 10, 31), day(2020, 12, 30)))
    found = sip_survival_curve(spark.createDataFrame(rows, TRADES)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(2020, 0, 4, 1, 0.75), (2020, 1, 3, 0, 0.75), (2020, 2, 2, 1, 0.375)]
