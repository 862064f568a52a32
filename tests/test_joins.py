"""Dimension joins on hot keys: the broadcast and the salted form agree."""

import os

import pytest

from navlytics.operators import joins
from navlytics.plans import investors as investor_jobs
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def facts(spark):
    # One hot key holding most rows, a few cold keys, a key with no dimension
    # row, a null key and repeated rows.
    rows = [(1, i) for i in range(600)] + [(2, 1), (3, 2), (3, 2), (9, 0), (None, 4)]
    return spark.createDataFrame(rows, "k int, v int").repartition(4)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c2"), (None, "n")],
                                 "k int, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_equals_plain_join(spark, facts, dim, how):
    expect = facts.join(dim, "k", how).toPandas()
    broadcast = joins.join_dimension(facts, dim, "k", how).toPandas()
    salted = joins.join_dimension(facts, dim, "k", how, row_limit=0, salts=5).toPandas()
    assert len(expect) == len(salted) == len(broadcast)
    assert_same_rows(broadcast, expect)
    assert_same_rows(salted, expect)


def test_salted_join_spreads_a_hot_key(spark, facts, dim):
    salted = joins.join_dimension(facts, dim, "k", row_limit=0, salts=5)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    hot = facts.filter("k = 1").selectExpr("pmod(xxhash64(k, v), 5) AS s").distinct().count()
    assert hot == 5


def test_recommendations_agree_when_salted(spark, monkeypatch):
    folder = data_dir("sf0.01")
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    got = investor_jobs.recommend_by_history(spark, folder).toPandas()
    assert_same_rows(got, duckdb_result(folder, investor_jobs.RECOMMEND_BY_HISTORY_SQL))
