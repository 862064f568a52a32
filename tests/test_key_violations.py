"""Repeated keys are found exactly, without shuffling a row for every key."""

import datetime as dt

from pyspark.sql import functions as F

from navlytics.operators.quality import primary_key_violations


def test_repeated_keys_with_nulls_and_early_dates(spark):
    day = dt.date(1969, 12, 31)
    rows = [(1, day, "a"), (1, day, "b"), (1, day + dt.timedelta(64), "a"), (1, day + dt.timedelta(1), "a"),
            (2, day, "a"), (None, day, "a"), (None, day, "a"), (3, None, "a"), (3, None, "b"), (3, None, "a"),
            (4, None, "a"), (-70, day, "c"), (-6, day, "c")]
    df = spark.createDataFrame(rows, "code bigint, date date, house string")

    def found(*keys):
        return {tuple(r) for r in primary_key_violations(df, list(keys)).collect()}

    assert found("code", "date") == {(1, day, 2), (None, day, 2), (3, None, 3)}
    assert found("code") == {(1, 4), (None, 2), (3, 3)}
    assert found("date", "house") == {(day, "a", 4), (day, "c", 2), (None, "a", 3)}
    assert found("house") == {("a", 9), ("b", 2), ("c", 2)}


def _rows_shuffled(df):
    """Rows that all exchanges of the collected ``df`` wrote."""
    def written(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


def test_sound_keys_are_not_shuffled_one_by_one(spark):
    days = F.expr("date_add(DATE'2014-01-01', int(id % 4000))").alias("date")
    nav = spark.range(200_000).select(F.floor(F.col("id") / 4000).alias("amfi_code"), days)
    for df, keys in [(nav, ["amfi_code", "date"]), (spark.range(200_000), ["id"])]:
        once_more = df.union(df.limit(1))
        repeated = primary_key_violations(once_more, keys)
        assert 0 < _rows_shuffled(repeated) < 10_000 and repeated.count() == 1
        assert primary_key_violations(df, keys).isEmpty()
