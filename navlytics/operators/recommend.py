"""Fund recommendations: by risk appetite and by investment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlytics.operators.joins import join_dimension

# Risk appetite and the fund risk categories it accepts, compared exactly.
APPETITE_CATEGORIES = {
    "Low": ["Low", "Moderately Low"],
    "Moderate": ["Moderate", "Moderately High"],
    "High": ["High", "Very High"],
}


def appetite_table(spark: SparkSession) -> DataFrame:
    rows = [(a, c) for a, cats in APPETITE_CATEGORIES.items() for c in cats]
    return spark.createDataFrame(rows, "appetite string, risk_category string")


def recommend_by_risk(sharpes: DataFrame, appetites: DataFrame,
                      appetite: str | None = None, n: int = 3) -> DataFrame:
    """Top ``n`` funds by zero-rate Sharpe for each appetite (or one, any case)."""
    table = appetites
    if appetite is not None:
        table = table.filter(F.lower("appetite") == appetite.strip().lower())
    ranked = (sharpes.filter(F.col("sharpe_ratio").isNotNull())
              .join(F.broadcast(table), "risk_category"))
    w = Window.partitionBy("appetite").orderBy(F.col("sharpe_ratio").desc(),
                                               F.col("amfi_code").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("appetite", "rank", "amfi_code", "scheme_name", "risk_category",
                    "sharpe_ratio"))


def recommend_by_history(txn: DataFrame, funds: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` cheapest untraded funds of each investor's favourite category.

    Category funds are ranked by cost once.  Each investor is expanded only
    to the first ``n + k`` ranks of their category, k being how many of its
    funds they already traded, and the traded ones are removed by an anti
    join on (investor, fund); no investor-by-fund product is formed.  The
    per-investor rows meet the fund catalog on a hot fund and on a handful
    of (category, rank) keys, so those joins go through ``join_dimension``.
    """
    catalog = funds.select("amfi_code", "category", "scheme_name", "expense_ratio_pct")
    traded = (txn.filter(F.col("amfi_code").isNotNull())
              .groupBy("investor_id", "amfi_code")
              .agg(F.sum("amount_inr").alias("amount")))
    traded_cat = join_dimension(
        traded, catalog.filter(F.col("category").isNotNull()).select("amfi_code", "category"),
        "amfi_code")
    per_cat = traded_cat.groupBy("investor_id", "category").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("k"))
    fav_w = Window.partitionBy("investor_id").orderBy(F.col("amount").desc(),
                                                      F.col("category").asc())
    favourite = (per_cat.withColumn("_r", F.row_number().over(fav_w))
                 .filter(F.col("_r") == 1).drop("_r", "amount"))
    cost_w = Window.partitionBy("category").orderBy(F.col("expense_ratio_pct").asc_nulls_last(),
                                                    F.col("amfi_code").asc())
    ranked = catalog.filter(F.col("category").isNotNull()).withColumn(
        "cost_rank", F.row_number().over(cost_w))
    wanted = favourite.select(
        "investor_id", "category",
        F.explode(F.sequence(F.lit(1), F.col("k") + n)).alias("cost_rank"))
    candidates = (join_dimension(wanted, ranked, ["category", "cost_rank"])
                  .join(traded.select("investor_id", "amfi_code"),
                        ["investor_id", "amfi_code"], "left_anti"))
    w = Window.partitionBy("investor_id").orderBy("cost_rank")
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("investor_id", "rank", "amfi_code", "scheme_name", "category",
                    "expense_ratio_pct"))
