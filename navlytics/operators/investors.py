"""Investor analytics over cleaned transactions: cohorts, retention, SIP habits.

Transaction rows are always reduced per investor (or per investor and fund /
month) by a grouped aggregate first.  Spark combines those map-side, so an
investor or fund holding a large share of the log never lands whole in one
task; joins and windows then run over the much smaller per-investor tables,
whose size per investor is bounded by the number of funds or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SIPS = 6
MAX_MEAN_GAP_DAYS = 35
AGE_GROUPS = ["18-25", "25-35", "35-45", "45-55", "55+"]


def _is(type_name: str) -> Column:
    return F.col("transaction_type") == type_name


def investor_activity(txn: DataFrame) -> DataFrame:
    """One row per investor: first date and SIP and overall amounts."""
    amount = F.col("amount_inr")
    return txn.groupBy("investor_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.sum(F.when(_is("SIP"), amount)).alias("sip_sum"),
        F.count(F.when(_is("SIP"), 1)).alias("sip_rows"),
        F.sum(amount).alias("total"))


def investor_cohorts(txn: DataFrame, funds: DataFrame) -> DataFrame:
    """Per first-transaction year: size, SIP average, totals and top fund."""
    activity = investor_activity(txn).withColumn("cohort_year", F.year("first_date"))
    per_cohort = activity.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("investor_count"),
        F.try_divide(F.sum("sip_sum"), F.sum("sip_rows")).alias("avg_sip_amount"),
        F.sum("total").alias("total_invested"))
    per_investor_fund = (txn.filter(F.col("amfi_code").isNotNull())
                         .groupBy("investor_id", "amfi_code")
                         .agg(F.sum("amount_inr").alias("amount")))
    per_cohort_fund = (per_investor_fund
                       .join(activity.select("investor_id", "cohort_year"), "investor_id")
                       .groupBy("cohort_year", "amfi_code")
                       .agg(F.sum("amount").alias("amount")))
    top = per_cohort_fund.groupBy("cohort_year").agg(
        F.max(F.struct(F.col("amount"), -F.col("amfi_code"))).alias("_best"))
    top = top.select("cohort_year", (-F.col("_best.col2")).alias("top_fund_code"))
    names = funds.select(F.col("amfi_code").alias("top_fund_code"),
                         F.col("scheme_name").alias("top_fund"))
    return (per_cohort.join(top, "cohort_year", "left")
            .join(names, "top_fund_code", "left")
            .select("cohort_year", "investor_count", "avg_sip_amount", "total_invested",
                    (F.col("total_invested") / F.col("investor_count"))
                    .alias("avg_investment_per_investor"),
                    "top_fund_code", "top_fund"))


def cohort_retention(txn: DataFrame) -> DataFrame:
    """Share of each first-month cohort active k calendar months later."""
    active = (txn.select("investor_id", F.trunc("transaction_date", "month").alias("month"))
              .distinct())
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("investor_id")))
    index = F.months_between("month", "cohort_month").cast("int")
    cells = (with_cohort.groupBy("cohort_month", index.alias("month_index"))
             .agg(F.count(F.lit(1)).alias("investors")))
    base = F.max(F.when(F.col("month_index") == 0, F.col("investors"))).over(
        Window.partitionBy("cohort_month"))
    return cells.withColumn("retention", F.col("investors") / base)


def sip_continuity(txn: DataFrame, min_sips: int = MIN_SIPS,
                   max_gap: float = MAX_MEAN_GAP_DAYS) -> DataFrame:
    """Healthy or at-risk per investor with at least ``min_sips`` SIP rows.

    The mean gap between consecutive SIP dates telescopes to
    (last - first) / (count - 1), so one aggregate suffices: no sort.
    """
    per_investor = (txn.filter(_is("SIP")).groupBy("investor_id")
                    .agg(F.count(F.lit(1)).alias("sip_count"),
                         F.min("transaction_date").alias("_first"),
                         F.max("transaction_date").alias("_last"))
                    .filter(F.col("sip_count") >= min_sips))
    gap = F.datediff("_last", "_first") / (F.col("sip_count") - 1)
    return per_investor.select(
        "investor_id", "sip_count", gap.alias("avg_gap_days"),
        F.when(gap > max_gap, F.lit("at-risk")).otherwise(F.lit("healthy")).alias("status"))


def sip_continuity_rate(continuity: DataFrame) -> DataFrame:
    """Eligible, healthy and at-risk counts and the percent healthy (one row)."""
    return continuity.agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(F.col("status") == "healthy").alias("healthy"),
        F.count_if(F.col("status") == "at-risk").alias("at_risk"),
    ).withColumn("rate_pct", F.coalesce(
        F.try_divide(100.0 * F.col("healthy"), F.col("eligible")), F.lit(0.0)))


def sip_survival_curve(txn: DataFrame, pause_days: int = 90) -> DataFrame:
    """Share of SIP investors still paying after each month, by the year they began (Kaplan-Meier).

    Investors without a SIP in the last ``pause_days`` of the log have stopped.  The others
    leave the curve after their last month without counting as losses, since nobody
    knows yet when they will stop.
    """
    sips = txn.filter(_is("SIP"))
    spans = sips.groupBy("investor_id").agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    length = F.months_between(F.trunc("last", "month"), F.trunc("first", "month")).cast("int")
    stopped = F.col("last") <= F.date_sub(sips.agg(F.max("transaction_date")).scalar(), pause_days)
    ends = (spans.groupBy(F.year("first").alias("start_year"), length.alias("month"))
            .agg(F.count(F.lit(1)).alias("leaving"), F.count_if(stopped).alias("stopped")))
    # From here on there is one row for each year and month.
    months = (ends.groupBy("start_year").agg(F.max("month").alias("last"))
              .select("start_year", F.explode(F.sequence(F.lit(0), "last")).alias("month")))
    year = Window.partitionBy("start_year")
    at_risk = F.sum("leaving").over(year.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = months.join(ends, ["start_year", "month"], "left").fillna(0, ["leaving", "stopped"]).withColumn("at_risk", at_risk)
    so_far = year.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select("start_year", "month", "at_risk", "stopped",
                        F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far).alias("survival"))


def investor_profile(txn_rows: DataFrame, min_sips: int = MIN_SIPS) -> DataFrame:
    """One row per investor: activity, cohort, SIP status and latest KYC.

    ``txn_rows`` are cleaned rows carrying ``line_no``; the latest KYC status
    is that of the latest date, ties to the later row in load order.
    """
    amount = F.col("amount_inr")
    per_investor = txn_rows.groupBy("investor_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(_is("SIP"), amount)), F.lit(0.0)).alias("sip_amount"),
        F.coalesce(F.sum(F.when(_is("LUMPSUM"), amount)), F.lit(0.0)).alias("lumpsum_amount"),
        F.coalesce(F.sum(F.when(_is("REDEMPTION"), amount)), F.lit(0.0)).alias("redemption_amount"),
        F.max_by("kyc_status", F.struct("transaction_date", "line_no")).alias("latest_kyc"))
    funds = (txn_rows.filter(F.col("amfi_code").isNotNull())
             .select("investor_id", "amfi_code").distinct()
             .groupBy("investor_id").agg(F.count(F.lit(1)).alias("funds")))
    status = sip_continuity(txn_rows, min_sips).select(
        "investor_id", F.col("status").alias("sip_status"))
    return (per_investor.join(funds, "investor_id", "left")
            .join(status, "investor_id", "left")
            .select("investor_id", "first_date", "last_date",
                    F.year("first_date").alias("cohort_year"), "txn_count",
                    "sip_amount", "lumpsum_amount", "redemption_amount",
                    F.coalesce(F.col("funds"), F.lit(0)).cast("long").alias("funds"),
                    "sip_status", "latest_kyc"))


def investors_by_state_approx(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct investors and exact row count per state and year.

    HyperLogLog++ keeps a fixed-size sketch per group, merged map-side.
    """
    return (txn.groupBy("state", F.year("transaction_date").alias("year"))
            .agg(F.approx_count_distinct("investor_id", rsd).alias("investors"),
                 F.count(F.lit(1)).alias("txn_count")))
