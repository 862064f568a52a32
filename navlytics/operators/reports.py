"""Warehouse and dashboard reports: grouped totals, shares, top-k lists, slicers.

Every report reduces fact rows with a grouped aggregate first (combined
map-side, so hot groups are pre-aggregated before any shuffle); sorting and
ranking then act on one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sip(txn: DataFrame) -> DataFrame:
    return txn.filter(F.col("transaction_type") == "SIP")


def _share(col: str) -> Column:
    return 100.0 * F.col(col) / F.sum(col).over(Window.partitionBy())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


# ------------------------------------------------------------- transaction reports

def sip_by_state(txn: DataFrame) -> DataFrame:
    return (_sip(txn).groupBy("state")
            .agg(F.count(F.lit(1)).alias("total_sips"),
                 F.sum("amount_inr").alias("total_sip_amount"))
            .orderBy(F.col("total_sip_amount").desc(), F.col("state").asc_nulls_last()))


def inflow_by_type(txn: DataFrame) -> DataFrame:
    return (txn.filter(F.col("transaction_type").isin("SIP", "LUMPSUM"))
            .groupBy("transaction_type").agg(F.sum("amount_inr").alias("total_inflow")))


def kyc_distribution(txn: DataFrame) -> DataFrame:
    pairs = txn.select("kyc_status", "investor_id").distinct()
    return pairs.groupBy("kyc_status").agg(F.count(F.lit(1)).alias("total_investors"))


def sip_city_tier_share(txn: DataFrame) -> DataFrame:
    amounts = (_sip(txn).filter(F.col("city_tier").isNotNull())
               .groupBy("city_tier").agg(F.sum("amount_inr").alias("amount")))
    return amounts.withColumn("pct", _share("amount"))


def transaction_type_split(txn: DataFrame) -> DataFrame:
    amounts = txn.groupBy("transaction_type").agg(F.sum("amount_inr").alias("amount"))
    return amounts.withColumn("pct", _share("amount"))


def average_sip_by_age(txn: DataFrame) -> DataFrame:
    return (_sip(txn).groupBy("age_group").agg(F.avg("amount_inr").alias("avg_amount"))
            .orderBy(F.col("age_group").asc_nulls_first()))


def monthly_transaction_volume(txn: DataFrame) -> DataFrame:
    month = F.date_format("transaction_date", "yyyy-MM")
    return (txn.groupBy(month.alias("month")).agg(F.sum("amount_inr").alias("volume"))
            .orderBy("month"))


def sip_yoy_growth(txn: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Yearly SIP totals inside the calendar span and growth over the previous year present."""
    yearly = (_sip(txn).filter(F.col("transaction_date").between(first_day, last_day))
              .groupBy(F.year("transaction_date").alias("year"))
              .agg(F.sum("amount_inr").alias("total_sip")))
    prev = F.lag("total_sip").over(Window.orderBy("year"))
    growth = F.round(100.0 * (F.col("total_sip") - F.col("prev_year_sip"))
                     / F.col("prev_year_sip"), 2)
    return (yearly.withColumn("prev_year_sip", prev)
            .withColumn("yoy_growth_pct", growth).orderBy("year"))


def investor_slices(txn: DataFrame) -> DataFrame:
    """Amount and count for all 8 combinations of the three slicers (a cube).

    ``grouping`` tells a slicer rolled up to "all" apart from a real null.  The log is
    summed per finest slice first, so only that small table is repeated per combination.
    """
    dims = ["state", "age_group", "city_tier"]
    slices = txn.groupBy(*dims).agg(F.sum("amount_inr").alias("amount"), F.count(F.lit(1)).alias("n"))
    cube = slices.cube(*dims).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"),
                               *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return cube.select(*dims, *[(F.col(f"_g_{d}") == 1).alias(f"all_{d}") for d in dims],
                       "amount", "n")


def top_states_by_sip(txn: DataFrame, k: int = 10) -> DataFrame:
    amounts = (_sip(txn).filter(F.col("state").isNotNull())
               .groupBy("state").agg(F.sum("amount_inr").alias("amount")))
    return top_k(amounts, [F.col("amount").desc(), F.col("state").asc()], k).select(
        "rank", "state", "amount")


def top_states_by_amount(txn: DataFrame, k: int = 10) -> DataFrame:
    amounts = txn.groupBy("state").agg(F.sum("amount_inr").alias("amount"))
    return top_k(amounts, [F.col("amount").desc(), F.col("state").asc_nulls_last()], k).select(
        "rank", "state", "amount")


# ------------------------------------------------------------------ fund reports

def _perf_with_master(perf: DataFrame, funds: DataFrame, cols: list[str]) -> DataFrame:
    return perf.join(funds.select("amfi_code", *cols), "amfi_code")


def low_cost_high_return_funds(funds: DataFrame, perf: DataFrame,
                               max_expense: float = 1.0, min_return: float = 15.0) -> DataFrame:
    joined = funds.select("amfi_code", "scheme_name", "expense_ratio_pct").join(
        perf.select("amfi_code", "return_5yr_pct"), "amfi_code")
    return (joined.filter((F.col("expense_ratio_pct") < max_expense)
                          & (F.col("return_5yr_pct") > min_return))
            .orderBy(F.col("return_5yr_pct").desc(), F.col("amfi_code").asc()))


def best_sharpe_per_category(funds: DataFrame, perf: DataFrame) -> DataFrame:
    joined = _perf_with_master(perf.select("amfi_code", "sharpe_ratio"), funds,
                               ["scheme_name", "category"])
    best = F.max_by(F.struct("amfi_code", "scheme_name"),
                    F.struct(F.col("sharpe_ratio"), -F.col("amfi_code")))
    return (joined.groupBy("category")
            .agg(F.max("sharpe_ratio").alias("max_sharpe"), best.alias("_b"))
            .select("category", "max_sharpe",
                    F.when(F.col("max_sharpe").isNotNull(), F.col("_b.amfi_code")).alias("amfi_code"),
                    F.when(F.col("max_sharpe").isNotNull(), F.col("_b.scheme_name")).alias("scheme_name")))


def risk_return_points(funds: DataFrame, perf: DataFrame) -> DataFrame:
    joined = _perf_with_master(perf, funds, ["category"])
    return (joined.filter(F.col("return_3yr_pct").isNotNull()
                          & F.col("std_dev_ann_pct").isNotNull())
            .select("amfi_code", "return_3yr_pct", "std_dev_ann_pct", "aum_crore", "category"))


def fund_performance_table(funds: DataFrame, perf: DataFrame, houses: list[str] | None = None,
                           categories: list[str] | None = None,
                           plans: list[str] | None = None) -> DataFrame:
    master = funds.select("amfi_code", "scheme_name", "fund_house", "category", "plan")
    for col, values in (("fund_house", houses), ("category", categories), ("plan", plans)):
        if values is not None:
            master = master.filter(F.col(col).isin(values))
    return master.join(perf.select("amfi_code", "return_1yr_pct", "return_3yr_pct",
                                   "return_5yr_pct", "std_dev_ann_pct", "alpha", "beta"),
                       "amfi_code")


def top_funds_by_aum(funds: DataFrame, perf: DataFrame, k: int = 5) -> DataFrame:
    joined = _perf_with_master(perf.select("amfi_code", "aum_crore"), funds, ["scheme_name"])
    return top_k(joined, [F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc()],
                 k).select("rank", "amfi_code", "scheme_name", "aum_crore")


def top_equity_funds(funds: DataFrame, perf: DataFrame, k: int = 5) -> DataFrame:
    equity = funds.filter(F.col("category") == "Equity")
    joined = _perf_with_master(perf.select("amfi_code", "return_3yr_pct", "alpha"), equity,
                               ["scheme_name"])
    return top_k(joined, [F.col("return_3yr_pct").desc_nulls_last(), F.col("amfi_code").asc()],
                 k).select("rank", "amfi_code", "scheme_name", "return_3yr_pct", "alpha")


# -------------------------------------------------------------- industry series

def monthly_aum_by_house(aum: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    inside = aum.filter(F.col("date").between(first_day, last_day))
    return (inside.groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                           "fund_house")
            .agg(F.sum("aum_crore").alias("total_aum"))
            .orderBy("year", "month", "fund_house"))


def peak_aum_by_year(aum: DataFrame, first_day: Column, last_day: Column,
                     first_year: int = 2022, last_year: int = 2025) -> DataFrame:
    inside = aum.filter(F.col("date").between(first_day, last_day)
                        & F.year("date").between(first_year, last_year))
    return inside.groupBy(F.year("date").alias("year"), "fund_house").agg(
        F.max("aum_lakh_crore").alias("peak_aum"))


def sip_inflow_series(sip: DataFrame) -> DataFrame:
    peak = sip.agg(F.max("sip_inflow_crore")).scalar()
    return (sip.select("month", "sip_inflow_crore",
                       (F.col("sip_inflow_crore") == peak).alias("is_peak"))
            .orderBy("month"))


def folio_series(folios: DataFrame) -> DataFrame:
    first = folios.agg(F.min("month")).scalar()
    last = folios.agg(F.max("month")).scalar()
    return (folios.select("month", "total_folios_crore",
                          (F.col("month") == first).alias("is_first"),
                          (F.col("month") == last).alias("is_last"))
            .orderBy("month"))


def sector_allocation(holdings: DataFrame) -> DataFrame:
    values = holdings.groupBy("sector").agg(F.sum("market_value_cr").alias("market_value"))
    return (values.withColumn("pct", _share("market_value"))
            .orderBy(F.col("market_value").desc_nulls_last(), F.col("sector").asc_nulls_last()))


def industry_aum_trend(aum: DataFrame) -> DataFrame:
    return aum.groupBy("date").agg(F.sum("aum_crore").alias("total_aum")).orderBy("date")


def top_houses_latest_aum(aum: DataFrame, k: int = 10) -> DataFrame:
    latest = aum.agg(F.max("date")).scalar()
    totals = (aum.filter(F.col("date") == latest).groupBy("fund_house")
              .agg(F.sum("aum_crore").alias("aum")))
    return top_k(totals, [F.col("aum").desc_nulls_last(), F.col("fund_house").asc()], k).select(
        "rank", "fund_house", "aum")


def top_categories_by_inflow(inflows: DataFrame, k: int = 5) -> DataFrame:
    totals = inflows.groupBy("category").agg(F.sum("net_inflow_crore").alias("total_inflow"))
    return top_k(totals, [F.col("total_inflow").desc(), F.col("category").asc()], k).select(
        "rank", "category", "total_inflow")


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Net inflow for every (category, month) pair, holes filled with 0.

    Each distinct category is expanded over the sorted list of distinct
    months (one array per category, bounded by the calendar), which gives
    the complete grid; the summed cells are then joined onto it.
    """
    cells = inflows.groupBy("category", "month").agg(
        F.sum("net_inflow_crore").alias("_v"))
    months = inflows.agg(F.array_sort(F.collect_set("month"))).scalar()
    grid = inflows.select("category").distinct().select(
        "category", F.explode(months).alias("month"))
    return (grid.join(cells, ["category", "month"], "left")
            .select("category", "month",
                    F.coalesce(F.col("_v"), F.lit(0.0)).alias("net_inflow_crore"),
                    F.col("_v").isNull().alias("filled")))


def dashboard_kpis(aum: DataFrame, sip: DataFrame, folios: DataFrame,
                   funds: DataFrame) -> DataFrame:
    """One row of headline figures, each from its own one-row aggregate."""
    return aum.sparkSession.range(1).select(
        aum.agg(F.sum("aum_lakh_crore")).scalar().alias("total_aum_lakh_crore"),
        sip.agg(F.sum("sip_inflow_crore")).scalar().alias("total_sip_inflow_crore"),
        folios.agg(F.max("total_folios_crore")).scalar().alias("total_folios_crore"),
        funds.agg(F.countDistinct("amfi_code")).scalar().alias("total_schemes"),
        sip.agg(F.avg("yoy_growth_pct")).scalar().alias("sip_yoy_growth_pct"))


def sip_vs_index(sip: DataFrame, levels: DataFrame, index_name: str = "NIFTY50") -> DataFrame:
    closes = (levels.filter((F.col("index_name") == index_name)
                            & F.col("close_value").isNotNull())
              .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
              .agg(F.max_by("close_value", "date").alias("index_close")))
    return sip.select("month", "sip_inflow_crore").join(closes, "month", "left")
