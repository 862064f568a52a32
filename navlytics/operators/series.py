"""Per-fund time-series operators: returns, drawdowns, panels and rebasing.

Series are kept long, one row per (fund, date).  Windows are partitioned by
fund and ordered by date; a fund holds at most one row per calendar day, so a
window partition is bounded by the length of the calendar, not by the size
of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlytics.operators.cleaning import fill_calendar_gaps

# Index names tried in order for the market benchmark; the first that has rows wins.
BENCHMARK_PREFERENCE = ["NIFTY 100", "NIFTY50"]
# The broad market index used by single-index reports.
BROAD_INDEX = "NIFTY50"

TRADING_DAYS = 252


def by_fund(key: str = "amfi_code") -> Window:
    return Window.partitionBy(key).orderBy("date")


def daily_returns(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Add ``r`` = nav / previous row's nav - 1; a fund's first row has null."""
    prev = F.lag("nav").over(by_fund(key))
    return nav.withColumn("r", F.try_divide(F.col("nav"), prev) - 1)


def with_drawdown(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Add ``peak`` (running max nav) and ``drawdown`` = nav / peak - 1 (<= 0)."""
    running = by_fund(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max("nav").over(running)
    return nav.withColumn("peak", peak).withColumn("drawdown", F.col("nav") / F.col("peak") - 1)


def returns_and_drawdown(nav: DataFrame) -> DataFrame:
    """Daily return and drawdown in one window pass over each fund."""
    return with_drawdown(daily_returns(nav))


def drawdown_episodes(nav: DataFrame) -> DataFrame:
    """Every fall of each fund below its highest price so far: peak, trough, recovery, depth.

    ``nav`` has no gaps, so the last day at the highest price is the day before the fall.
    All days of a fall share that day, which names the episode; falls are then summed up
    where the windows left them, without another shuffle.
    """
    so_far = by_fund().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = with_drawdown(nav).withColumns({
        "peak_date": F.max(F.when(F.col("drawdown") >= 0, F.col("date"))).over(so_far),
        "next_date": F.lead("date").over(by_fund())})
    return (days.filter(F.col("drawdown") < 0).groupBy("amfi_code", "peak_date")
            .agg(F.min(F.struct("nav", "date")).alias("trough"), F.min("drawdown").alias("depth"),
                 F.max(F.struct("date", "next_date")).alias("end"))
            .select("amfi_code", "peak_date", F.col("trough.date").alias("trough_date"),
                    F.col("end.next_date").alias("recovery_date"), "depth"))


def index_levels(levels: DataFrame, names: list[str]) -> DataFrame:
    """Closing levels of the named indices, null closes and repeated rows dropped."""
    return (levels.filter(F.col("index_name").isin(names) & F.col("close_value").isNotNull())
            .groupBy("index_name", "date").agg(F.first("close_value").alias("close_value")))


def index_returns(levels: DataFrame) -> DataFrame:
    """Daily return of each index over its own consecutive trading dates."""
    w = Window.partitionBy("index_name").orderBy("date")
    return levels.withColumn(
        "b", F.try_divide(F.col("close_value"), F.lag("close_value").over(w)) - 1)


def preferred_index(levels: DataFrame, prefer: list[str] = BENCHMARK_PREFERENCE) -> DataFrame:
    """Levels of the first index name in ``prefer`` that has any rows."""
    order = F.array_position(F.array(*[F.lit(p) for p in prefer]), F.col("index_name"))
    present = index_levels(levels, prefer).withColumn("_pref", order)
    best = present.agg(F.min("_pref").alias("_pref"))
    return present.join(F.broadcast(best), "_pref", "left_semi").drop("_pref")


def benchmark_returns(levels: DataFrame, prefer: list[str] = BENCHMARK_PREFERENCE) -> DataFrame:
    """(date, b): daily returns of the preferred market index.

    One row per trading date of one index, so the table is bounded by the
    calendar and safe to broadcast against fund series.
    """
    return (index_returns(preferred_index(levels, prefer))
            .filter(F.col("b").isNotNull()).select("date", "b"))


def with_benchmark(returns: DataFrame, bench: DataFrame) -> DataFrame:
    """Left-join benchmark returns on date, keeping every fund row."""
    return returns.join(F.broadcast(bench), "date", "left")


def fill_panel(prices: DataFrame) -> DataFrame:
    """Carry each fund forward over every date seen in any fund, to the last one.

    ``prices`` hold one row per fund and priced day; a fund's series counts as present on
    every day between its first and last price.  Nothing is filled before a fund's start.
    ``prices`` are read three times, so callers write them once before.  The dates of all
    funds are bounded by the calendar and broadcast.
    """
    spans = prices.groupBy("amfi_code").agg(F.min("date").alias("start"), F.max("date").alias("end"))
    dates = spans.select(F.explode(F.sequence("start", "end")).alias("date")).distinct()
    filled = fill_calendar_gaps(prices, prices.agg(F.max("date")).scalar())
    return filled.join(F.broadcast(dates), "date", "left_semi").select("amfi_code", "date", "nav")


def rolling_sharpe(returns: DataFrame, window: int = 90) -> DataFrame:
    """Mean, sample sd and Sharpe of the latest ``window`` returns, by rows.

    All three stay null until ``window`` returns exist; no risk-free rate.
    """
    frame = by_fund().rowsBetween(-(window - 1), Window.currentRow)
    full = F.count("r").over(frame) >= window
    mean = F.when(full, F.avg("r").over(frame))
    sd = F.when(full, F.stddev_samp("r").over(frame))
    return (returns.filter(F.col("r").isNotNull())
            .select("amfi_code", "date", mean.alias("rolling_mean"), sd.alias("rolling_sd"))
            .withColumn("rolling_sharpe",
                        F.when(F.col("rolling_sd") > 0,
                               F.col("rolling_mean") / F.col("rolling_sd") * math.sqrt(TRADING_DAYS))))


def rebase_to_100(series: DataFrame, key: str | list[str], value: str) -> DataFrame:
    """value_100 = 100 * value / value at the series' first date."""
    w = Window.partitionBy(key).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("value_100", 100 * F.col(value) / F.first(value).over(w))
