"""The calendar dimension and NAV views joined to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, first_day: Column, last_day: Column) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``, with calendar parts.

    ``day_of_week`` counts Monday as 0; weekend is Saturday and Sunday.
    """
    days = spark.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("date"))
    dow = F.weekday("date")
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"),
                       dow.alias("day_of_week"), (dow >= 5).alias("is_weekend"))


def nav_span(nav: DataFrame) -> tuple[Column, Column]:
    """First and last NAV date over all funds, as scalar subqueries."""
    return nav.agg(F.min("date")).scalar(), nav.agg(F.max("date")).scalar()


def nav_trend(nav: DataFrame, funds: DataFrame, first_year: int = 2022,
              last_year: int = 2026) -> DataFrame:
    """Daily NAV with scheme names for master funds within a range of years.

    Every NAV date lies inside the calendar dimension by construction, so
    the year test is applied to the fact rows directly.
    """
    rows = nav.filter(F.year("date").between(first_year, last_year))
    return rows.join(funds.select("amfi_code", "scheme_name"), "amfi_code").select(
        "date", "amfi_code", "scheme_name", "nav")


def monthly_average_nav(nav: DataFrame, code: int, months: int = 12) -> DataFrame:
    """Mean NAV of one fund per calendar month, latest ``months`` months."""
    one = nav.filter(F.col("amfi_code") == code)
    return (one.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.avg("nav").alias("avg_nav"))
            .orderBy(F.col("year").desc(), F.col("month").desc()).limit(months))


def fund_nav_history(nav: DataFrame, code: int) -> DataFrame:
    return nav.filter(F.col("amfi_code") == code).select("date", "nav").orderBy("date")


def nav_wide(nav: DataFrame, codes: list[int]) -> DataFrame:
    """One row per date, one NAV column per listed fund (nav_1 .. nav_k).

    A duplicated (fund, date) raises instead of being resolved silently.
    """
    picked = nav.filter(F.col("amfi_code").isin(codes))
    pos = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("amfi_code"))
    tagged = picked.withColumn("_pos", pos.cast("int"))
    wide = tagged.groupBy("date").pivot("_pos", list(range(1, len(codes) + 1))).agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit("duplicate NAV rows for one fund and date")))
        .otherwise(F.first("nav")))
    return wide.withColumnsRenamed({str(i): f"nav_{i}" for i in range(1, len(codes) + 1)}
                                   ).orderBy("date")
