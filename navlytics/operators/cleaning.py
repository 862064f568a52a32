"""Cleaning of the raw NAV file, the transaction log and the performance sheet.

All cleaning is row-local except two steps: keeping the first row per
(fund, day), done as a grouped ``min_by`` so it is pre-aggregated before the
shuffle, and filling calendar gaps, which needs each fund's next price date.
A fund's series is bounded by the number of calendar days it exists, so the
per-fund window never grows with the number of funds or investors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlytics.functions.dates import parse_mixed_date
from navlytics.functions.numeric import clip, parse_plain_decimal, positive
from navlytics.functions.text import normalize_kyc_status, normalize_transaction_type

RETURN_TEXT_COLUMNS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct",
                       "benchmark_3yr_pct"]
EXPENSE_RANGE = (0.1, 2.5)
ANOMALY_RANGE = (-100.0, 1000.0)


# --------------------------------------------------------------------------- NAV

def with_parsed_nav_date(raw_nav: DataFrame) -> DataFrame:
    return raw_nav.withColumn("parsed_date", parse_mixed_date("date", day_first=True))


def nav_date_rejects(raw_nav: DataFrame) -> DataFrame:
    """Raw NAV rows whose date cannot be parsed, with their original values."""
    return (with_parsed_nav_date(raw_nav)
            .filter(F.col("parsed_date").isNull())
            .drop("parsed_date"))


def valid_nav_rows(raw_nav: DataFrame) -> DataFrame:
    """Raw NAV rows with a parsable date and a nav above 0 (``parsed_date`` added)."""
    return (with_parsed_nav_date(raw_nav)
            .filter(F.col("parsed_date").isNotNull() & positive("nav")))


def first_valid_nav(raw_nav: DataFrame) -> DataFrame:
    """One price per (fund, day): the valid row that comes first in the file.

    Rows with unparsable dates or a nav that is null, NaN or not above 0 are
    dropped before choosing, so an invalid first row yields to a valid later
    one.  ``min_by`` is combined map-side, so repeated copies of a (fund, day)
    collapse inside each scan task before the shuffle; however many copies
    one fund or day has, at most one row per (fund, day) per task is sent.
    """
    return (valid_nav_rows(raw_nav)
            .groupBy("amfi_code", F.col("parsed_date").alias("date"))
            .agg(F.min_by("nav", "line_no").alias("nav")))


def fill_calendar_gaps(nav: DataFrame, through: Column | None = None) -> DataFrame:
    """Expand each fund to every calendar day between its first and last date.

    A day with no price takes the price of the latest earlier day.  Each row
    is exploded up to the day before the fund's next price date, so no
    calendar table or join is needed.  With ``through`` a fund's last price is
    carried on to that date, which no fund's last date may exceed.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    nxt = F.lead("date").over(w)
    spans = nav.select("amfi_code", "date", "nav", nxt.alias("_next"))
    end = F.coalesce(F.date_sub("_next", 1), F.col("date") if through is None else through)
    return spans.select("amfi_code",
                        F.explode(F.sequence("date", end)).alias("date"),
                        "nav")


def clean_nav_history(raw_nav: DataFrame) -> DataFrame:
    """Raw NAV file -> gap-free daily series (amfi_code, date, nav)."""
    return fill_calendar_gaps(first_valid_nav(raw_nav))


def merge_feed_prices(file_nav: DataFrame, feed_nav: DataFrame) -> DataFrame:
    """One gap-free daily series per fund from file prices and fetched prices.

    Both hold one ``nav`` per (amfi_code, date).  A file price always stands; fetched prices
    above 0 fill days and funds that the file lacks.  ``source`` tells where a day's price is
    from: ``file``, ``feed``, or ``carried`` from an earlier day.
    """
    fetched = feed_nav.filter(positive("nav")).select("amfi_code", "date", F.col("nav").alias("_fetched"))
    from_file = F.col("nav").isNotNull()
    price = F.struct(F.coalesce("nav", "_fetched").alias("nav"), F.col("date").alias("priced"),
                     F.when(from_file, "file").otherwise("feed").alias("source"))
    both = file_nav.join(fetched, ["amfi_code", "date"], "full")
    return fill_calendar_gaps(both.select("amfi_code", "date", price.alias("nav"))).select(
        "amfi_code", "date", "nav.nav",
        F.when(F.col("date") == F.col("nav.priced"), F.col("nav.source")).otherwise("carried").alias("source"))


# ------------------------------------------------------------------ transactions

def with_parsed_txn_date(raw_txn: DataFrame) -> DataFrame:
    return raw_txn.withColumn("parsed_date",
                              parse_mixed_date("transaction_date", day_first=False))


def transaction_date_rejects(raw_txn: DataFrame) -> DataFrame:
    """Raw transaction rows whose date cannot be parsed, original values kept."""
    return (with_parsed_txn_date(raw_txn)
            .filter(F.col("parsed_date").isNull())
            .drop("parsed_date"))


TXN_COLUMNS = ["investor_id", "transaction_date", "amfi_code", "transaction_type",
               "amount_inr", "state", "city", "city_tier", "age_group", "gender",
               "annual_income_lakh", "payment_mode", "kyc_status"]


def clean_transaction_rows(raw_txn: DataFrame) -> DataFrame:
    """Row-local cleaning of the transaction log, keeping ``line_no``.

    Dates are parsed month first, types and KYC labels normalised, and rows
    with an undatable date or a non-positive amount dropped.  Repeated rows
    are kept.  No shuffle.
    """
    parsed = with_parsed_txn_date(raw_txn)
    return (parsed
            .filter(F.col("parsed_date").isNotNull() & positive("amount_inr"))
            .select("line_no", "investor_id",
                    F.col("parsed_date").alias("transaction_date"),
                    "amfi_code",
                    normalize_transaction_type("transaction_type").alias("transaction_type"),
                    "amount_inr", "state", "city", "city_tier", "age_group", "gender",
                    "annual_income_lakh", "payment_mode",
                    normalize_kyc_status("kyc_status").alias("kyc_status")))


def number_rows(df: DataFrame, order_col: str, out_col: str,
                rows_per_bucket: int = 20_000) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order_col`` order without a global sort.

    The order column's range is cut into equal-width buckets sized to hold
    about ``rows_per_bucket`` rows each; every bucket is numbered by a window
    inside its own task and shifted by the running count of the buckets
    before it.  The offset table has one row per bucket (rows divided by
    ``rows_per_bucket``), small enough to broadcast at any scale.  Buckets are
    small because hashing deals them to tasks: many small ones fill the tasks
    evenly, where a few large ones leave some with more than they can sort in memory.
    """
    o = F.col(order_col)
    bounds = df.agg(F.struct(F.min(o).alias("lo"), F.max(o).alias("hi"),
                             F.count(F.lit(1)).alias("n"))).scalar()
    buckets = F.greatest(F.ceil(bounds["n"] / F.lit(rows_per_bucket)), F.lit(1))
    width = F.greatest(F.ceil((bounds["hi"] - bounds["lo"] + 1) / buckets), F.lit(1))
    keyed = df.withColumn("_bucket", F.floor((o - bounds["lo"]) / width))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(o)
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_bucket", "_offset"))


def clean_transactions(raw_txn: DataFrame) -> DataFrame:
    """Cleaned transactions numbered by ``transaction_id`` in load order."""
    rows = clean_transaction_rows(raw_txn)
    numbered = number_rows(rows, "line_no", "transaction_id")
    return numbered.select("transaction_id", *TXN_COLUMNS)


def kyc_unknown_count(raw_txn: DataFrame) -> DataFrame:
    """How many kept rows had their KYC value set to UNKNOWN."""
    rows = clean_transaction_rows(raw_txn)
    return rows.agg(F.count_if(F.col("kyc_status") == "UNKNOWN").alias("unknown_kyc"))


# ------------------------------------------------------------------- performance

def coerce_returns(perf: DataFrame) -> DataFrame:
    return perf.withColumns({c: parse_plain_decimal(c) for c in RETURN_TEXT_COLUMNS})


def clean_scheme_performance(raw_perf: DataFrame) -> DataFrame:
    """Numeric returns, clipped expense ratio, descriptive columns dropped."""
    lo, hi = EXPENSE_RANGE
    return (coerce_returns(raw_perf)
            .withColumn("expense_ratio_pct", clip("expense_ratio_pct", lo, hi))
            .drop("scheme_name", "fund_house", "category", "plan"))


def clipped_expense_ratios(raw_perf: DataFrame) -> DataFrame:
    """Funds whose supplied expense ratio lies outside the legal range."""
    lo, hi = EXPENSE_RANGE
    e = F.col("expense_ratio_pct")
    return (raw_perf.filter((e < lo) | (e > hi))
            .select("amfi_code", e.alias("supplied"),
                    clip("expense_ratio_pct", lo, hi).alias("clipped")))


def return_anomalies(raw_perf: DataFrame) -> DataFrame:
    """Return values that are missing, unparsable or outside -100..1000 percent."""
    lo, hi = ANOMALY_RANGE
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 parse_plain_decimal(c).alias("value"))
        for c in RETURN_TEXT_COLUMNS])
    long = raw_perf.select("amfi_code", F.inline(cells))
    v = F.col("value")
    return long.filter(v.isNull() | (v > hi) | (v < lo)).select(
        "amfi_code", "column_name", "raw_value", "value")


def reference_funds(fund_master: DataFrame) -> DataFrame:
    """Master rows that carry a fund code (the fund dimension).

    Trailer rows without a code are dropped and exact copies of a row are
    kept once, so joins to the dimension never multiply fact rows.
    """
    return fund_master.filter(F.col("amfi_code").isNotNull()).distinct()


