"""Lenient numeric parsing and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\z"


def parse_plain_decimal(col: str | Column) -> Column:
    """Text holding a plain decimal number as double; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def positive(col: str | Column) -> Column:
    """True for values above 0 that are neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def null_if_nan(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or not above 0."""
    return F.when(den > 0, num / den)


def clip(col: str | Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
