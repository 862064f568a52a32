"""Date parsing for raw files that mix several date layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, and a/b/yyyy or a-b-yyyy with the same separator twice.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
NUMERIC_DMY = r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4})\z"


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from text parts, or null (30 February is null)."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mixed_date(col: str | Column, day_first: bool) -> Column:
    """Parse each value by its own layout.

    ``yyyy-MM-dd`` is read as is.  ``a/b/yyyy`` and ``a-b-yyyy`` are read day
    first (``day_first=True``) or month first, falling back to the other order
    only when the preferred reading is no valid date.  Anything else, empty
    or null gives null, so callers can route such rows to a rejects table.
    """
    c = F.col(col) if isinstance(col, str) else col
    a = F.regexp_extract(c, NUMERIC_DMY, 1)
    b = F.regexp_extract(c, NUMERIC_DMY, 3)
    y = F.regexp_extract(c, NUMERIC_DMY, 4)
    day_first_date = _ymd(y, b, a)
    month_first_date = _ymd(y, a, b)
    preferred, fallback = ((day_first_date, month_first_date) if day_first
                           else (month_first_date, day_first_date))
    return (F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
             .when(c.rlike(NUMERIC_DMY), F.coalesce(preferred, fallback)))


def parse_dmy_dash(col: str | Column) -> Column:
    """Parse ``dd-MM-yyyy`` strictly; other text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    pat = r"^(\d{2})-(\d{2})-(\d{4})\z"
    return F.when(c.rlike(pat), _ymd(F.regexp_extract(c, pat, 3),
                                     F.regexp_extract(c, pat, 2),
                                     F.regexp_extract(c, pat, 1)))
