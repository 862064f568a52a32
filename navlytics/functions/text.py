"""Text normalisation used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types kept by name; anything else becomes OTHER.
TRANSACTION_TYPES = ["SIP", "LUMPSUM", "REDEMPTION"]
# KYC statuses kept by name; anything else becomes UNKNOWN.
KYC_STATUSES = ["VERIFIED", "PENDING", "REJECTED"]


def strip_ws(col: str | Column) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_transaction_type(col: str | Column) -> Column:
    """Strip, upper-case and map to SIP, LUMPSUM, REDEMPTION or OTHER."""
    t = F.upper(strip_ws(col))
    return F.when(t.isin(TRANSACTION_TYPES), t).otherwise(F.lit("OTHER"))


def normalize_kyc_status(col: str | Column) -> Column:
    """Upper-case without stripping; map to a known status or UNKNOWN."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.upper(c)
    return F.when(k.isin(KYC_STATUSES), k).otherwise(F.lit("UNKNOWN"))
