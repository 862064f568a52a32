"""Joining many fact-level rows to a small dimension on keys that may be hot.

Fact rows keyed by fund or category are heavily skewed (one index fund, three
categories).  A shuffle join would send every row of a hot key to one task,
so the dimension is broadcast when its counted size allows it, and otherwise
both sides are salted: fact rows spread over ``salts`` sub-keys and the
dimension is copied once per sub-key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) sent whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Sub-keys per join key when the dimension is too large to broadcast.
SALTS = 32


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str],
                   how: str = "inner", row_limit: int | None = None,
                   salts: int = SALTS) -> DataFrame:
    """``facts.join(dim, on, how)`` that stays balanced when a key is hot.

    The dimension's rows are counted first (a small job).  At most
    ``row_limit`` rows (default ``BROADCAST_ROW_LIMIT``): broadcast hash
    join, the fact side is not shuffled.  Above it: every fact row takes a
    sub-key from a hash of its values and every dimension row is repeated
    for each sub-key, so a hot key's rows
    are shared by ``salts`` tasks while each fact row still meets each
    matching dimension row exactly once.  The sub-key is a function of the
    row, so a recomputed task sends every row where it went before; exact
    copies share a sub-key, so callers pass rows already aggregated.
    """
    keys = [on] if isinstance(on, str) else list(on)
    limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    if dim.count() <= limit:
        return facts.join(F.broadcast(dim), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salts))
    salted = facts.withColumn("_salt", salt.cast("int"))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
