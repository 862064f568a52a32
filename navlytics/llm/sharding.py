"""Uniform shuffle of a table into shards of exact size.

Rows are dealt to parts by a hash of their key.  How many rows each part sends to each
shard is drawn at once, as the exact counts a uniform shuffle would give (a matrix of
hypergeometric draws with fixed row and column sums).  Each part then permutes its rows
and cuts them by its counts, and each shard permutes what it received.  Only the counts,
parts times shards numbers, pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A shard's rows are permuted in ranges of their random number, of about this many rows.
RANGE_ROWS = 1_000_000


def _draw(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` rows taken from ``total`` are among the ``good`` ones.

    Inverts the hypergeometric distribution over all values that have any weight in
    double precision, so populations of any size work.
    """
    low, high = max(0, drawn - (total - good)), min(good, drawn)
    if low == high:
        return low
    share = good / total
    mean = drawn * share
    spread = 40 + 12 * np.sqrt(mean * (1 - share) * (total - drawn) / max(total - 1, 1))
    first, last = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = (np.log(good - k) + np.log(drawn - k)
             - np.log(k + 1) - np.log(total - good - drawn + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(mass, rng.random() * mass[-1], "right"))


def communication_matrix(part_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows each part sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(part_sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(part_sizes), shards), np.int64)
    for p, size in enumerate(part_sizes):
        left, open_rows = size, sum(room)
        for s in range(shards):
            sent = _draw(rng, room[s], open_rows, left) if left else 0
            open_rows -= room[s]
            matrix[p, s] = sent
            room[s] -= sent
            left -= sent
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int, key: list[str] | None = None,
                        seed: int = 7, parts: int | None = None) -> DataFrame:
    """``table`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps).

    Shard sizes differ by one row at most.  ``key`` names the columns that tell rows
    apart (default: all); the result depends on them, the seed and the number of parts
    only, so a recomputed task places every row where it was.  Rows with equal keys are
    interchangeable and take different slots; null keys are keys like others.  An empty
    table stays empty; input columns called ``shard`` or ``slot`` are replaced.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot")
    key = [F.col(f"`{c}`") for c in key or table.columns]
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = table.withColumn("__part", F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(parts)).cast("int"))
    sizes = {r["__part"]: r["count"] for r in dealt.groupBy("__part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    ranges = 1 + sum(sizes.values()) // (shards * RANGE_ROWS)
    bounds = F.broadcast(spark.createDataFrame(
        [(p, row) for p, row in enumerate(matrix.cumsum(axis=1).tolist())],
        "__part int, __bounds array<bigint>"))

    local = Window.partitionBy("__part").orderBy(F.xxhash64(F.lit(seed + 1), *key), *key)
    sent = (dealt.withColumn("__rank", F.row_number().over(local))
            .join(bounds, "__part")
            .withColumn("shard", F.size(F.filter("__bounds", lambda b: b < F.col("__rank"))))
            .drop("__part", "__rank", "__bounds")
            .withColumn("__order", F.xxhash64(F.lit(seed + 2), *key))
            .withColumn("__range", F.pmod(F.shiftright("__order", 40), F.lit(ranges)).cast("int")))

    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "__range").count()
               .select("shard", "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    within = Window.partitionBy("shard", "__range").orderBy("__order", *key)
    return (sent.withColumn("__rank", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "__range"])
            .withColumn("slot", (F.col("__offset") + F.col("__rank") - 1).cast("long"))
            .select(*table.columns, "shard", "slot"))
