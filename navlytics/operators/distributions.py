"""Distributions of pooled daily returns and of transaction amounts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlytics.session import materialize


def return_moments(returns: DataFrame) -> DataFrame:
    """Count, mean, population sd, biased skewness and excess kurtosis (one row)."""
    r = F.col("r")
    return returns.agg(F.count(r).alias("n"), F.avg(r).alias("mean"),
                       F.stddev_pop(r).alias("std"), F.skewness(r).alias("skewness"),
                       F.kurtosis(r).alias("kurtosis"))


def return_outliers(returns: DataFrame, k: float = 3.0) -> DataFrame:
    """Returns strictly beyond mean +/- k population sd: count and percent."""
    stats = returns.agg(F.avg("r").alias("m"), F.stddev_pop("r").alias("s"))
    mean = stats.select("m").scalar()
    sd = stats.select("s").scalar()
    r = F.col("r")
    outside = (r > mean + k * sd) | (r < mean - k * sd)
    return returns.agg(F.count_if(outside).alias("outliers"),
                       F.count(r).alias("_n")).select(
        "outliers", F.try_divide(100.0 * F.col("outliers"), F.col("_n")).alias("pct"))


def return_histogram(spark: SparkSession, returns: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram from min to max, last bin closed, empty bins kept.

    Rows are binned with arithmetic and counted by a grouped aggregate; the
    bin grid itself is a fixed ``bins``-row table.
    """
    lo = returns.agg(F.min("r")).scalar()
    hi = returns.agg(F.max("r")).scalar()
    width = (hi - lo) / bins
    raw_bin = F.floor((F.col("r") - lo) / width) + 1
    b = F.when(width > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1)).cast("int")
    counts = returns.filter(F.col("r").isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lo"),
                    (lo + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def _density_partials(points: int, lo: float, hi: float, h: float):
    grid = np.linspace(lo, hi, points)

    def run(batches):
        total = np.zeros(points)
        for pdf in batches:
            r = pdf["r"].to_numpy(dtype=float)
            for start in range(0, len(r), 4096):
                chunk = r[start:start + 4096]
                z = (grid[:, None] - chunk[None, :]) / h
                total += np.exp(-0.5 * z * z).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32),
                            "x": grid, "partial": total})
    return run


def return_density(returns: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, s * n^(-1/5) with the sample sd.  Each task
    sums the kernel of its own returns at every grid point (vectorised with
    NumPy over Arrow batches) and emits one row per grid point; the partial
    sums are then added by a grouped aggregate, so no return-by-grid-point
    rows are ever materialised or shuffled.
    """
    r = returns.filter(F.col("r").isNotNull()).select("r")
    stats = r.agg(F.count("r").alias("n"), F.min("r").alias("lo"), F.max("r").alias("hi"),
                  F.stddev_samp("r").alias("s")).first()
    n, lo, hi, s = stats["n"], stats["lo"], stats["hi"], stats["s"]
    spark = returns.sparkSession
    if not n or s is None or s <= 0:
        grid = np.linspace(lo if lo is not None else 0.0, hi if hi is not None else 0.0, points)
        return spark.createDataFrame(
            [(i + 1, float(x), None) for i, x in enumerate(grid)],
            "point int, x double, density double")
    h = s * n ** (-0.2)
    partials = r.mapInPandas(_density_partials(points, lo, hi, h),
                             "point int, x double, partial double")
    scale = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (partials.groupBy("point").agg(F.first("x").alias("x"),
                                          F.sum("partial").alias("_s"))
            .select("point", "x", (F.col("_s") * scale).alias("density")))


QUANTILE_BUCKETS = 256


def _join_on_groups(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Join on the group columns, a null group matching a null group."""
    renamed = right.withColumnsRenamed({g: f"_k_{g}" for g in groups})
    cond = [left[g].eqNullSafe(renamed[f"_k_{g}"]) for g in groups]
    return left.join(renamed, cond).drop(*[f"_k_{g}" for g in groups])


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    probs: dict[str, float], buckets: int = QUANTILE_BUCKETS,
                    weight: str | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles per group (null values ignored).

    Each row counts once, or ``weight`` times when rows are already counts.

    Values are first counted per (group, value) with a map-side combined
    aggregate, so the work is bounded by distinct values, not rows.  The
    0-based position k of a group's sorted values is then held by the
    smallest value whose running count exceeds k.  The running count is not
    one window over the whole group (a single group, such as an overall
    percentile, would sort all its distinct values in one task): each
    group's distinct values are cut into ``buckets`` value ranges at
    approximate quantiles of those values, every range is counted and
    sorted in its own window partition, and the counts of the ranges below
    are added as an offset.  The cut points only balance the work; the
    result stays exact.
    """
    v = F.col(value)
    tally = F.sum(weight) if weight else F.count(F.lit(1))
    counted = (df.filter(v.isNotNull())
               .groupBy(*groups, value).agg(tally.cast("long").alias("_c")))
    cuts = [i / buckets for i in range(1, buckets)]
    edges = counted.groupBy(*groups).agg(
        F.percentile_approx(value, cuts, 10 * buckets).alias("_edges"))
    keyed = (_join_on_groups(counted, edges, groups)
             .withColumn("_b", F.size(F.filter("_edges", lambda e: e < v)))
             .drop("_edges"))
    per_bucket = keyed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    below = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, "_b",
        F.coalesce(F.sum("_bc").over(below), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*groups)).alias("_n"))
    w = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (_join_on_groups(keyed, offsets, [*groups, "_b"])
               .withColumn("_cum", F.col("_off") + F.sum("_c").over(w)))
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        pos = p * (F.col("_n") - 1)
        lo_k = F.floor(pos)
        hi_k = F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo_k, v)).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi_k, v)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo_k).alias(f"_{name}_frac"))
    per_group = running.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups] + [F.col("_n").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return per_group.select(*out)


def box_stats(values: DataFrame, group: str, value: str,
              weight: str | None = None) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per group.

    Rows count once each, or ``weight`` times when they are already counts.
    """
    q = exact_quantiles(values, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75},
                        weight=weight)
    return _with_whiskers(q, values, group, value, weight)


def _with_whiskers(q: DataFrame, values: DataFrame, group: str, value: str,
                   weight: str | None) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("_hi_fence"))
    tally = F.sum(weight) if weight else F.count(F.lit(1))
    counted = values.groupBy(group, value).agg(tally.cast("long").alias("_c"))
    v = F.col(value)
    inside = (v >= F.col("_lo_fence")) & (v <= F.col("_hi_fence"))
    whiskers = counted.join(fences.select(group, "_lo_fence", "_hi_fence"), group).groupBy(group).agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("whisker_hi"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("outliers"))
    return fences.drop("_lo_fence", "_hi_fence").join(whiskers, group)


def sip_amount_box_stats(txn: DataFrame, age_groups: list[str]) -> DataFrame:
    """SIP amount box figures per standard age group, plus the overall 95th percentile.

    SIP rows are counted once per (age group, amount); the standard groups
    and the overall distribution (every SIP, any age group) are stacked from
    those counts and ranked in a single exact-quantile pass.  The counts
    are written once, since every branch of the ranking reads them.
    """
    counted = materialize(txn.filter(F.col("transaction_type") == "SIP")
                          .groupBy("age_group", "amount_inr")
                          .agg(F.count(F.lit(1)).alias("_c")))
    standard = counted.filter(F.col("age_group").isin(age_groups))
    overall = counted.groupBy("amount_inr").agg(F.sum("_c").alias("_c"))
    stacked = (standard.select(F.lit(False).alias("_all"), "age_group", "amount_inr", "_c")
               .unionByName(overall.select(F.lit(True).alias("_all"),
                                           F.lit(None).cast("string").alias("age_group"),
                                           "amount_inr", "_c")))
    q = exact_quantiles(stacked, ["_all", "age_group"], "amount_inr",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}, weight="_c")
    p95_all = F.max(F.when(F.col("_all"), F.col("p95"))).over(Window.partitionBy())
    q = q.withColumn("p95_all", p95_all).filter(~F.col("_all"))
    stats = _with_whiskers(q.select("age_group", "q1", "median", "q3", "p95_all"),
                           standard, "age_group", "amount_inr", "_c")
    return stats.select("age_group", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                        "outliers", "p95_all")


def sip_amount_quantiles_approx(txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate SIP amount percentiles per age group and state, exact counts."""
    sips = txn.filter((F.col("transaction_type") == "SIP") & F.col("age_group").isNotNull()
                      & F.col("state").isNotNull())
    qs = F.percentile_approx("amount_inr", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (sips.groupBy("age_group", "state")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("age_group", "state", "n",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]))


def share_by_dimensions(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Row count and percent share per non-null value of each dimension.

    The dimensions are stacked into (dimension, value) pairs, so one grouped
    aggregate serves them all.
    """
    stacked = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                        for d in dims])
    pairs = rows.select(F.inline(stacked)).filter(F.col("value").isNotNull())
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.withColumn("pct", 100.0 * F.col("n") / total)


def percent_of_total(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return 100.0 * c / F.sum(c).over(Window.partitionBy())
