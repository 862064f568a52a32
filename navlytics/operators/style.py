"""Which mix of market indices a fund behaved like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.operators.metrics import MIN_REGRESSION_PAIRS, SQRT_DAYS
from navlytics.operators.series import daily_returns, index_returns

# A mix is good enough when no other can vary less by more than this share, or this sum of squares.
RELATIVE_GAP, ABSOLUTE_GAP = 1e-6, 1e-15
MOST_STEPS = 20_000


def best_mixes(gram: np.ndarray, target: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Shares ``w`` (row, index), none negative, that sum up to 1 and minimise w'Gw / 2 - w't in each row.

    Each step moves weight from the index that it helps least to the one that it helps most.
    How far the best mix can still be ahead is known at any time, which ends a row's steps.
    """
    weight = allowed / allowed.sum(axis=1, keepdims=True)
    rows = np.arange(len(weight))
    for _ in range(MOST_STEPS):
        if not len(rows):
            break
        w, g = weight[rows], gram[rows]
        slope = np.einsum("rij,rj->ri", g, w) - target[rows, :-1]
        up = np.where(allowed[rows], slope, np.inf).argmin(axis=1)
        down = np.where(w > 0, slope, -np.inf).argmax(axis=1)
        k = np.arange(len(rows))
        gap = (w * slope).sum(axis=1) - slope[k, up]
        left = target[rows, -1] - (w * (target[rows, :-1] - slope)).sum(axis=1)  # sum of squared differences
        bend = g[k, up, up] + g[k, down, down] - 2 * g[k, up, down]
        step = np.minimum(w[k, down], (slope[k, down] - slope[k, up]) / np.maximum(bend, 1e-300))
        going = (gap > RELATIVE_GAP * np.abs(left) + ABSOLUTE_GAP) & (up != down) & (step > 0)
        rows, up, down, step = rows[going], up[going], down[going], step[going]
        weight[rows, up] += step
        weight[rows, down] = np.maximum(weight[rows, down] - step, 0)
    return weight / weight.sum(axis=1, keepdims=True)


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        size = batch["names"].str.len().to_numpy()
        most = size.max()
        gram, target = np.zeros((len(batch), most, most)), np.zeros((len(batch), most + 1))
        for k, (r, b) in enumerate(zip(batch["r"], batch["b"])):
            y = r - r.mean()
            x = np.reshape(b, (len(r), -1))
            x = x - x.mean(axis=0)
            gram[k, :size[k], :size[k]], target[k, :size[k]], target[k, -1] = x.T @ x, x.T @ y, y @ y
        weight = best_mixes(gram, target, np.arange(most) < size[:, None])
        squares = (target[:, -1] - 2 * (weight * target[:, :-1]).sum(axis=1)
                   + np.einsum("ri,rij,rj->r", weight, gram, weight))
        yield batch[["amfi_code", "year", "names", "pairs"]].assign(
            weights=[w[:n] for w, n in zip(weight, size)],
            tracking_error=SQRT_DAYS * np.sqrt(np.maximum(squares, 0) / (batch["pairs"].to_numpy() - 1)))


def style_weights(nav: DataFrame, levels: DataFrame, benchmark_map: DataFrame) -> DataFrame:
    """The long-only mix of market indices whose returns follow each fund's best, by calendar year.

    Indices are those that a benchmark label stands for and that have returns on most of the
    year's trading dates.  A fund's year is one row with a list of its returns, 366 at most,
    so the fits spread over funds and years.
    """
    known = levels.filter(F.col("close_value").isNotNull()).groupBy("index_name", "date").agg(
        F.first("close_value").alias("close_value"))
    moves = (index_returns(known).filter(F.col("b").isNotNull())
             .join(benchmark_map.select("index_name").distinct(), "index_name", "left_semi")
             .withColumn("year", F.year("date")))
    used = moves.groupBy("year", "index_name").count().filter(F.col("count") >= MIN_REGRESSION_PAIRS)
    names = used.groupBy("year").agg(F.sort_array(F.collect_list("index_name")).alias("names"))
    # One row per trading date on which all indices of its year have a return.
    dates = (moves.join(used, ["year", "index_name"], "left_semi").groupBy("year", "date")
             .agg(F.sort_array(F.collect_list(F.struct("index_name", "b"))).alias("moves"))
             .join(names, "year").filter(F.size("moves") == F.size("names"))
             .select("date", "year", "names", F.col("moves.b").alias("b")))
    years = (daily_returns(nav).filter(F.col("r").isNotNull()).join(F.broadcast(dates), "date")
             .groupBy("amfi_code", "year")
             .agg(F.first("names").alias("names"), F.count(F.lit(1)).alias("pairs"), F.collect_list(F.struct("r", "b")).alias("days"))
             .filter(F.col("pairs") >= MIN_REGRESSION_PAIRS)
             .select("amfi_code", "year", "names", "pairs", F.col("days.r").alias("r"), F.flatten("days.b").alias("b")))
    fits = years.mapInPandas(_fit, "amfi_code bigint, year int, names array<string>, pairs bigint, "
                                   "weights array<double>, tracking_error double")
    return fits.select("amfi_code", "year", "pairs", "tracking_error",
                       F.inline(F.arrays_zip(F.col("names").alias("index_name"), F.col("weights").alias("weight")))
                       ).select("amfi_code", "year", "index_name", "pairs", "weight", "tracking_error")
