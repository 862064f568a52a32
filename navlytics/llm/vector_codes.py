"""Vectors as short codes: one codebook entry for each part of a vector.

Vectors become integers and are cut into equal parts; each part position has a codebook,
refined in rounds of assigning parts to their nearest entry and moving entries to the mean
of their parts.  All arithmetic that decides is exact.

Nearest entries are found with pivots (LAESA).  The distances from every part to a few
pivots, which never change, are worked out once and kept with the vectors.  In each round
the distances from pivots to entries then bound how near an entry can be, so only the most
promising entries are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.operators.joins import join_dimension
from navlytics.session import materialize

PIVOTS = 4
# Steps into which a unit of a component is divided.
STEPS = 256
# Components beyond this many steps count as this many, so that no sum of squares overflows.
LARGEST = 1 << 26
# Vectors looked at together.
ROWS = 4096

_PREPARED = "vec_id bigint, _label binary, points array<int>, to_pivots array<float>"


class Codebooks(NamedTuple):
    entries: np.ndarray  # part, entry, component
    pivots: np.ndarray  # part, pivot, component


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of ``points`` (rows), each as far as possible from those before it."""
    chosen = [0]
    gap = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(axis=2).astype(np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each point, ties to the lower, and its squared distance."""
    between = pivot_distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bound)
    # Kept distances are in single precision.
    bound -= 1e-6 * (to_pivots.max(axis=1) + between.max() + 1)[:, None]
    index = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    left = np.arange(len(points))
    for _ in range(len(entries)):
        entry = bound[left].argmin(axis=1)
        near = np.maximum(bound[left, entry], 0) ** 2 <= best[left]
        left, entry = left[near], entry[near]
        if not len(left):
            break
        bound[left, entry] = np.inf
        distance = ((points[left] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[left]) | ((distance == best[left]) & (entry < index[left]))
        best[left[better]], index[left[better]] = distance[better], entry[better]
    return index, best


def _whole(embedding: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(embedding.astype(np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


def _parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """Part, vector, component; short last parts are filled up with zeros."""
    width = -(-rows.shape[1] // parts)
    full = np.zeros((len(rows), parts * width), np.int64)
    full[:, :rows.shape[1]] = rows
    return full.reshape(len(rows), parts, width).transpose(1, 0, 2)


def _flat(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their parts, the parts' entries and squared distances (both by part)."""
    count, pivots, _ = books.pivots.shape
    for start in range(0, len(batch), ROWS):
        run = batch.slice(start, ROWS)
        points = _parts(_flat(run["points"], np.int64, len(run)), count)
        known = _flat(run["to_pivots"], np.float64, len(run)).reshape(len(run), count, pivots)
        found = [nearest_entries(points[p], known[:, p], books.pivots[p], books.entries[p]) for p in range(count)]
        yield slice(start, start + len(run)), points, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _moved(prepared: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry at the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, count, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            for _, points, index, _ in _assigned(batch, books):
                place = (index + np.arange(parts)[:, None] * count).ravel()
                np.add.at(total, place, points.reshape(-1, width))
                used += np.bincount(place, minlength=parts * count)
        place = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(place, width)), pa.array(np.tile(np.arange(width), len(place))),
             pa.array(total[place].ravel()), pa.array(np.repeat(used[place], width))], ["entry", "component", "s", "n"])

    # One row for each component of the codebooks.
    moves = (prepared.mapInArrow(sums, "entry bigint, component bigint, s bigint, n bigint")
             .groupBy("entry", "component").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).toPandas())
    entries = books.entries.copy().reshape(-1, width)
    entries[moves["entry"], moves["component"]] = moves["s"].to_numpy() // moves["n"].to_numpy()
    return books._replace(entries=entries.reshape(books.entries.shape))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for ``vectors`` (``vec_id, embedding, label``).

    ``code`` names the nearest entry of each part in two hexadecimal digits, ``error`` sums
    the squared distances over the parts (in 1/256 steps), ``label_error`` sums ``error``
    over equal labels, with nulls as one label, and is null beyond 64 bits.  Codebooks start
    as the parts of the ``entries`` (256 at most) smallest ``vec_id``, or of all vectors if fewer.

    Vectors that are null or empty, hold a null or non-finite component, have no id, or have
    another length than most, take no part.  If the length is no multiple of ``parts``, zeros
    are added at the end.  Repeated rows count each, also as first entries.  Other columns are
    ignored; without vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    rows = vectors.select("vec_id", F.to_json(F.struct("label")).cast("binary").alias("_label"),
                          F.col("embedding").cast("array<double>"))
    common = (rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, "
                                         "codebooks_sha256 string")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == common["n"]) & ~bad)
    first = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return compress_vectors(vectors.limit(0), parts, entries, rounds)
    start = _parts(_whole(np.array([r["embedding"] for r in first])), parts)
    books = Codebooks(start, np.array([spread_out(points, PIVOTS) for points in start]))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                run = batch.slice(at, ROWS)
                whole = _whole(_flat(run["embedding"], np.float64, len(run)))
                known = np.array([pivot_distances(p, q) for p, q in zip(_parts(whole, parts), books.pivots)])
                lists = [pa.array(list(whole.astype(np.int32)), pa.list_(pa.int32())),
                         pa.array(list(known.transpose(1, 0, 2).reshape(len(run), -1).astype(np.float32)),
                                  pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays([run["vec_id"].cast(pa.int64()), run["_label"], *lists],
                                                 ["vec_id", "_label", "points", "to_pivots"])

    prepared = materialize(rows.mapInArrow(prepare, _PREPARED))
    for _ in range(rounds):
        books = _moved(prepared, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, _, index, distance in _assigned(batch, books):
                codes = [row.tobytes().hex() for row in index.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"][run], batch["_label"][run], pa.array(codes, pa.string()), pa.array(distance.sum(axis=0))],
                    ["vec_id", "_label", "code", "error"])

    coded = materialize(prepared.mapInArrow(encode, "vec_id bigint, _label binary, code string, error bigint"))
    labels = coded.groupBy("_label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return join_dimension(coded, labels, "_label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
