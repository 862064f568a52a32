"""Nearest neighbours of vectors by randomly rotated one-bit codes.

Every vector is taken relative to the mean, rotated at random and reduced to the signs of
its components, with two numbers to correct for what the signs lose.  Scalar products
estimated from the signs come with an error bound, so for each query only vectors that may
still be among the nearest are compared in full precision.

Vectors and queries meet in blocks of bounded size; a block passes on its nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
# Standard errors that an estimate is trusted to; misses beyond four are negligible.
CONFIDENCE = 4.0

_FOUND = "query_id bigint, vec_id bigint, score double"


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Packed signs, length, and how much of its direction each code keeps."""
    turned = (vectors - centre) @ turn
    length = np.linalg.norm(turned, axis=1)
    kept = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, kept, 1.0)


def distance_bounds(codes: np.ndarray, length: np.ndarray, kept: np.ndarray,
                    query: np.ndarray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the squared distances between the coded vectors and turned queries (rows)."""
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    size = np.linalg.norm(query, axis=1)[:, None]
    product = (query.astype(np.float32) @ signs.T) / np.sqrt(dimension) / kept * length
    error = CONFIDENCE * size * length * np.sqrt(np.maximum(1 - kept ** 2, 0)) / kept / np.sqrt(max(dimension - 1, 1))
    middle = length ** 2 + size ** 2 - 2 * product
    slack = 2 * error + 1e-5 * (length ** 2 + size ** 2)  # single precision
    return middle - slack, middle + slack


def _matrix(column: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _usable(table: DataFrame, dimension: int) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select("vec_id", F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") == dimension) & ~bad
        & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank, vec_id, score``: Euclidean distance in double precision, ties
    to the smaller ``vec_id``; a query never finds its own ``vec_id``.  Vectors that are
    null or zero, hold a null or non-finite component, have no id, or have another length
    than most, take no part.  Repeated rows count each.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    common = (vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimension = common["n"]
    vectors, queries = _usable(vectors, dimension), _usable(queries, dimension)
    count, *centre = vectors.agg(F.count("*"), *(F.avg(F.col("embedding")[d]) for d in range(dimension))).first()
    asked = queries.count()
    v_blocks, q_blocks = -(-count // VECTORS_PER_BLOCK) or 1, -(-asked // QUERIES_PER_BLOCK) or 1
    centre = np.array([c or 0.0 for c in centre])

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        turn = rotation(dimension)
        found: list[tuple[np.ndarray, ...]] = []
        if len(own) and len(asked):
            ids, points = own["vec_id"].to_numpy(), _matrix(own["embedding"], dimension)
            codes = one_bit_codes(points, centre, turn)
            query_ids, targets = asked["vec_id"].to_numpy(), _matrix(asked["embedding"], dimension)
            for start in range(0, len(targets), 64):
                part = slice(start, start + 64)
                low, high = distance_bounds(*codes, (targets[part] - centre) @ turn, dimension)
                for row, query in enumerate(targets[part]):
                    name = query_ids[start + row]
                    high[row][ids == name] = np.inf
                    limit = np.partition(high[row], k - 1)[k - 1] if len(ids) >= k else np.inf
                    near = np.flatnonzero((low[row] <= limit) & (ids != name))
                    exact = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:k]
                    found.append((np.full(len(best), name), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    def blocks(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("_v", "_q"))

    found = (blocks(vectors, "_v", v_blocks, "_q", q_blocks)
             .cogroup(blocks(queries, "_q", q_blocks, "_v", v_blocks)).applyInArrow(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
