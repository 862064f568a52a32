"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.session import materialize

# Links that one task settles by itself (16 MB); more take rounds over all tasks.
TOGETHER = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of the links ``a, b`` and for each the smallest id it can reach."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[:len(a)], place[len(a):]
    root = np.arange(len(ids))
    while True:
        ends = root[left], root[right]
        apart = ends[0] != ends[1]
        if not apart.any():
            return ids, ids[root]
        # The larger root of each link comes below the smallest it meets; then all find their new root.
        high, low = np.maximum(*ends)[apart], np.minimum(*ends)[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _in_one_task(links: DataFrame) -> DataFrame:
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        found = smallest_reachable(table["a"].to_numpy(), table["b"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "component"])

    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).coalesce(1).mapInArrow(
        settle, "id bigint, component bigint")


def connected_components(links: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``id, component`` for every end of ``links`` (``a, b``): the smallest id reachable.

    Up to ``together`` links are settled in one task.  With more, in each round an id takes
    the smallest component among its neighbours, then that of the id this names, so distances
    halve; rounds end when nothing changes, and their tables stand in the checkpoint folder.
    ``links`` are read several times.  Without links the result is empty.
    """
    if links.count() <= together:
        return materialize(_in_one_task(links))
    ends = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = materialize(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")))
    while True:
        near = (ends.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        step = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                              F.least("component", "near").alias("component"))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = materialize(step.join(further, "component").select(
            "id", F.least("component", "further").alias("component"), "old"))
        if labels.where(F.col("component") != F.col("old")).isEmpty():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
