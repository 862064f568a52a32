"""Packing documents into training sequences of fixed length.

Best fit, longest piece first: each piece goes into the fullest sequence that still has
room and holds nothing that must stay apart from it.  Sequences carry bitmaps of the
sources and duplicate clusters they hold; the search goes on from one residual to the
next larger until a compatible sequence is found, and opens a new one otherwise.

A source or cluster with more pieces than the tokens fill sequences cannot be kept apart
entirely.  Its pieces are dealt over several lanes, and only pieces of one lane are kept
apart, so a hot group spreads evenly instead of forcing nearly empty sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.session import materialize

# Packing runs per shard of about so many pieces; each leaves a sequence or two part-filled.
SHARD_PIECES = 50_000

_OUT = "doc_id bigint, piece int, start bigint, length bigint, sequence bigint, offset bigint"


def best_fit(lengths: list[int], capacity: int, groups: list[list]) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece; ``lengths`` must fall.

    ``groups`` holds lists as long as ``lengths``; pieces with equal, non-null values in
    one of them never share a sequence.
    """
    masks = [0] * len(lengths)
    bit = 0
    for values in groups:
        shared = [v for v, n in Counter(v for v in values if v is not None).items() if n > 1]
        bits = {v: 1 << (bit + k) for k, v in enumerate(shared)}
        bit += len(shared)
        masks = [m | bits.get(v, 0) for m, v in zip(masks, values)]
    open_bins: list[tuple[int, int]] = []  # (residual, number), ascending
    held: list[int] = []
    number, offset = [], []
    for length, mask in zip(lengths, masks):
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and held[open_bins[at][1]] & mask:
            at += 1
        if at < len(open_bins):
            residual, chosen = open_bins.pop(at)
        else:
            residual, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= mask
        number.append(chosen)
        offset.append(capacity - residual)
        if residual > length:
            insort(open_bins, (residual - length, chosen))
    return number, offset


def _lanes(pieces: DataFrame, group: str, sequences: int) -> DataFrame:
    """``pieces`` with ``group`` replaced by its lane; null stays null.

    Fewer groups than the mean number of pieces in a sequence can hold more pieces than
    there are sequences, so the table of large groups is always small.
    """
    large = (pieces.where(F.col(group).isNotNull()).groupBy(group).count()
             .where(F.col("count") > sequences)
             .select(group, F.ceil(F.col("count") * 2 / sequences).alias("_lanes")))
    lane = F.pmod(F.xxhash64("doc_id", "piece", F.lit(group)), F.coalesce("_lanes", F.lit(1)))
    return (pieces.join(F.broadcast(large), group, "left")
            .withColumn(group, F.when(F.col(group).isNotNull(), F.xxhash64(group, lane)))
            .drop("_lanes"))


def pack_documents(documents: DataFrame, capacity: int) -> DataFrame:
    """Place every document in sequences of ``capacity`` tokens.

    ``documents`` has ``doc_id``, ``length`` (tokens; null counts as 0), ``source`` and
    ``cluster`` (any type; null: kept apart from nothing); other columns are ignored.
    Documents longer than a sequence are cut into whole sequences and a rest, so no token
    is lost.  Returns a row per piece: ``doc_id, piece, start, length`` within the
    document, and ``sequence, offset`` where it lies.  Repeated rows are packed each; an
    empty document takes a place of length 0; an empty table gives no rows.
    """
    full = F.lit(capacity)
    pieces = documents.select(
        "doc_id", F.coalesce("length", F.lit(0)).cast("long").alias("_whole"),
        *(F.when(F.col(g).isNotNull(), F.xxhash64(F.col(g))).alias(g) for g in ("source", "cluster")))
    last = F.greatest(F.ceil(F.col("_whole") / full) - 1, F.lit(0)).cast("int")
    pieces = materialize(
        pieces.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("start", F.col("piece").cast("long") * full)
        .withColumn("length", F.least(F.col("_whole") - F.col("start"), full)).drop("_whole"))
    count, total = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    sequences = max(1, -(-total // capacity))
    shards = -(-count // SHARD_PIECES) or 1

    def pack(shard: pa.Table) -> pa.Table:
        order = [("length", "descending"), *((c, "ascending") for c in ("doc_id", "piece", "source", "cluster"))]
        shard = shard.sort_by(order)
        number, offset = best_fit(shard["length"].to_pylist(), capacity,
                                  [shard[g].to_pylist() for g in ("source", "cluster")])
        base = shard["_shard"][0].as_py() << 32
        return (shard.select(["doc_id", "piece", "start", "length"])
                .append_column("sequence", pa.array([base + n for n in number], pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    laned = _lanes(_lanes(pieces, "source", sequences), "cluster", sequences)
    shard = F.pmod(F.xxhash64("doc_id", "piece", F.lit(shards)), F.lit(shards))
    return laned.withColumn("_shard", shard).groupBy("_shard").applyInArrow(pack, _OUT)
