"""Removing long byte strings that occur more than once, with suffix arrays.

Sorting every suffix of a corpus would move each text many times over, and most strings
occur once.  So every window of ``length`` bytes is first put under an anchor, the short
string within it with the smallest hash.  Equal windows have equal anchors, and the
windows under one anchor are neighbours: together they are a span of text.

- A span that occurs more than once as a whole is repeated in full.
- A span whose anchor occurs in no other span has no repeats.
- Only the remaining spans travel.  Those with one anchor go to one shard, which sorts their
  suffixes by Larsson-Sadakane refinement; suffixes that the order cannot tell apart by
  their first ``length`` bytes are repeats.
- An anchor with more spans than a shard takes is spread over all tasks: the fingerprints
  of its windows are merged across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.llm.text_arrays import Fingerprints, flat_bytes, listed, mix, pieces, window_minima
from navlytics.operators.joins import join_dimension
from navlytics.session import materialize

# Spans sorted together in one shard, and the most spans of one anchor a shard takes.
SHARD_SPANS = 2_048

_LAST_ID = (1 << 63) - 1


class _Spans:
    """The spans of one piece: row, first window start, number of windows, anchor and print."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = flat_bytes(column)
        short = length // 2
        self.fingerprints = prints = Fingerprints(self.data)
        if len(self.data) < length:
            at = anchor = np.zeros(0, np.int64)
        else:
            # The start of an anchor stands in the low bits of its hash, so ties go left.
            bits = np.uint64((1 << len(self.data).bit_length()) - 1)
            hashes = (mix(prints.of_length(short)) & ~bits) | np.arange(len(self.data) - short + 1, dtype=np.uint64)
            smallest = window_minima(hashes, length - short + 1)
            left = np.repeat(self.offsets[1:], np.diff(self.offsets))[:len(smallest)] - np.arange(len(smallest))
            at = np.flatnonzero(left >= length)
            anchor = (smallest[at] & bits).astype(np.int64)
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
        self.start, anchor = at[new], anchor[new]
        self.windows = np.diff(np.append(new, len(at)))
        self.end = self.start + self.windows - 1 + length
        self.row = np.searchsorted(self.offsets, self.start, "right") - 1
        self.anchor = prints.of(anchor, anchor + short)
        self.print = mix(prints.of(self.start, self.end) + (anchor - self.start).astype(np.uint64))


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin ``length`` bytes that another one begins as well.

    Larsson-Sadakane refinement: suffixes are ordered by their first bytes, twice as many
    in each round, and only groups that are still undecided are sorted again.
    """
    n = len(text)
    padded = np.zeros(n + length + 8, np.uint64)
    padded[:n] = text
    key = np.zeros(n + length, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n + length]
    order = np.argsort(key)
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    head = np.flatnonzero(new)
    rank = np.zeros(n + length, np.int64)
    rank[order] = np.repeat(head, np.diff(np.append(head, len(order))))
    depth = 8
    open_ = order[np.repeat(np.diff(np.append(head, len(order))) > 1, np.diff(np.append(head, len(order))))]
    while depth < length and len(open_):
        step = min(depth, length - depth)  # the last round overlaps the one before
        open_ = open_[open_ + step < n + length]
        order = open_[np.argsort((rank[open_] << 32) | rank[open_ + step])]
        old, then = rank[order], rank[order + step]
        group = np.append(True, old[1:] != old[:-1])
        new = group | np.append(True, then[1:] != then[:-1])
        head = np.flatnonzero(new)
        size = np.diff(np.append(head, len(order)))
        first = np.maximum.accumulate(np.where(group, np.arange(len(order)), 0))
        rank[order] = np.repeat(old[head] + head - first[head], size)
        open_ = order[np.repeat(size > 1, size)]
        depth += step
    # Padding and the inside of spans were ranked too; only given starts count.
    wanted = rank[starts]
    undecided = np.zeros(n + length, bool)
    undecided[open_] = True
    values, counts = np.unique(wanted, return_counts=True)
    return undecided[starts] & np.isin(wanted, values[counts > 1])


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


_UNIQUE = "_id bigint, span bigint, low int, high int"


def _sort_shard(length: int):
    """Per shard: the windows of open spans that occur nowhere else, as ranges of starts."""
    def sort(shard: pa.Table) -> pa.Table:
        texts = shard["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        begin = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        starts = np.repeat(begin - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        again = repeated_suffixes(np.frombuffer(b"".join(texts), np.uint8), starts, length)
        rows, lows, highs = [], [], []
        for k, (flags, is_open) in enumerate(zip(np.split(again, np.cumsum(windows)[:-1]), shard["open"].to_pylist())):
            if is_open:
                low, high = _ranges(~flags)
                rows += [k] * len(low)
                lows.append(low)
                highs.append(high)
        taken = shard.select(["_id", "span"]).take(pa.array(rows, pa.int64()))
        none = [np.zeros(0, np.int64)]
        return (taken.append_column("low", pa.array(np.concatenate(lows or none), pa.int32()))
                .append_column("high", pa.array(np.concatenate(highs or none), pa.int32())))

    return sort


def drop_repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """Texts without any byte that lies in a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in the same text or another;
    strings may overlap, never cross texts, and are judged on the texts given.  All
    occurrences go.  Returns ``doc_id, kept`` (remaining bytes, possibly cut within a
    character), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs).

    A null text is empty.  Every row is a text of its own, also where rows share a
    ``doc_id`` or have none.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("_id"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                own = _Spans(piece.column("text"), length)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("_id").take(pa.array(own.row)), pa.array(own.anchor.view(np.int64)),
                     pa.array(own.print.view(np.int64))], ["_id", "anchor", "span"])

    def travelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                own = _Spans(piece.column("text"), length)
                kinds = [listed(piece.column(c), own.row, own.print) for c in ("_open", "_given")]
                at = np.flatnonzero(kinds[0] | kinds[1])  # not every document that holds a span lists it
                at = at[np.unique(own.print[at], return_index=True)[1]]
                data = own.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [piece.column("_id").take(pa.array(own.row[at])), pa.array(own.anchor[at].view(np.int64)),
                     pa.array(own.print[at].view(np.int64)), pa.array(kinds[0][at]),
                     pa.array([data[a:b] for a, b in zip(own.start[at], own.end[at])], pa.binary())],
                    ["_id", "anchor", "span", "open", "bytes"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "bytes"):
                data, offsets = flat_bytes(piece.column("bytes"))
                count = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(piece)), count)
                low = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = offsets[row] + low
                prints = Fingerprints(data).of(start, start + length)
                taken = piece.select(["_id", "span", "open"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(low, pa.int32()), pa.array(prints.view(np.int64))],
                                                 ["_id", "span", "open", "low", "window"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield _without_spans(piece, length)

    distinct = (texts.select("_id", "text").mapInArrow(spans, "_id bigint, anchor bigint, span bigint")
                .groupBy("span").agg(F.min("_id").alias("_id"), F.min("anchor").alias("anchor"), F.count("*").alias("n")))
    mixed = materialize(distinct.groupBy("anchor").agg(F.count("*").alias("spans")).where(F.col("spans") > 1))
    total = mixed.where(F.col("spans") <= SHARD_SPANS).agg(F.coalesce(F.sum("spans"), F.lit(0))).first()[0]
    shards = 1 + total // SHARD_SPANS

    alone, once = F.col("spans").isNull(), F.col("n") == 1
    lists = join_dimension(distinct, mixed, "anchor", "left").where(~alone | once).groupBy("_id").agg(
        F.collect_list(F.when(alone & once, F.col("span"))).alias("_alone"),
        F.collect_list(F.when(~alone & once, F.col("span"))).alias("_open"),
        F.collect_list(F.when(~alone & ~once, F.col("span"))).alias("_given"))
    narrowed = texts.join(lists, "_id", "left")
    sent = materialize(join_dimension(
        narrowed.where((F.size("_open") > 0) | (F.size("_given") > 0)).select("_id", "text", "_open", "_given")
        .mapInArrow(travelling, "_id bigint, anchor bigint, span bigint, open boolean, bytes binary"),
        mixed, "anchor"))
    sorted_ = (sent.where(F.col("spans") <= SHARD_SPANS)
               .select("_id", "span", "open", "bytes", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
               .groupBy("shard").applyInArrow(_sort_shard(length), _UNIQUE))
    merged = (sent.where(F.col("spans") > SHARD_SPANS).select("_id", "span", "open", "bytes")
              .mapInArrow(windows, "_id bigint, span bigint, open boolean, low int, window bigint")
              .groupBy("window").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("_id", "span", "open", "low")))
              .where((F.col("n") == 1) & F.col("open")).select("_id", "span", "low", (F.col("low") + 1).alias("high")))
    unique = sorted_.unionAll(merged).groupBy("_id").agg(F.collect_list(F.struct("span", "low", "high")).alias("_unique"))
    return (texts.join(lists.select("_id", "_alone"), "_id", "left").join(unique, "_id", "left")
            .select("doc_id", "text", "_alone", "_unique")
            .mapInArrow(clean, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))


def _without_spans(piece: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut every window except those of lone spans and those listed as unique."""
    own = _Spans(piece.column("text"), length)
    size = len(own.data)
    gone = np.zeros(size + 1, np.int64)  # windows to cut: steps up and down
    cut = np.flatnonzero(~listed(piece.column("_alone"), own.row, own.print))
    gone[own.start[cut]] += 1
    np.add.at(gone, own.start[cut] + own.windows[cut], -1)
    again = np.cumsum(gone)[:-1] > 0
    column = piece.column("_unique")
    if len(column.flatten()):
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(piece)), sizes)
        span, low, high = (column.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        owner = mix(np.arange(1, len(piece) + 1, dtype=np.uint64))
        names = own.print ^ owner[own.row]
        order = np.argsort(names)
        sought = span.astype(np.int64).view(np.uint64) ^ owner[row]
        at = np.minimum(np.searchsorted(names[order], sought), len(order) - 1)
        for k, a, b in zip(order[at][names[order[at]] == sought], low[names[order[at]] == sought],
                           high[names[order[at]] == sought]):
            again[own.start[k] + a:own.start[k] + b] = False
    starts = np.flatnonzero(again)
    cover = np.zeros(size + 1, np.int64)
    cover[starts] += 1
    cover[starts + length] -= 1
    removed = np.cumsum(cover)[:-1] > 0
    head = removed.copy()
    head[1:] &= ~removed[:-1]
    head[own.offsets[:-1][own.offsets[:-1] < size]] |= removed[own.offsets[:-1][own.offsets[:-1] < size]]
    count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[own.offsets])
    left = own.data[~removed].tobytes()
    bounds = np.append(0, np.cumsum(~removed))[own.offsets]
    return pa.RecordBatch.from_arrays(
        [piece.column("doc_id"), pa.array([left[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
         pa.array(np.diff(own.offsets), pa.int64()), pa.array(count(removed), pa.int64()),
         pa.array(count(head), pa.int64())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
