"""Removing word passages that an earlier document already holds, found by recompression.

Recompression shortens every text in rounds.  One names runs of equal words; then each
name falls on a left or right side by its own bits, and neighbours left-right merge into a
new name.  Names are hashes of what they stand for, so equal passages get equal names on
every executor without a dictionary, except at their ends, where neighbours may differ.

Every window of words is looked up under one pair of names from its interior.  A pair that
a single document holds rules out all its windows; this leaves few windows to compare in
full.  Each pair and window reports to the first document that holds it, never to all of
them, so a passage that a third of the corpus shares is no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.llm.text_arrays import Fingerprints, flat_bytes, listed, mix, pieces, sequences, words

# Rounds of merging pairs.  A 13-word window keeps five names or more after one.
ROUNDS = 1
# Neighbouring names that a window is looked up under, if its interior has as many.
NAMES = 3

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LAST_ID = (1 << 63) - 1


def interior_names(hashes: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """The name under which each window of consecutive words is looked up.

    ``text`` numbers the text of each word; windows that cross texts have names without
    meaning.  Equal windows have equal names: only symbols count that the window's own
    words determine, whatever stands around it.
    """
    count = max(0, len(hashes) - window + 1)
    first = np.arange(count)
    last = first + window - 1
    begins = np.ones(len(hashes), bool)
    begins[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    length = np.diff(np.append(at, len(hashes))).astype(np.uint64)
    names, text = np.where(length > 1, mix(hashes[at] + length * _PAIR), hashes[at]), text[at]
    place = np.cumsum(begins) - 1
    first, last = place[first] + 1, place[last] - 1  # the outer runs may go on outside
    for k in range(ROUNDS):
        left = (names >> np.uint64(9 + k)) & np.uint64(1) == 0
        joins = np.zeros(len(names), bool)
        joins[1:] = left[:-1] & ~left[1:] & (text[1:] == text[:-1])
        top = len(names) - 1
        first = first + ~left[np.minimum(first, top)]  # may merge with what stands before
        last = last - left[np.maximum(last, 0)]
        at = np.flatnonzero(~joins)
        merged = np.append(joins[1:], False)[at]
        renamed = names[at].copy()
        renamed[merged] = mix(names[at[merged]] * _PAIR + names[at[merged] + 1])
        place = np.cumsum(~joins) - 1
        gone = first > last
        first, last = place[np.minimum(first, top)], place[np.maximum(last, 0)]
        first[gone], last[gone] = 1, 0
        names, text = renamed, text[at]
    best = sequences(hashes, window)  # windows without two inner names stand for themselves
    for length in range(2, NAMES + 1):  # the more names, the fewer texts share them by chance
        joined = sequences(names, length)
        some = np.flatnonzero(last - first + 1 >= length)
        best[some] = joined[first[some]]
        for k in range(1, window):
            some = some[first[some] + k + length - 1 <= last[some]]
            best[some] = np.minimum(best[some], joined[first[some] + k])
    return best


class _Windows:
    """Windows of one piece: fingerprints, lookup names and the row each belongs to."""

    def __init__(self, column: pa.Array, window: int):
        self.data, offsets = flat_bytes(column)
        self.starts, self.ends, self.first = words(self.data, offsets)
        hashes = Fingerprints(self.data).of(self.starts, self.ends)
        row = np.repeat(np.arange(len(column)), np.diff(self.first))
        whole = row[:max(0, len(row) - window + 1)] == row[window - 1:]
        self.at = np.flatnonzero(whole)
        self.row = row[self.at]
        self.prints = sequences(hashes, window)[self.at]
        self.names = interior_names(hashes, row, window)[self.at]


def _distinct(column: pa.Array, rows: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """``_id`` and value, each pair once."""
    if len(rows):
        order = np.lexsort((values, rows))
        rows, values = rows[order], values[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (values[1:] != values[:-1]))
        rows, values = rows[new], values[new]
    return pa.RecordBatch.from_arrays([column.take(pa.array(rows)), pa.array(values.view(np.int64))], ["_id", name])


def drop_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Words left of each document without passages that an earlier one holds.

    A word goes if some ``window`` consecutive words around it also stand, in this order,
    in a document with a smaller ``doc_id``.  Windows are judged on the texts given, not on
    what is left.  Words are separated by blanks and compared unchanged.  Returns
    ``doc_id, text`` (kept words, one space between), ``n_words`` (before), ``n_removed``.

    A null text has no words and gives an empty text.  Rows that share a ``doc_id`` are one
    document; rows without one come after all others, also as one.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    # Both uses below take the same columns, so Spark shuffles the texts only once.
    texts = documents.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("_id"), "text")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                own = _Windows(piece.column("text"), window)
                yield _distinct(piece.column("_id"), own.row, own.names, "name")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                own = _Windows(piece.column("text"), window)
                live = ~listed(piece.column("_alone"), own.row, own.names)
                yield _distinct(piece.column("_id"), own.row[live], own.prints[live], "print")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield _without_passages(piece, window)

    # Names held by one document alone, and the first holder of every window under the rest.
    alone = (texts.mapInArrow(names, "_id bigint, name bigint")
             .groupBy("name").agg(F.min("_id").alias("_id"), F.count("*").alias("n")).where(F.col("n") == 1)
             .groupBy("_id").agg(F.collect_list("name").alias("_alone")))
    narrowed = texts.join(alone, "_id", "left")
    first = (narrowed.mapInArrow(prints, "_id bigint, print bigint")
             .groupBy("print").agg(F.min("_id").alias("_id"))
             .groupBy("_id").agg(F.collect_list("print").alias("_first")))
    return narrowed.join(first, "_id", "left").withColumn("doc_id", F.nullif("_id", F.lit(_LAST_ID))).mapInArrow(
        clean, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def _without_passages(piece: pa.RecordBatch, window: int) -> pa.RecordBatch:
    own = _Windows(piece.column("text"), window)
    again = ~listed(piece.column("_alone"), own.row, own.names)
    again[again] = ~listed(piece.column("_first"), own.row[again], own.prints[again])
    cover = np.zeros(len(own.starts) + 1, np.int64)
    np.add.at(cover, own.at[again], 1)
    np.add.at(cover, own.at[again] + window, -1)
    kept = np.cumsum(cover)[:-1] == 0
    # Each kept word with one blank after it; a text's last blank is cut off below.
    size = np.where(kept, own.ends - own.starts + 1, 0)
    begin = np.cumsum(size) - size
    source = np.repeat(own.starts - begin, size) + np.arange(size.sum())
    out = np.append(own.data, np.uint8(32))[source]
    out[(begin + size - 1)[kept]] = 32
    bounds = np.append(begin, size.sum())[own.first]
    left = out.tobytes()
    texts = [left[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])]
    counts = np.diff(own.first)
    stay = np.diff(np.append(0, np.cumsum(kept))[own.first])
    return pa.RecordBatch.from_arrays(
        [piece.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
         pa.array(counts - stay, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
