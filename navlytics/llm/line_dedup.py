"""Removing lines that many documents repeat.

Most lines of a corpus occur once and need not travel.  Two Bloom filters of fixed size
tell them apart: one holds the keys seen in a document, the other those seen in a second
one.  Every task fills its own pair, the pairs are merged, and only lines whose key the
second filter holds are counted exactly.  The filters have no false negatives; a filter
too small for its corpus costs shuffled rows, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from navlytics.llm.text_arrays import LOWER, Fingerprints, blank_trimmed, flat_bytes, lines, pieces
from navlytics.session import materialize

# Bits of each filter, as a power of two (2**26: 8 MB, about 10 million distinct lines).
FILTER_POWER = 26
# Filters travel in segments of this many bytes, those without a bit left out.
_SEGMENT = 8192


def _places(keys: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each key."""
    shift = np.uint64(64 - power)
    return keys >> shift, (keys * np.uint64(0x9FB21C651E98DF25)) >> shift


def _holds(bits: np.ndarray, keys: np.ndarray, power: int) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for place in _places(keys, power):
        found &= (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _put(bits: np.ndarray, keys: np.ndarray, power: int) -> None:
    for place in _places(keys, power):
        np.bitwise_or.at(bits, (place >> np.uint64(3)).astype(np.int64),
                         np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


class _Lines:
    """The lines of one piece: byte ranges, key ranges, keys and the text each belongs to."""

    def __init__(self, column: pa.Array, min_chars: int):
        self.data, offsets = flat_bytes(column)
        self.starts, self.ends, per_text = lines(self.data, offsets)
        self.text = np.repeat(np.arange(len(column)), per_text)
        self.key_starts, self.key_ends = blank_trimmed(self.data, self.starts, self.ends)
        self.keys = Fingerprints(LOWER[self.data]).of(self.key_starts, self.key_ends)
        points = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        self.counted = points[self.key_ends] - points[self.key_starts] >= min_chars

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Counted (text, key) pairs, each once."""
        text, keys = self.text[self.counted], self.keys[self.counted]
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        return text[first], keys[first]


def _repeat_filter(texts: DataFrame, min_chars: int, power: int) -> np.ndarray:
    """The filter of keys that were seen in two documents (``texts``: one text column)."""
    size = (1 << power) // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for piece in pieces(batch):
                keys, seen = np.unique(_Lines(piece.column(0), min_chars).distinct()[1], return_counts=True)
                _put(twice, keys[(seen > 1) | _holds(once, keys, power)], power)
                _put(once, keys, power)
        at = [k for k in range(0, size, _SEGMENT) if once[k:k + _SEGMENT].any()]
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array(at, pa.int32()), "part": pa.array([TaskContext.get().partitionId() % 64] * len(at), pa.int32()),
            "once": pa.array([once[k:k + _SEGMENT].tobytes() for k in at], pa.binary()),
            "twice": pa.array([twice[k:k + _SEGMENT].tobytes() for k in at], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        once, twice = np.zeros(_SEGMENT, np.uint8), np.zeros(_SEGMENT, np.uint8)
        for a, b in zip(group["once"], group["twice"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
            twice[:len(b)] |= b | (once[:len(a)] & a)
            once[:len(a)] |= a
        return pa.table({"segment": group["segment"][:1], "part": group["part"][:1],
                         "once": pa.array([once.tobytes()], pa.binary()),
                         "twice": pa.array([twice.tobytes()], pa.binary())})

    schema = "segment int, part int, once binary, twice binary"
    filters = texts.mapInArrow(fill, schema)
    for keys in (["segment", "part"], ["segment"]):  # so that no task merges the filters of all
        filters = filters.groupBy(*keys).applyInArrow(merge, schema)
    bits = np.zeros(max(size, _SEGMENT), np.uint8)
    for row in filters.select("segment", "twice").collect():  # one filter, of fixed size
        bits[row["segment"]:row["segment"] + _SEGMENT] = np.frombuffer(row["twice"], np.uint8)
    return bits[:size]


def _without_lines(piece: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """The piece with the lines cut whose keys its column ``__line_keys`` lists."""
    found = _Lines(piece.column("text"), min_chars)
    listed = piece.column("__line_keys")
    counts = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False)
    cut = np.zeros(len(found.keys), bool)
    bounds = np.searchsorted(found.text, np.arange(len(piece) + 1))
    texts = piece.column("text").to_pylist()
    for row in np.flatnonzero(counts):
        own = slice(bounds[row], bounds[row + 1])
        keys = listed[int(row)].values.to_numpy().view(np.uint64)
        cut[own] = np.isin(found.keys[own], keys) & found.counted[own]
        if texts[row] is not None:
            kept = zip(texts[row].split("\n"), cut[own])
            texts[row] = "\n".join(line for line, gone in kept if not gone)
    at = piece.schema.get_field_index("text")
    return (piece.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["__line_keys"])
            .append_column("n_lines", pa.array(np.diff(bounds), pa.int64()))
            .append_column("n_dropped", pa.array(np.add.reduceat(np.append(cut, False).astype(np.int64), bounds[:-1])
                                                 if len(piece) else [], pa.int64())))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        keep_first: bool = False, filter_power: int = FILTER_POWER) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and others) without lines that many documents hold.

    Lines end at a line feed.  Two lines are the same if they are after taking blanks off
    both ends and lower-casing A-Z.  Lines of at least ``min_chars`` characters found in at
    least ``min_documents`` documents go from every document, or with ``keep_first`` from
    all but the one with the smallest ``doc_id``.  Adds ``n_lines`` (before) and
    ``n_dropped``; the other lines stay in ``text`` unchanged.

    A null text stays null and counts as one empty line.  Every row is a document, also
    where rows share a ``doc_id`` or have none.  Columns called
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    texts = documents.select("text")
    suspected = documents.sparkSession.sparkContext.broadcast(_repeat_filter(texts, min_chars, filter_power))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = _Lines(piece.column("text"), min_chars)
                text, keys = found.distinct()
                again = _holds(suspected.value, keys, filter_power)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(text[again])), pa.array(keys[again].view(np.int64))],
                    ["doc_id", "key"])

    held = documents.select("doc_id", "text").mapInArrow(suspects, "doc_id bigint, key bigint")
    # The count needs no list of documents per key, so a key that all share is no burden.
    repeated = materialize(held.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_documents).select("key", "first"))
    dropped = held.join(repeated, "key")
    if keep_first:
        dropped = dropped.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    per_document = dropped.groupBy(F.col("doc_id").alias("__line_owner")).agg(F.collect_set("key").alias("__line_keys"))

    schema = StructType([*documents.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield _without_lines(piece, min_chars)

    return (documents.join(per_document, F.col("doc_id").eqNullSafe(F.col("__line_owner")), "left").drop("__line_owner")
            .mapInArrow(clean, schema))
