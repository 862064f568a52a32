"""Choosing the documents that are most like a target, by importance resampling.

A feature is a run of one to three words, counted in one of a fixed number of buckets.  A
bucket gains a document what it is more frequent in the target than in the corpus; the sum
over a document's features, with Gumbel noise added, is its score.  Taking the best scores
then draws documents without replacement, in proportion to their importance.

Ranks come from parallel sorting by regular sampling: each task sorts its scores and names
every so many-th, these samples give splitters, each range between splitters is sorted by
itself, and the sizes of the ranges before it complete a rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from navlytics.llm.text_arrays import LOWER, flat_bytes, pieces, ranges
from navlytics.session import materialize

BUCKETS = 10_000
ORDERS = 3
# Rows of a sorted range, at most on average, and samples taken for each.
RANGE_ROWS = 1_000_000
SAMPLES = 16
# Bytes up to which words are summed together.
TOGETHER = 32

# Bytes that belong to words, in lower case: digits, letters and all of other characters.
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_SCORED = "doc_id bigint, n_features bigint, weight bigint, n_words bigint"


def _byte_table() -> np.ndarray:
    """CRC-32 of each single byte, without conditioning."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_BYTE = _byte_table()


def _after_zeros(limit: int = 32, levels: int = 7) -> np.ndarray:
    """What zero bytes make of each byte of a checksum: ``[level, n, byte's place, byte]``.

    Level k holds the effect of n times ``limit ** k`` zero bytes.
    """
    out = np.empty((levels, limit, 4, 256), np.uint32)
    out[:, 0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for level in range(levels):
        for n in range(1, limit):
            last = out[level, n - 1]
            if level:  # once more all zeros of the level below
                once = out[level - 1]
                out[level, n] = _looked_up(once[1], _looked_up(once[limit - 1], last))
            else:
                out[level, n] = _BYTE[last & 255] ^ last >> 8
    return out


def _looked_up(table: np.ndarray, value: np.ndarray) -> np.ndarray:
    return table[0][value & 255] ^ table[1][value >> 8 & 255] ^ table[2][value >> 16 & 255] ^ table[3][value >> 24]


_ZEROS = _after_zeros()


def _advanced(value: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums ``value`` after as many zero bytes as ``length``."""
    value, length, rows = value.copy(), length.copy(), np.arange(len(value))
    for table in _ZEROS:
        digit, v = length[rows] & 31, value[rows]
        value[rows] = (table[digit, 0, v & 255] ^ table[digit, 1, v >> 8 & 255]
                       ^ table[digit, 2, v >> 16 & 255] ^ table[digit, 3, v >> 24])
        length >>= 5
        rows = np.flatnonzero(length)
        if not len(rows):
            return value
    raise ValueError("a word is too long")  # over 2 ** 35 bytes


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range (none empty): one byte of all at a time, long ones by themselves."""
    length = ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    rows = np.arange(len(starts))
    for step in range(TOGETHER):
        byte = data[starts[rows] + step]
        crc[rows] = _BYTE[(crc[rows] ^ byte) & 255] ^ crc[rows] >> 8
        rows = rows[length[rows] > step + 1]
    crc ^= np.uint32(0xFFFFFFFF)
    for row in rows:
        crc[row] = zlib.crc32(data[starts[row]:ends[row]])
    return crc


def features(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for one, two and three words the features' texts and buckets."""
    data, offsets = flat_bytes(column)
    data = LOWER[data]
    starts, ends = ranges(_WORD[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    own = word_checksums(data, starts, ends)
    length = ends - starts
    found = [(text, own % buckets)]
    crc = own
    for order in range(1, ORDERS):
        n = max(len(starts) - order, 0)
        # The checksum of "a b" follows from those of "a " and "b".
        spaced = ~crc[:n]
        spaced = ~(_BYTE[(spaced ^ 32) & 255] ^ spaced >> 8)
        crc = _advanced(spaced, length[order:]) ^ own[order:]
        inside = text[:n] == text[order:]
        found.append((text[:n][inside], crc[inside] % buckets))
    return np.bincount(text, minlength=len(column)), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                for _, bucket in features(piece["text"], buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counted[row[0]] = row[1]
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target."""
    n = float(len(corpus))
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def _part_of(splitters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many ``splitters`` come at or before each of ``keys`` (both: columns of sort keys)."""
    both = np.concatenate([splitters, keys], axis=1)
    own = np.repeat([0, 1], [splitters.shape[1], keys.shape[1]])
    order = np.lexsort((own, *both[::-1]))
    passed = np.empty(both.shape[1], np.int64)
    passed[order] = np.cumsum(own[order] == 0)
    return passed[splitters.shape[1]:]


def with_ranks(rows: DataFrame, best: int, count: int) -> DataFrame:
    """``rank`` 1, 2, 3... of the ``best`` highest ``score``, ties to smaller ``doc_id``; else null.

    ``rows`` are ``count`` rows with whole ``score`` and ``doc_id``; null ids come first.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // RANGE_ROWS))
    gap = max(1, count // (parts * SAMPLES))
    # The last key tells repeated rows apart.
    keyed = materialize(rows.withColumns({
        "_a": -F.col("score"), "_b": F.coalesce("doc_id", F.lit(-(1 << 63))), "_c": F.monotonically_increasing_id()}))
    keys = ["_a", "_b", "_c"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-before % gap, len(batch), gap)))
            before += len(batch)

    runs = keyed.select(*keys).sortWithinPartitions(*keys)
    samples = runs.mapInArrow(sample, runs.schema).toPandas().sort_values(keys).to_numpy(np.int64).T
    splitters = samples[:, np.arange(1, parts) * samples.shape[1] // parts]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([batch[k].to_numpy() for k in keys])
            yield batch.append_column("_part", pa.array(_part_of(splitters, own)))

    placed = keyed.mapInArrow(place, StructType([*keyed.schema, StructField("_part", LongType())]))
    sizes = dict(placed.groupBy("_part").count().collect())
    before = np.concatenate([[0], np.cumsum([sizes.get(k, 0) for k in range(parts)])]).tolist()
    # Parts that begin beyond the best need no ranks.
    last = next((k for k in range(parts) if before[k] >= best), parts)
    offsets = spark.createDataFrame([(k, before[k]) for k in range(last)], "_part bigint, _before bigint")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    ranked = (placed.join(F.broadcast(offsets), "_part").withColumn("rank", rank)
              .withColumn("rank", F.when(F.col("rank") <= best, F.col("rank"))))
    rest = placed.where(F.col("_part") >= last).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rows.columns, "rank").unionByName(rest.select(*rows.columns, "rank"))


def resample_towards(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (``doc_id, text``) whose texts are most like ``target`` (``text``).

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank`` counts
    from the best score and is null for those not drawn, among them all with fewer than
    ``min_words`` words, which the percentage leaves out.

    Null and empty texts have no features and weight 0.  Documents without an id share one
    draw of noise and come first among equal scores, as copies of a row do in any order.
    Other columns are ignored; without documents the result is empty.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words, found = features(piece["text"])
                weight, count = np.zeros(len(piece), np.int64), np.zeros(len(piece), np.int64)
                for text, bucket in found:
                    weight += np.bincount(text, gains[bucket], len(piece)).astype(np.int64)
                    count += np.bincount(text, minlength=len(piece))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, (count, weight, words))],
                                                 ["doc_id", "n_features", "weight", "n_words"])

    weighed = materialize(documents.mapInArrow(weigh, _SCORED).withColumn("score", F.col("weight") + _noise(seed)))
    eligible = weighed.where(F.col("n_words") >= min_words)
    count = eligible.count()
    columns = ["doc_id", "n_features", "weight", "score"]
    short = weighed.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    if not count:
        return short
    return with_ranks(eligible.select(*columns), percent * count // 100, count).unionByName(short)
