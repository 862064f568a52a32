"""Near-duplicate documents: MinHash candidates, verified step by step.

Documents are sets of word shingles.  Equal sets are one class from the start, so exact
copies cost nothing more.  Classes whose signatures agree in a band of values share a
bucket.  Pairs from a bucket are compared by batches of signature values: after each batch
a pair is dropped once the posterior probability that it is similar enough falls below
``MISS``.  What survives is verified on the full sets.

Buckets may be huge, so pairs are not listed.  First each class meets only the smallest of
its bucket; the links found join most classes to groups.  Then only classes of different
groups are compared, block by block within their bucket, and each block reports just enough
links to join what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlytics.llm.components import connected_components
from navlytics.llm.text_arrays import LOWER, Fingerprints, flat_bytes, mix, pieces, sequences, words
from navlytics.operators.joins import join_dimension
from navlytics.session import materialize

HASHES = 126
# Values compared before each decision.
BATCH = 18
# Posterior probability of being similar at which a pair is given up.
MISS = 1e-6
# Chance that two documents just similar enough share no bucket.
UNSEEN = 1e-4
# Classes compared with each other in one task.
BLOCK = 2_048
# Documents named in a table that is sent to all tasks; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Distinct shingles of each text, A-Z taken as a-z; a text of fewer words is one shingle."""
    data, offsets = flat_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = Fingerprints(data).of(starts, ends)
    shingles = sequences(hashes, length)
    out = []
    for begin, end in zip(first[:-1], first[1:]):
        if 0 < end - begin < length:
            out.append(mix(sequences(hashes[begin:end], end - begin) + np.uint64(end - begin)))
        else:
            out.append(np.unique(shingles[begin:max(begin, end - length + 1)]))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``HASHES`` smallest values per set, none of them empty."""
    factors = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(values * f, starts) >> np.uint64(32) for f in factors], 1).astype(np.uint32)


def band_rows(similarity: float) -> int:
    """The most values a band may have for similar pairs to share one almost surely."""
    fits = [r for r in range(1, HASHES + 1) if (1 - similarity ** r) ** (HASHES // r) <= UNSEEN]
    return max(fits, default=1)


def least_agreement(similarity: float) -> list[int]:
    """After each batch, the agreeing values below which a pair is given up.

    The posterior of the similarity after m of n agreements is Beta(m + 1, n - m + 1).
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        above = density[:, grid >= similarity].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(above >= MISS)))
    return least


def still_similar(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of signatures (rows) survive every batch."""
    alive = np.arange(len(left))
    agreed = np.zeros(len(left), np.int64)
    for step, enough in enumerate(least):
        own = slice(step * BATCH, (step + 1) * BATCH)
        agreed[alive] += (left[alive, own] == right[alive, own]).sum(axis=1)
        alive = alive[agreed[alive] >= enough]
    return alive


def _signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _profiles(documents: DataFrame, length: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), length)
                some = [k for k, s in enumerate(sets) if len(s)]
                marks: list[bytes | None] = [None] * len(sets)
                if some:
                    for k, row in zip(some, signatures([sets[k] for k in some])):
                        marks[k] = row.tobytes()
                prints = mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(prints.view(np.int64)), pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "print", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id bigint, n_shingles bigint, print bigint, signature binary")


def _pruned(pairs: DataFrame, profiles: DataFrame, least: list[int]) -> DataFrame:
    """Pairs ``a, b`` that their signatures do not rule out."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = still_similar(_signature_matrix(batch.column("of_a")), _signature_matrix(batch.column("of_b")), least)
            yield batch.select(["a", "b"]).take(pa.array(kept))

    def marks(end: str) -> DataFrame:
        return profiles.select(F.col("doc_id").alias(end), F.col("signature").alias(f"of_{end}"))

    return pairs.join(marks("a"), "a").join(marks("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(
        prune, "a bigint, b bigint")


def _shingle_table(documents: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """``doc_id, shingles`` (sorted hashes as bytes) of the documents named in ``ids``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), length)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    ids = ids.distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.select("doc_id", "text").join(ids, "doc_id").mapInArrow(collect, "doc_id bigint, shingles binary")


def _verified(pairs: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough (intersection to union)."""
    pairs = materialize(pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for k, (left, right) in enumerate(zip(batch.column("of_a"), batch.column("of_b"))):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    kept.append(k)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    sets = materialize(_shingle_table(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), length))
    of_a, of_b = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"of_{end}")) for end in "ab")
    return materialize(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "of_a", "of_b")
                       .mapInArrow(compare, "a bigint, b bigint"))


_MEMBER = "key bigint, x int, y int, doc_id bigint, group bigint"


def _may_link(least: list[int]):
    """The members of a bucket that some member of another group may be similar to."""
    def compare(bucket: pa.Table) -> pa.Table:
        marks, group = _signature_matrix(bucket["signature"]), bucket["group"].to_numpy()
        _, number, sizes = np.unique(group, return_inverse=True, return_counts=True)
        order = np.argsort(sizes[number], kind="stable")  # the largest group meets nobody anew
        involved = np.zeros(len(group), bool)
        for at, one in enumerate(order):
            later = order[at + 1:]
            later = later[group[later] != group[one]]
            near = later[still_similar(np.broadcast_to(marks[one], (len(later), HASHES)), marks[later], least)]
            involved[near] = True
            involved[one] |= len(near) > 0
        return bucket.select(["key", "x", "y", "doc_id", "group"]).filter(pa.array(involved))

    return compare


def _spanning_links(percent: int):
    """Links between the groups of a bucket by full sets, as few as join all that belong together."""
    def link(bucket: pa.Table) -> pa.Table:
        ids, group = bucket["doc_id"].to_numpy(), np.unique(bucket["group"].to_numpy(), return_inverse=True)[1]
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in bucket["shingles"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.zeros(len(shingle), np.int32)
        found = []
        for one in range(len(ids)):
            if (group == group[one]).all():
                break
            own[shingle[starts[one]:starts[one] + sizes[one]]] = 1
            both = np.add.reduceat(own[shingle], starts)
            own[:] = 0
            similar = 100 * both >= percent * (sizes + sizes[one] - both)
            for other in np.flatnonzero(similar & (group != group[one])):
                if group[other] != group[one]:
                    found.append((ids[one], ids[other]))
                    group[group == group[other]] = group[one]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs.max(axis=1)), "b": pa.array(pairs.min(axis=1))})

    return link


def _links_between(groups: DataFrame, buckets: DataFrame, profiles: DataFrame, documents: DataFrame,
                   length: int, percent: int, least: list[int]) -> DataFrame:
    """Links that join different groups of one bucket.

    A large bucket is cut into blocks, its largest group into blocks of its own.  These meet
    the others but not each other, so a bucket with many near copies of one text and a few
    strangers costs no more than the strangers do.
    """
    member = (buckets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("group", F.coalesce("component", "doc_id")).select("key", "doc_id", "group"))
    small = F.col("n") <= BLOCK
    mixed = materialize(
        member.groupBy("key", "group").count()
        .groupBy("key").agg(F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("group", "count").alias("main"))
        .where(F.col("most") < F.col("n"))
        .select("key", F.when(~small, F.col("main")).alias("main"),
                F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("most")) / BLOCK)).cast("int").alias("others"),
                F.when(small, 0).otherwise(F.ceil(F.col("most") / BLOCK)).cast("int").alias("mains")))
    place, in_main = F.xxhash64("doc_id"), F.col("group").eqNullSafe(F.col("main"))
    own = F.when(in_main, F.col("others") + F.pmod(place, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(place, "others"))
    met = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    placed = (member.join(mixed, "key").withColumn("own", own.cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
              .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
              .join(profiles.select("doc_id", "signature"), "doc_id")
              .select("key", "x", "y", "doc_id", "group", "signature"))
    near = materialize(placed.groupBy("key", "x", "y").applyInArrow(_may_link(least), _MEMBER))
    sets = _shingle_table(documents, near.select("doc_id"), length)
    return materialize(near.join(sets, "doc_id").groupBy("key", "x", "y")
                       .applyInArrow(_spanning_links(percent), "a bigint, b bigint").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of word shingles is
    at least ``similarity``.  Returns per document ``doc_id, n_shingles, component_id``
    (smallest ``doc_id`` reachable over links, itself included) and ``kept`` (it is that
    one).  A text without words has an empty set and no links.  ``doc_id`` names a
    document; rows without one are never linked and kept.  Other columns are ignored.
    """
    rows, least, percent = band_rows(similarity), least_agreement(similarity), round(similarity * 100)
    profiles = materialize(_profiles(documents, shingle_words))
    classes = materialize(profiles.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                          .groupBy("print", "n_shingles").agg(F.min("doc_id").alias("id")))

    bands = [F.xxhash64(F.lit(b), F.substring("signature", 1 + 4 * rows * b, 4 * rows)) for b in range(HASHES // rows)]
    keyed = (profiles.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode(F.array(*bands)).alias("key")))
    # Close copies share many buckets; of buckets with the same members one is enough.
    shared = materialize(keyed.groupBy("key")
                         .agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"),
                              F.bit_xor(F.xxhash64("doc_id")).alias("members"))
                         .where(F.col("n") > 1)
                         .groupBy("centre", "n", "members").agg(F.min("key").alias("key")).select("key", "centre"))
    buckets = materialize(join_dimension(keyed, shared, "key"))

    to_centre = (buckets.where(F.col("doc_id") != F.col("centre"))
                 .select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct())
    links = _verified(_pruned(to_centre, profiles, least), documents, shingle_words, percent)
    groups = connected_components(links)
    more = _links_between(groups, buckets, profiles, documents, shingle_words, percent, least)
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))

    return (profiles.select("doc_id", "n_shingles", "print").join(classes, ["print", "n_shingles"], "left")
            .join(groups, "id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
