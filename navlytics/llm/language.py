"""Language identification with string kernels.

Two texts are as similar as the character n-grams that occur in both, whatever their
number (blended spectrum presence kernel, two and three bytes long, scaled to 1 for equal
texts).  One ridge regression per language, against the rest, is fitted in the space that
a few hundred landmark texts span (Nystroem).  Since the kernel is a scalar product of
presence vectors, the fitted model folds into one weight per n-gram and language, and a
batch of whole texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlytics.llm.text_arrays import flat_bytes, pieces
from navlytics.session import materialize

UNDETERMINED = "und"

# N-grams are hashed to this many features.
FEATURES = 1 << 15
ORDERS = (2, 3)
# Texts ranked for each one learned from; so many that too few by chance is out of the question.
CANDIDATES = 4
# Texts turned into one presence matrix.
ROWS = 256
# Texts summed up by one task, and the most such sums sent to the driver.
TEXTS_PER_SUM, MOST_SUMS = 2_048, 64

# Letters in lower case; other ASCII characters separate.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram feature, one column per language


def presence(column: pa.Array) -> np.ndarray:
    """One row per text: 1 for each hashed n-gram it holds."""
    data, offsets = flat_bytes(column)
    letters = _LETTERS[data]
    text = np.repeat(np.arange(len(column)), np.diff(offsets)) * FEATURES
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    held = np.zeros(len(column) * FEATURES, np.uint8)
    for order in ORDERS:
        n = max(0, len(data) - order + 1)
        gram = np.full(n, order, np.uint32)
        for k in range(order):
            gram = (gram << np.uint32(8)) | letters[k:k + n]
        feature = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        inside = left[:n] >= order
        held[text[:n][inside] + feature[inside]] = 1
    return held.reshape(len(column), FEATURES)


def _normed(held: np.ndarray) -> np.ndarray:
    rows = held.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))  # in place: the matrix may be large
    return rows


def fit_kernel_ridge(texts: DataFrame, landmarks: int, ridge: float = 1e-3) -> LanguageModel | None:
    """Fit one regression per language on ``texts`` (``lang``, and packed presence ``bits``).

    Tasks sum up how the texts stand to the landmarks; the driver gets the landmarks and
    those sums, whose sizes do not depend on the number of texts.  Each language weighs
    the same, however many texts it has.
    """
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return None
    total, languages = sum(counts.values()), sorted(counts)
    share = np.array([total / len(languages) / counts[x] for x in languages])
    chosen = texts.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(landmarks).collect()
    packed = np.array([np.frombuffer(r["bits"], np.uint8) for r in chosen])
    shared = texts.sparkSession.sparkContext.broadcast(packed)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _normed(np.unpackbits(shared.value, axis=1))
        system, target = np.zeros((len(marks), len(marks))), np.zeros((len(marks), len(languages)))
        for batch in batches:
            language = np.searchsorted(languages, batch.column("lang").to_pylist())
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(batch), -1)
            for start in range(0, len(batch), ROWS):
                near = (_normed(np.unpackbits(bits[start:start + ROWS], axis=1)) @ marks.T).astype(np.float64)
                own = language[start:start + ROWS]
                weighted = share[own][:, None] * near
                system += near.T @ weighted
                target += weighted.T @ np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (system, target)], ["system", "target"])

    parts = min(MOST_SUMS, -(-total // TEXTS_PER_SUM))
    system, target = np.zeros((len(packed), len(packed))), np.zeros((len(packed), len(languages)))
    # Sorted, so that sums are the same in every run.
    for row in (texts.repartition(parts, "bits").sortWithinPartitions("bits", "lang")
                .mapInArrow(add_up, "system binary, target binary").toLocalIterator()):
        system += np.frombuffer(row["system"]).reshape(system.shape)
        target += np.frombuffer(row["target"]).reshape(target.shape)
    marks = _normed(np.unpackbits(packed, axis=1))
    system += ridge * total * (marks @ marks.T) + 1e-8 * np.eye(len(marks))
    return LanguageModel(languages, marks.T @ np.linalg.solve(system, target).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 300) -> LanguageModel | None:
    """Fit a model on ``labelled`` (``doc_id, text, lang``); None if no row has text and label.

    Learns from at most ``per_language`` texts of each language, those with the smallest
    hashes of ``doc_id`` and text; repeated rows count once.  A language of many texts
    is cut by hash to about ``CANDIDATES`` times as many before they are ranked.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "text", "lang", F.xxhash64("doc_id", "text").alias("_place"))
    order = Window.partitionBy("lang").orderBy("_place")
    # The model has a column per language, so the table of their sizes is small.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("_place").alias("_texts"))
    near = F.col("_place") / F.lit(2.0 ** 64) + 0.5 <= CANDIDATES * per_language / F.col("_texts")
    sample = (known.select("lang", "_place").join(F.broadcast(sizes), "lang").where(near).select("lang", "_place").distinct()
              .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language).drop("_rank"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                packed = np.packbits(presence(part.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in packed], pa.binary())], ["lang", "bits"])

    texts = (known.join(F.broadcast(sample), ["lang", "_place"]).groupBy("lang", "_place")
             .agg(F.any_value("text").alias("text")).select("lang", "text")
             .mapInArrow(bits, "lang string, bits binary"))
    return fit_kernel_ridge(materialize(texts), landmarks)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` only.

    A null text, or one without any letter, is ``und`` with score 0; so is every text if
    there is no model.  Of languages with equal scores the first by name wins; repeated rows
    are judged alike.  Input columns of the two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if model is None:
        return documents.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights = shared.value
        for column in texts:
            best, sure = [], []
            for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"])):
                for start in range(0, len(piece), ROWS):
                    values = _normed(presence(piece.column(0).slice(start, ROWS))) @ weights
                    best.append(values.argmax(axis=1))
                    sure.append(np.clip((1 + values.max(axis=1)) / 2, 0, 1))
            names = pa.array(languages, pa.string()).take(pa.array(np.concatenate(best) if best else [], pa.int64()))
            yield pa.StructArray.from_arrays(
                [names, pa.array(np.concatenate(sure) if sure else [], pa.float64())], ["lang_pred", "score"])

    scored = F.arrow_udf(score, "lang_pred string, score double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = [F.col(f"`{c}`") for c in documents.columns]
    return documents.withColumn("__scored", scored(F.col("text"))).select(
        *kept, F.when(known, F.col("__scored.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("__scored.score")).otherwise(0.0).alias("score"))
