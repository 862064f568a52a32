"""Finding benchmark passages in documents.

A set join with prefix filter.  A benchmark item is cut into windows of consecutive words.
A document that holds a window holds all its words, so it is enough to look for one of
them: the rarest in the corpus, the one-word prefix of the window in order of rarity.
Where that word stands in a document, its place in the window says where the window would
begin; begin and end must lie within the document, and the words there must be the window's.

Everything is built from Spark's own functions.  Only windows travel to the documents,
never documents: more windows than ``BROADCAST_WINDOWS`` are looked up in several passes.
Of the benchmark's vocabulary at most ``BROADCAST_WORDS`` words are sent to every task; a
larger one meets the corpus after its words have been counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlytics.operators.joins import join_dimension
from navlytics.session import materialize

BROADCAST_WINDOWS = 200_000
BROADCAST_WORDS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What stands between words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in their original case; null has none."""
    return F.coalesce(F.array_remove(F.split(text, _BETWEEN), ""), F.array().cast("array<string>"))


def _joined(words: Column) -> Column:
    """Words as one string with A-Z in lower case, for exact comparison."""
    return F.translate(F.array_join(words, " "), _UPPER, _UPPER.lower())


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``item_id, window`` for each ``length`` consecutive words; a shorter item is one window."""
    words = items.select("item_id", _words(F.col("text")).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - length, F.lit(0))
    return (words.withColumn("at", F.explode(F.sequence(F.lit(0), last)))
            .select("item_id", _joined(F.slice("w", F.col("at") + 1, length)).alias("window")).distinct())


def _by_rarest_word(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``window, key, place, size``: each window under its rarest word.

    Windows with a word that no document holds are left out.  ``key`` is in lower case by
    Unicode, which only brings more places to compare.
    """
    words = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word")) \
        .withColumn("key", F.lower("word"))
    vocabulary = materialize(words.select("key").distinct())
    held = texts.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("key"))
    if vocabulary.count() <= BROADCAST_WORDS:
        counts = held.join(F.broadcast(vocabulary), "key").groupBy("key").count()
    else:  # counted first, so that a frequent word is one row of the join
        counts = held.groupBy("key").count().join(vocabulary.hint("merge"), "key")
    return (join_dimension(words, materialize(counts), "key", "left", row_limit=BROADCAST_WORDS).groupBy("window")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key", "place")).alias("rarest"),
                 F.count("*").cast("int").alias("size"))
            .where(F.col("rarest.n") > 0).select("window", "rarest.key", "rarest.place", "size"))


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, start, size, window`` wherever a document holds one of ``windows``."""
    texts = documents.select("doc_id", "text")
    sought = materialize(_by_rarest_word(texts, windows))
    passes = -(-sought.count() // BROADCAST_WINDOWS) or 1
    places = texts.select("doc_id", _words(F.col("text")).alias("_w")).select(
        "doc_id", "_w", F.posexplode("_w").alias("_at", "_word")).withColumn("key", F.lower("_word"))

    def one_pass(part: int) -> DataFrame:
        own = sought.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == part)
        start = F.col("_at") - F.col("place")
        fits = (start >= 0) & (start + F.col("size") <= F.size("_w"))
        same = _joined(F.slice("_w", F.greatest(start, F.lit(0)) + 1, F.col("size"))) == F.col("window")
        return places.join(F.broadcast(own), "key").where(fits & same).select(
            "doc_id", start.alias("start"), "size", "window")

    return reduce(DataFrame.unionAll, [one_pass(part) for part in range(passes)])


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with benchmark ``items`` (``item_id, text``).

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as a-z.  Returns
    per document ``doc_id, n_words, n_hit`` (words within a found window), ``items`` (ids
    of the items found, as sorted strings) and ``contaminated`` (any word hit).  A null or
    wordless text has no words and no hits; items without words or id are never found.
    ``doc_id`` must be unique; documents without one are judged as one.  Other columns are
    ignored.
    """
    cut = item_windows(items.where(F.col("item_id").isNotNull()), window)
    found = materialize(find_windows(documents, cut.select("window").distinct()))
    # Starts are few and distinct per document; words under overlapping windows count once.
    words = (found.select("doc_id", "start", "size").distinct()
             .select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
             .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    names = (found.select("doc_id", "window").distinct().join(cut, "window")
             .select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items")))
    hits = words.withColumnRenamed("doc_id", "_id").join(
        names.withColumnRenamed("doc_id", "_id2"), F.col("_id").eqNullSafe(F.col("_id2")))
    return (documents.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
