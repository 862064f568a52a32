"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and works on all documents its
predecessor kept; all but the last return documents with the columns they came with.
``run`` writes every stage's result as Parquet before the next one reads it, so a stage
never repeats the work of those before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlytics.llm.decontamination import contamination
from navlytics.llm.language import UNDETERMINED, identify_languages, learn_languages
from navlytics.llm.line_dedup import drop_repeated_lines
from navlytics.llm.near_dedup import near_duplicates
from navlytics.llm.packing import pack_documents
from navlytics.llm.queries import SEQUENCE_BYTES, packing_input
from navlytics.session import materialize, shared_root

# Part of a word: a letter, a digit or any non-ASCII character.
WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"


def _without(docs: DataFrame, dropped: DataFrame, name: str = "doc_id") -> DataFrame:
    """``docs`` whose ``name`` is not a ``doc_id`` among ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs[name].eqNullSafe(gone["__gone"]), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; the rest have no text or no letters."""
    # Other columns travel as one, so none is taken for a column that identification adds.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("__others")
    found = identify_languages(docs.select("text", others), learn_languages(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(
        *(F.col(c if c == "text" else f"__others.{c}") for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents hold from all but the first of them.

    Documents left without a word go: all they said stands in others.
    """
    marked = docs.withColumn("__had_words", F.col("text").rlike(WORD))
    cleaned = drop_repeated_lines(marked, min_documents=10, keep_first=True)
    emptied = F.col("__had_words") & ~F.col("text").rlike(WORD)
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: the one with the smallest id.

    Where ids are shared or missing, rows are numbered instead, so each is judged by itself
    and the first row stays.  Documents without a word belong to no group and stay.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("count > 1 OR doc_id IS NULL").isEmpty():
        return _without(docs, near_duplicates(docs, shingle_words=5, similarity=0.8).where(~F.col("kept")))
    # Written once, since a second reading could number the rows otherwise.
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    found = near_duplicates(numbered.select(F.col("__row").alias("doc_id"), "text"), shingle_words=5, similarity=0.8)
    return _without(numbered, found.where(~F.col("kept")), "__row").drop("__row")


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    # Named by id and text, so that each is judged by itself also where ids are missing or shared.
    named = docs.withColumn("__name", F.xxhash64("doc_id", "text"))
    found = contamination(named.select(F.col("__name").alias("doc_id"), "text"), items, window=10)
    return _without(named, found.where("contaminated"), "__name").drop("__name")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(packing_input(docs), SEQUENCE_BYTES)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", unseen_by_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Stage results stay below the shared checkpoint folder, in a new folder for each run.
    """
    work = f"{shared_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
