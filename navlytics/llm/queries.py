"""The corpus operations applied to the tables of a folder, as functions of (spark, folder).

Texts do not travel into results: where an operation changes them, the query returns
counts and a SHA-256 digest of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlytics.llm.decontamination import contamination
from navlytics.llm.importance import resample_towards
from navlytics.llm.language import identify_languages, learn_languages
from navlytics.llm.line_dedup import drop_repeated_lines
from navlytics.llm.near_dedup import near_duplicates
from navlytics.llm.neighbours import nearest_neighbours
from navlytics.llm.packing import pack_documents
from navlytics.llm.page_text import extract_main_text
from navlytics.llm.passage_dedup import drop_repeated_passages
from navlytics.llm.sharding import shuffle_into_shards
from navlytics.llm.span_dedup import drop_repeated_spans
from navlytics.llm.url_rules import Rule, judge_urls
from navlytics.llm.vector_codes import compress_vectors

# Regions whose pages a crawl takes or leaves.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

# Bytes in a packed training sequence of a byte-level model.
SEQUENCE_BYTES = 65_536


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_input(documents: DataFrame) -> DataFrame:
    """Documents measured in bytes with an end mark each; equal texts are one cluster."""
    return documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("length"),
                            "source", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("cluster"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 64 KiB."""
    return pack_documents(packing_input(_table(spark, folder, "documents")), SEQUENCE_BYTES)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines held by ten or more documents go from all of them."""
    cleaned = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents uniformly into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents, 16, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of a benchmark item."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the labels is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words within thirteen-word passages of an earlier document go."""
    cleaned = drop_repeated_passages(_table(spark, folder, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes within strings of 400 bytes that occur more than once go."""
    cleaned = drop_repeated_spans(_table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents whose words and phrases are most like the benchmark's."""
    return resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as sixteen codes of one byte."""
    return compress_vectors(_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
