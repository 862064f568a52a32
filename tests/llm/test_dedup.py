"""Deduplication and decontamination against the plain versions."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.llm import near_dedup
from navlytics.llm.components import connected_components
from navlytics.llm.decontamination import contamination
from navlytics.llm.line_dedup import drop_repeated_lines
from navlytics.llm.near_dedup import near_duplicates
from navlytics.llm.passage_dedup import drop_repeated_passages, interior_names
from navlytics.llm.span_dedup import drop_repeated_spans, repeated_suffixes
from tests.llm import plain
from tests.llm.conftest import prose


def by_id(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def digest(column):
    return F.sha2(F.coalesce(F.col(column), F.lit("").cast("binary") if column == "kept" else F.lit("")), 256)


def test_near_duplicates(documents, rows, no_documents):
    assert by_id(near_duplicates(documents, 3, 0.85)) == plain.similar(rows)
    assert by_id(near_duplicates(documents, 5, 0.8)) == plain.similar(rows, 5, 80)
    assert near_duplicates(no_documents).isEmpty()


def test_links_between_groups_of_a_large_bucket(spark, monkeypatch):
    """Made-up texts in one bucket: two chains of small changes, and near copies mostly grouped already."""
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = [f"w{k}" for k in range(400)]
    chains = [(100 * c + k, " ".join(words[150 * c + 4 * k:150 * c + 4 * k + 100])) for c in range(2) for k in range(12)]
    copies = [(1000 + k, " ".join(words[300:370] + [f"end{k}"])) for k in range(40)]
    rows = chains + copies
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    grouped = spark.range(1000, 1030).select("id", F.lit(1000).cast("bigint").alias("component"))
    profiles = near_dedup._profiles(documents, 3)
    links = near_dedup._links_between(grouped, profiles.select(F.lit(1).cast("bigint").alias("key"), "doc_id"), profiles, documents,
                                      3, 85, near_dedup.least_agreement(0.85))
    known = grouped.where("id > component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    assert links.where("a between 1000 and 1029 and b between 1000 and 1029").isEmpty()
    assert by_id(connected_components(links.unionAll(known))) == {
        i: (own[1],) for i, own in plain.similar(rows).items()}


@pytest.mark.parametrize("together", [0, 1_000_000])  # in rounds over all tasks, and in one task
def test_components_of_chains_and_stars(spark, together):
    chain = [(k, k - 1) for k in range(1, 40)]
    star = [(k, 99) for k in range(50, 60)] + [(99, 50), (50, 50)]
    links = spark.createDataFrame(chain + star, "a bigint, b bigint")
    expected = {k: (0,) for k in range(40)} | {k: (50,) for k in [*range(50, 60), 99]}
    assert by_id(connected_components(links, together)) == expected
    assert connected_components(links.limit(0), together).isEmpty()


def test_contamination(spark, documents, rows, items, no_documents):
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination(documents, table).select(
        "doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.array_join("items", ","), 256), "contaminated")
    expected = plain.leaks(rows, items)
    assert by_id(found) == expected
    assert sum(hit[-1] for hit in expected.values()) == 4
    assert contamination(no_documents, table).isEmpty()
    assert not contamination(documents, table.limit(0)).where("contaminated").count()


def test_contamination_in_several_passes(spark, documents, rows, items, monkeypatch):
    monkeypatch.setattr("navlytics.llm.decontamination.BROADCAST_WINDOWS", 5)
    found = contamination(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {i for i, row in by_id(found).items() if row[-1]} == {i for i, r in plain.leaks(rows, items).items() if r[-1]}


def test_contamination_with_a_large_vocabulary(spark, documents, rows, items, monkeypatch):
    monkeypatch.setattr("navlytics.llm.decontamination.BROADCAST_WORDS", 3)
    found = contamination(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {i: row[-1] for i, row in by_id(found).items()} == {i: r[-1] for i, r in plain.leaks(rows, items).items()}


def test_repeated_lines(documents, rows, no_documents):
    cleaned = drop_repeated_lines(documents)
    assert cleaned.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert by_id(cleaned.select("doc_id", "n_lines", "n_dropped", digest("text"))) == plain.lines(rows)
    assert drop_repeated_lines(no_documents).isEmpty()


def test_a_small_filter_changes_nothing(documents, rows):
    cleaned = drop_repeated_lines(documents, filter_power=6)
    assert by_id(cleaned.select("doc_id", "n_lines", "n_dropped", digest("text"))) == plain.lines(rows)


def test_first_document_keeps_its_lines(documents, rows):
    def holders(texts):
        held = defaultdict(set)
        for i, text in texts:
            for line in (text or "").split("\n"):
                held[plain.lower(line.strip())].add(i)
        return held

    before, after = holders(rows), holders((r.doc_id, r.text) for r in drop_repeated_lines(documents, keep_first=True).collect())
    repeated = [line for line, ids in before.items() if line and len(ids) >= 10]
    assert len(repeated) > 10
    assert all(after[line] == {min(before[line])} for line in repeated)


def test_repeated_passages(documents, rows, no_documents):
    cleaned = drop_repeated_passages(documents)
    assert by_id(cleaned.select("doc_id", "n_words", "n_removed", digest("text"))) == plain.passages(rows)
    assert drop_repeated_passages(no_documents).isEmpty()


def test_equal_windows_have_equal_names():
    """Whatever surrounds it, a window is found under one name, also within runs of a word."""
    rng = np.random.default_rng(3)
    for letters in (2, 3, 50):
        words = rng.integers(1, 1 << 60, letters, dtype=np.uint64)[rng.integers(0, letters, 4000)]
        names = interior_names(words, np.zeros(len(words), np.int64), 13)
        seen = {}
        for k, name in enumerate(names):
            assert seen.setdefault(words[k:k + 13].tobytes(), name) == name


def test_repeated_spans(documents, rows, no_documents):
    cleaned = drop_repeated_spans(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept"))
    assert by_id(cleaned) == plain.spans(rows)
    assert drop_repeated_spans(no_documents).isEmpty()


def test_spans_under_a_common_anchor(documents, rows, monkeypatch):
    monkeypatch.setattr("navlytics.llm.span_dedup.SHARD_SPANS", 2)
    cleaned = drop_repeated_spans(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept"))
    assert by_id(cleaned) == plain.spans(rows)


def test_spans_listed_late_in_a_partition(spark):
    passage = prose(500, 400)
    rows = [(9, prose(501, 80) + passage + prose(502, 80)), (5, prose(503, 80) + passage[900:2100] + prose(504, 80)),
            (1, prose(505, 80) + passage + prose(506, 80))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)  # keeps the order of rows where lists are broadcast
    try:
        cleaned = drop_repeated_spans(table)
        found = by_id(cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert found == plain.spans(rows)


def test_repeated_suffixes():
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[2000:2100] = text[100:200]
    for length in (9, 20, 37):
        starts = np.arange(0, len(text) - length + 1, 2)
        own = [text[s:s + length].tobytes() for s in starts]
        assert repeated_suffixes(text, starts, length).tolist() == [own.count(x) > 1 for x in own]
