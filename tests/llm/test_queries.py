"""Every corpus query over a folder of tables: its columns in order, and its rows by a plain version."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlytics.llm import queries
from tests.conftest import data_dir
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(spark, documents, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents.select("doc_id", "text", F.col("n").alias("source")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("query, columns, expected", [
    (queries.similar_documents, ["n_shingles", "component_id", "kept"], lambda rows, items: plain.similar(rows)),
    (queries.benchmark_leaks, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], plain.leaks),
    (queries.repeated_spans, ["n_bytes", "n_removed", "n_spans", "kept_sha256"], lambda rows, items: plain.spans(rows)),
    (queries.repeated_lines, ["n_lines", "n_dropped", "kept_sha256"], lambda rows, items: plain.lines(rows)),
    (queries.repeated_passages, ["n_words", "n_removed", "kept_sha256"], lambda rows, items: plain.passages(rows)),
])
def test_documents_by_plain_version(spark, folder, rows, items, query, columns, expected):
    found = query(spark, folder)
    assert found.columns == ["doc_id", *columns]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(rows, items)


def test_shards_hold_every_document_once(spark, folder, rows):
    found = queries.training_shards(spark, folder)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    slots, sizes = defaultdict(list), {}
    for r in found.collect():
        assert (r.law, r.grown_shard) == ("rows", None)
        slots[r.shard].append(r.slot)
        sizes[r.doc_id] = r.size, r.text_crc32
    assert sizes == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}
    assert set(slots) <= set(range(16))
    assert all(sorted(own) == list(range(min(own), min(own) + len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sequences_hold_every_byte_once(spark, folder, rows):
    found = queries.sequence_packing(spark, folder).collect()
    pieces, ends = defaultdict(list), defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence, r.offset, r.length)):
        assert r.offset == ends[r.sequence]
        ends[r.sequence] += r.length
        pieces[r.doc_id].append((r.start, r.length))
    assert max(ends.values()) <= queries.SEQUENCE_BYTES
    for i, text in rows:
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode()) + 1


def test_language_of_held_out_documents(spark):
    """A fifth of the ids is held out, and nearly all of their labels are found."""
    folder = data_dir("sf0.001")
    found = queries.document_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = found.collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in truth}
    told = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id] is not None]
    assert np.mean(told) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_addresses_by_every_rule(spark):
    """Each page by trying all rules one after the other."""
    folder = data_dir("sf0.001")
    found = queries.url_verdicts(spark, folder)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    for r in found.collect():
        fits = [x for x in queries.URL_RULES
                if f".{r.host}".endswith(f".{x.host}") and r.path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_neighbours_by_all_distances(spark):
    folder = data_dir("sf0.001")
    found = queries.vector_neighbours(spark, folder)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    table = {r.vec_id: np.array(r.embedding, float) for r in
             spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()}
    near = defaultdict(dict)
    for r in found.collect():
        near[r.query_id][r["rank"]] = r.vec_id, r.score
    assert set(near) == {i for i in table if i % 100 == 0}
    for query, own in near.items():
        distance = sorted((np.sqrt(((v - table[query]) ** 2).sum()), i) for i, v in table.items() if i != query)[:10]
        assert [own[k + 1][0] for k in range(len(distance))] == [i for _, i in distance]
        np.testing.assert_allclose([own[k + 1][1] for k in range(len(distance))], [d for d, _ in distance])
