"""Packing, sharding, languages, neighbours, URL rules and the pipeline."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from navlytics.llm import queries
from navlytics.llm.language import identify_languages, learn_languages
from navlytics.llm.neighbours import nearest_neighbours
from navlytics.llm.packing import pack_documents
from navlytics.llm.sharding import communication_matrix, shuffle_into_shards
from navlytics.llm.url_rules import Rule, judge_urls


def test_packing_keeps_every_token_and_separates_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(n), f"s{i % 40}", int(c)) for i, (n, c) in
            enumerate(zip(rng.integers(0, 60, 2000), rng.integers(0, 900, 2000)))]
    rows += [(5000, 730, None, None), (5001, None, "s1", None), (5001, None, "s1", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, length bigint, source string, cluster bigint")
    packed = pack_documents(table, 100).collect()
    per_document = defaultdict(list)
    sequences = defaultdict(list)
    for p in packed:
        per_document[p.doc_id].append((p.start, p.length))
        sequences[p.sequence].append(p)
    for i, n, _, _ in rows:
        assert sum(length for _, length in per_document[i]) == (n or 0)
    cluster = {i: c for i, _, _, c in rows if c is not None}
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: (p.offset, p.length)):
            assert p.offset == end
            end += p.length
        assert end <= 100
        assert max(Counter(cluster.get(p.doc_id, -p.doc_id - 1) for p in own if p.doc_id < 5000).values(), default=1) == 1
    assert len(sequences) * 100 < 1.15 * sum(n or 0 for _, n, _, _ in rows)
    assert pack_documents(table.limit(0), 100).isEmpty()


def test_packing_spreads_a_group_of_copies(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(10).alias("length"), F.lit("s").alias("source"),
                                     F.when(F.col("id") % 3 == 0, 1).alias("cluster"))
    packed = pack_documents(table, 100)
    assert packed.select("sequence").distinct().count() < 400


def test_packing_separates_a_group_that_fits(spark):
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(10).alias("length"), F.lit(None).alias("source"),
                                     F.when(F.col("id") < 80, 1).alias("cluster"))
    packed = pack_documents(table, 100).where("doc_id < 80")
    assert packed.select("sequence").distinct().count() == packed.count() == 80


def test_shards_are_exact_and_whole(spark):
    table = spark.createDataFrame([(i % 900, "x") for i in range(1003)] + [(None, None)], "id bigint, slot string")
    rows = shuffle_into_shards(table, 7).collect()
    assert Counter(r.id for r in rows) == Counter(r.id for r in table.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 4 + [144] * 3
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shuffle_into_shards(table.limit(0), 7).isEmpty()


def test_communication_matrix_is_a_uniform_draw():
    sizes = [40, 0, 60]
    drawn = np.array([communication_matrix(sizes, 4, seed) for seed in range(4000)])
    assert (drawn.sum(axis=2) == sizes).all() and (drawn.sum(axis=1) == 25).all()
    assert abs(drawn[:, 0, :].mean(axis=0) - 10).max() < 0.2
    assert abs(drawn[:, 0, 1].var() - 40 * .25 * .75 * 60 / 99) < 0.4  # hypergeometric variance


def test_languages_are_told_apart(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = learn_languages(documents.where(~held_out))
    found = identify_languages(documents.where(held_out).drop("source"), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 ?!\n", 5)], "doc_id bigint, text string, score int")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert identify_languages(odd, learn_languages(documents.limit(0))).count() == 3


def test_sample_of_a_large_language_is_the_same_as_by_ranking_all(spark, monkeypatch):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"),
                                       F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("lang"))
    cut = learn_languages(texts, per_language=50, landmarks=20)
    monkeypatch.setattr("navlytics.llm.language.CANDIDATES", 1_000_000)
    whole = learn_languages(texts, per_language=50, landmarks=20)
    assert cut.languages == whole.languages == ["common", "rare"]
    assert np.array_equal(cut.weights, whole.weights)


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(4)
    points = (rng.standard_normal((1500, 24)) + rng.integers(0, 4, (1500, 1)) * 2).astype(np.float32)
    points[700:760] = points[100]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    exact = points.astype(np.float64)
    assert set(found) == set(range(0, 1500, 50))
    for query, own in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        hits += len({i for i, _ in own} & set(best.tolist()))
        assert all(abs(score - distance[i]) < 1e-12 for i, score in own)
    assert hits >= 0.99 * 10 * len(found)
    assert nearest_neighbours(table.limit(0), table, 10).isEmpty()


@pytest.mark.parametrize("trie_rules", [1_000_000, 0])  # sent to every task, and joined
def test_url_rules(spark, trie_rules):
    rules = [*queries.URL_RULES, Rule("block", "com", "/fr/x/")]
    cases = {
        "http://a.org/": ("a.org", "/", "org/", "allow"), "http://a.org": ("a.org", "", None, "block"),
        "HTTPS://WWW.Example.ORG/es/1?x=/#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://b.com/fr/x/y": ("b.com", "/fr/x/y", "com/fr/x/", "block"),
        "http://b.com/fr/xy": ("b.com", "/fr/xy", "com/fr/", "allow"),
        "http://com?/de/": ("com", "", None, "block"), "b.com/de/1": ("", "", None, "block"),
        "": ("", "", None, "block"), None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    judged = judge_urls(pages, rules, default="block", trie_rules=trie_rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases


def test_pipeline_keeps_clean_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, sf0001).cache()
        assert kept.columns == documents.columns, name
        assert 0.7 * before < kept.count() <= before, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept.collect()}


def test_pipeline_drops_copies_left_without_words(spark):
    rows = [(i, "Same line\nAnd another") for i in range(12)] + [(20, "Same line\nits own"), (21, "?!"), (22, None)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.unrepeated_lines(spark, documents, "")
    assert {r.doc_id: r.text for r in kept.collect()} == {0: rows[0][1], 20: "its own", 21: "?!", 22: None}


def test_pipeline_judges_documents_without_id_by_themselves(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"  # made up, as are the documents
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "a clean text", "en", 1), (None, "12 ?!", "en", 2), (None, f"so {item} it goes", "en", 3), (4, "another", "en", 4)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")
    lettered = corpus_pipeline.known_language(spark, documents, str(tmp_path))
    assert lettered.columns == documents.columns
    assert {tuple(r) for r in lettered.collect()} == {rows[0], rows[2], rows[3]}
    unseen = corpus_pipeline.unseen_by_benchmarks(spark, documents, str(tmp_path))
    assert {tuple(r) for r in unseen.collect()} == {rows[0], rows[1], rows[3]}


def test_pipeline_keeps_one_of_each_group_where_ids_repeat(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(3, a), (5, a), (5, b), (7, c), (7, c), (None, c + " more"), (None, "alone"), (8, None), (8, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_each_group(spark, documents.coalesce(1), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (5, b), (7, c), (None, "alone"), (8, None), (8, None)])
    assert kept.columns == documents.columns
    assert corpus_pipeline.one_of_each_group(spark, documents.limit(0), "").isEmpty()
