"""Main text of pages, vector codes and importance resampling."""

import html
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from navlytics.llm import queries
from navlytics.llm.importance import features, resample_towards
from navlytics.llm.page_text import LABELLED_PAGES, extract_main_text, learn_main_text, main_text
from navlytics.llm.vector_codes import compress_vectors, nearest_entries, pivot_distances, spread_out
from tests.conftest import data_dir
from tests.llm import plain

# ------------------------------------------------------------------ pages

# Made-up pages beside the text that a reader came for.
PAGES = [
    ("""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class=home><header>Daily</header>
     <nav><a href=/>Home</a></nav><article><header><h1>A &amp; B</h1></header><p>One <b>bo</b>ld
     word&nbsp;here.<br>Next<p>Short.<p><a href=/x>Linked line</a><div class="comment-list"><p>Nice, I liked it very much
     and so did all my friends who read it.</p></div><p>End.</article><footer>&copy; us</footer>""",
     "A & B One bold word here. Next Short. Linked line End."),
    ("""<div><a href=/>Start</a> <a href=/a>About</a></div><div><h1>Soup for six</h1>
     <p>Cut two onions and a leek, and let them go soft in butter before you pour on the stock and the wine.</p>
     <p>Serve hot.</p><p>What is left keeps for three days in a cold place and tastes better on the second one.</p></div>
     <div><a href=/b>More soups</a></div>""",
     "Soup for six Cut two onions and a leek, and let them go soft in butter before you pour on the stock and the wine. "
     "Serve hot. What is left keeps for three days in a cold place and tastes better on the second one."),
    ("<main>kept<!-- gone --><style>p {}</style><select><option>x</select></main><aside>gone</aside>", "kept"),
    ("", ""), (None, ""), ("<p", ""), ("</div></p><script>never ends", ""), ("<article>&am &#0; cut <b", "&am � cut"),
]


def test_main_text_of_made_up_pages(spark):
    rows = [(i, page, "old") for i, (page, _) in enumerate(PAGES)] * 2
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.text == PAGES[row.page_id][1]
        assert row.n_chars == len(row.text)
    assert extract_main_text(found.limit(0)).isEmpty()


def test_tree_tells_unmarked_pages_apart():
    tree = learn_main_text(LABELLED_PAGES)
    right = [main_text("".join(part for _, part in parts), tree)
             == " ".join(main_text(f"<main>{part}</main>", tree) for kept, part in parts if kept) for parts in LABELLED_PAGES]
    assert right.count(False) <= 1


def test_pages_query_returns_whole_articles(spark):
    folder = data_dir("odd")
    found = queries.page_texts(spark, folder)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = {r.page_id: r.text for r in found.collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(texts) == len(pages)
    for page in pages:
        inside = re.search("<article>(.*)</article>", page.html or "<article></article>", re.S).group(1)
        plain_text = re.sub("</?b>", "", inside)
        assert texts[page.page_id] == " ".join(html.unescape(re.sub("<[^>]*>", " ", plain_text)).split())


# ------------------------------------------------------------------ codes

def test_pivots_never_change_the_nearest_entry():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-40, 40, (500, 4)), rng.integers(-40, 40, (30, 4))
    entries[7] = entries[3]  # a tie
    pivots = spread_out(entries, 3)
    known = pivot_distances(points, pivots).astype(np.float32).astype(np.float64)
    index, best = nearest_entries(points, known, pivots, entries)
    full = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == full.argmin(axis=1)).all() and (best == full.min(axis=1)).all()


VECTORS = "vec_id bigint, embedding array<float>, label int, code string, points int"


def test_codes_match_comparing_everything(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=32).astype(np.float32)], int(i % 3) or None) for i in range(300)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(20)] + [(2000, [0.0] * 32, None)]
    odd = [(1, None, 1), (2, [], 1), (3, [None] + [1.0] * 31, 1), (4, [float("nan")] * 32, 1),
           (5, [float("inf")] * 32, 1), (6, [1.0] * 16, 1), (None, [1.0] * 32, 1)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], VECTORS).repartition(5)
    wanted = plain.codes(rows)
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in compress_vectors(table).collect()}
    assert got == wanted


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [None], 1)]])
def test_no_usable_vectors_give_no_codes(spark, rows):
    assert compress_vectors(spark.createDataFrame([(*r, "x", 0) for r in rows], VECTORS)).isEmpty()


def test_few_or_huge_vectors_have_codes(spark):
    rows = [(1, [3e38] * 5, 1), (1, [3e38] * 5, 1), (2, [-3e38] * 5, 1), (3, [0.5] * 5, 1)]
    found = compress_vectors(spark.createDataFrame([(*r, "x", 0) for r in rows], VECTORS), parts=3, entries=4).collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 2, 3] and {r.error for r in found} == {0}


def test_vector_codes_query(spark):
    found = queries.vector_codes(spark, data_dir("sf0.001"))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    vectors = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain.codes(rows)


# ------------------------------------------------------------- resampling

def test_features_have_the_checksums_of_their_text():
    texts = ["Hello wörld 12, foo-bar baz", "", None, "x" * 5000 + " " + "yé" * 40 + " z", "a b c d"]
    _, found = features(pa.array(texts))
    got = sorted((int(t), int(b)) for order in found for t, b in zip(*order))
    wanted = []
    for i, text in enumerate(texts):
        words = re.findall(plain.LETTERS_AND_DIGITS, plain.lower(text or ""))
        wanted += [(i, zlib.crc32(" ".join(w).encode()) % 10000) for n in (1, 2, 3) for w in plain.windows(words, n)]
    assert got == sorted(wanted)


def test_resampling_matches_plain_scores_and_ranks(spark, documents, rows, items):
    target = spark.createDataFrame(items, "item_id int, text string")
    for percent in (0, 7, 100):
        got = {r.doc_id: tuple(r)[1:] for r in resample_towards(documents, target, percent=percent).collect()}
        assert got == plain.importance(rows, [text for _, text in items], percent)


def test_resampling_of_odd_tables(spark, documents, no_documents):
    target = spark.createDataFrame([], "text string")
    assert resample_towards(no_documents, target).isEmpty()
    copies = documents.where(F.size(F.split("text", " ")) > 900).limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    many = copies.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500))))
    ranks = [r["rank"] for r in resample_towards(many, target, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 251)) and ranks.count(None) == 250


def test_resampling_query(spark):
    folder = data_dir("odd")
    found = queries.benchmark_like_documents(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain.importance(docs, target)
