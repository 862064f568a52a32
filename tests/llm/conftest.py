import random

import pytest

WORDS = ["wave", "Über", "stone", "río", "lamp", "Field", "green", "ça", "north", "seven", "17", "glass", "hour", "tree"]


def prose(seed: int, count: int) -> str:
    """Made-up text: words at random, a line feed now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(60)) + rng.choice("      \n") for _ in range(count))


@pytest.fixture(scope="session")
def items():
    """Made-up benchmark items: one long, one short, one twice, and odd ones."""
    return [(1, prose(900, 30)), (2, "Lamp of seven GATES"), (3, prose(901, 12)), (4, prose(901, 12)),
            (5, ""), (6, None), (7, "?!")]


@pytest.fixture(scope="session")
def rows(items):
    """Made-up documents with odd texts, copies, near copies, shared lines and leaked items."""
    passage = prose(800, 90)
    near = prose(801, 300).split(" ")
    texts = [None, "", " \n\t", "one", "one", "One two", "...", "\n\n", "x" * 1300, "a " * 900]
    texts += [prose(1, 120)] * 12
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in range(3, 200, 11)]
    texts += [prose(k, 150) + "\n  Shared LINE \n" + prose(k + 50, 40) for k in range(100, 112)]
    texts += [prose(k, 60) + passage + prose(k + 50, 60) for k in range(200, 206)]
    texts += [prose(300, 50) + " " + text + " " + prose(301, 20) for _, text in items if text]
    texts += [prose(400, 20_000), prose(402, 500) + prose(403, 200) + prose(403, 200)]
    ids = random.Random(5).sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The documents with columns of names that operations use themselves."""
    return spark.createDataFrame(
        [(i, text, None, "s", i, "k") for i, text in rows],
        "doc_id bigint, text string, key string, n string, n_shingles bigint, _id string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
