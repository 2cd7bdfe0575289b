import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import jobs, lexical_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def _terms(text):
    return Counter(TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or "")))


def brute_force(documents, items, k):
    """Scores every document for every item, from the definition."""
    counted = [(i, _terms(t)) for i, t in documents]
    df = Counter(t for _, c in counted for t in c)
    n, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    found = []
    for item, text in set(items):
        scores = []
        for doc, c in counted:
            m = 100 - 25 + (25 * c.total() * n) // max(length, 1)
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t, q in _terms(text).items() if t in c)
            scores.append((-score, -math.inf if doc is None else doc, doc))
        found += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return found


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables():
    # Made-up texts: few words, so that scores tie, one in a third of all rows, and odd rows.
    draw = random.Random(3)
    words = ["the"] * 40 + [f"w{i}" for i in range(60)] + ["Été", "x_y", "a-b", "日本", " ", "THE"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 30))) for _ in range(600)]
    documents = list(enumerate([*texts, None, "", "  ,", texts[0], texts[0], "the " * 5000]))
    documents += [documents[5], documents[5], (None, texts[5])]
    items = [(i, texts[i * 7] + " the") for i in range(20)] + [(20, None), (21, "nowhere"), (22, ""), (0, texts[0] + " the"), (1, "w1 w1 w2")]
    return documents, items


def test_ranks_equal_brute_force(spark, tables):
    documents, items = tables
    docs = spark.createDataFrame([(i, t, "odd", 1) for i, t in documents], "doc_id long, text string, term string, block int").repartition(5)
    asked = spark.createDataFrame([(i, t, "odd") for i, t in items], "item_id long, text string, place string")
    # One item to a bundle at most, and several stages.
    assert _rows(lexical_search.search(docs, asked, k=7, bundle_items=2, shares=(0.02, 0.1, 0.3))) == sorted(brute_force(documents, items, 7), key=str)
    assert _rows(lexical_search.search(docs.limit(0), asked)) == _rows(lexical_search.search(docs, asked.limit(0))) == []


def test_job_ranks_twenty(spark, tables, tmp_path):
    documents, items = tables
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.ranked_documents(spark, str(tmp_path))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert _rows(found) == sorted(brute_force(documents, items, 20), key=str)
