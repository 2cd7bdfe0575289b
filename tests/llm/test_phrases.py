import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import jobs, phrases


def brute_force(documents, top, least):
    """Counts and scores every phrase, from the definition."""
    counts = defaultdict(Counter)
    for lang, text in documents:
        lower = "".join(c.lower() if c < "\x7f" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        rows = []
        for p, a in frequent.items():
            if any(100 * c >= 80 * a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, total, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: a few fixed phrases among random words, so that counts and scores tie.
    draw = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["a b c d e", "p q r", "p q s", "Été Über", "X. y", "x, y", "\t", "m\nn", "日本 語"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    rows = [(draw.choice(["en", "en", "en", "de", None]), t) for t in texts]
    return [*rows, ("en", None), ("fr", ""), ("fr", "only once"), ("und", "p q r"), (None, " ,. "), rows[0], rows[0]]


@pytest.mark.parametrize("top", [2, 25, 1000])
def test_phrases_equal_brute_force(spark, texts, top):
    docs = spark.createDataFrame([(*r, "odd", 7) for r in texts], "lang string, text string, phrase string, f long").repartition(4)
    found = sorted(tuple(r) for r in phrases.collocations(docs, top=top, least=5).collect())
    assert found == brute_force(texts, top, 5)


def test_counts_beyond_64_bits(spark):
    big = 9 * 10**17
    rows = spark.createDataFrame([("en", "a b", big)], "lang string, phrase string, f long")
    words = spark.createDataFrame([("en", "a", big), ("en", "b", big + 5)], rows.schema)
    scored = phrases.score_phrases(rows, words.unionByName(rows)).first()
    assert (scored.score, scored.l, scored.r) == (2_000_000 * big // (2 * big + 5), big, big + 5)


def test_job_takes_phrases_of_thirty(spark, texts, tmp_path):
    spark.createDataFrame(texts, "lang string, text string").write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], "lang string, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    found = jobs.collocations(spark, f"{tmp_path}/some")
    assert [t for _, t in found.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(texts, 2000, 30)
    assert jobs.collocations(spark, f"{tmp_path}/none").count() == 0
