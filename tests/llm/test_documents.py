import collections
import os
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from tessera.llm import jobs, language_id, mixing, quality_classifier, quality_rules, simhash
from tessera.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(covered), len(lines), len(lines) - len(set(lines))


def test_rules_measure_as_defined(documents, no_documents, spark, small_root):
    for table in (documents, spark.read.parquet(f"{small_root}/documents.parquet")):
        for row in table.select("text", quality_rules.ledger("text").alias("m")).collect():
            assert tuple(row.m)[:6] == _measured(row.text)
    assert no_documents.where(quality_rules.passes(quality_rules.ledger("text")["failures"], "full-1")).count() == 0


def test_word_length_spares_scripts_without_spaces(spark):
    # Made-up texts of twelve runs of characters each.
    texts = {
        "zh": " ".join("\u7684\u4e00\u662f\u4e0d\u4e86\u5728\u4eba\u6709\u6211\u4ed6" * 3 + chr(0x4E00 + i) for i in range(12)),
        "th": " ".join("\u0e01\u0e32\u0e23" * 10 + chr(0x0E01 + i) for i in range(12)),
        "long": " ".join("abcdefghij" * 3 + chr(97 + i) for i in range(12)),
        "short": " ".join(chr(97 + i) for i in range(12)),
        "en": " ".join(f"word{chr(97 + i)}" for i in range(12)),
    }
    table = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", quality_rules.ledger("text")["failures"].alias("f"))
    kept = {policy: {r.name for r in table.where(quality_rules.passes(F.col("f"), policy)).collect()} for policy in ("full-1", "full-2")}
    assert kept == {"full-1": {"en"}, "full-2": {"en", "zh", "th"}}


def test_ablations_count_what_a_rule_alone_rejects(spark):
    table = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_failed_alone, r.n_kept_without) for r in quality_rules.ablations(table, "full-1").collect()}
    assert found["few_words"] == (3, 2, 3) and found["repeated_passages"] == (1, 0, 1) and found["symbols"] == (1, 1, 2)


def _fingerprint(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(k, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_as_defined(documents):
    texts = [r.text for r in documents.collect()]
    assert simhash.fingerprints(pa.array(texts), 3).tolist() == [_fingerprint(t, 3) for t in texts]


def _nearest_roots(prints, bits):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return find


def test_groups_equal_those_of_all_pairs(spark, documents, no_documents, small_root):
    for table in (documents, spark.read.parquet(f"{small_root}/documents.parquet")):
        rows = table.collect()
        prints = {r.doc_id: _fingerprint(r.text, 3) for r in rows}
        find = _nearest_roots(sorted(set(prints.values())), 3)
        first = {}
        for doc_id in sorted(prints):
            first.setdefault(find(prints[doc_id]), doc_id)
        found = simhash.near_duplicates(table).collect()
        assert len(found) == len(rows)
        assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", first[find(prints[r.doc_id])]) for r in found)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_near_links_of_dense_prints(spark):
    # Made-up fingerprints around a few centres, so that many differ in few bits.
    draw = np.random.default_rng(3)
    prints = {int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, n)) for c in draw.integers(0, 2**63, 5) for n in draw.integers(0, 5, 40)}
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "f long")
    for bits in (1, 3, 4):
        found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.near_links(table, bits).collect()}
        assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}


def test_connected_follows_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_mix_takes_what_the_targets_say(spark, documents, no_documents, small_root):
    for table in (documents, spark.read.parquet(f"{small_root}/documents.parquet")):
        texts = {r.doc_id: r.text for r in table.collect()}
        rows = mixing.mix(table, block_words=64).collect()
        taken, sizes, targets = collections.Counter(), collections.Counter(), {}
        for r in rows:
            assert r.mix.taken == len(WORD.findall(r.text)) and r.text in (texts[r.doc_id] or "")
            taken[r.source] += r.mix.taken
            targets[r.source], sizes[r.source] = r.mix.target, r.mix.source_size
            assert r.mix.size == len(WORD.findall(texts[r.doc_id] or ""))
        assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
        assert all(abs(taken[s] - targets[s]) <= 64 and targets[s] <= 2 * sizes[s] for s in targets)
        again = mixing.mix(table, block_words=64).collect()
        assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mix(no_documents).count() == 0


def test_mix_keeps_words_after_leading_white_space(spark):
    table = spark.createDataFrame([(1, "\n\t one  two\nthree ", "s")], "doc_id long, text string, source string")
    rows = mixing.mix(table, weights=(1,), volume=1.0).collect()
    assert [(r.text, r.mix.taken) for r in rows] == [("one  two\nthree ", 3)]


def test_permutation_is_one(spark):
    for n in (1, 2, 13, 1000):
        assert sorted(r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5))).collect()) == list(range(n))


def test_quality_on_held_out_labels(spark, documents, no_documents, root):
    scored = jobs.quality_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    nothing = quality_classifier.fit(no_documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in documents.select(quality_classifier.score(nothing, "text")).collect()} == {0.5}
    assert no_documents.select(quality_classifier.score(nothing, "text")).count() == 0


def test_language_on_held_out_documents(spark, documents, no_documents, root):
    found = jobs.languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    model = language_id.fit(documents)
    named = {r.text: r.m.lang for r in documents.select("text", language_id.identify(model, "text").alias("m")).collect()}
    assert named[None] == named[""] == named[" \n "] == "und" and named["one"] == "en"
    assert documents.select(language_id.identify(language_id.fit(no_documents), "text").alias("m")).where("m.lang <> 'und'").count() == 0


def test_code_lengths_follow_escapes():
    # One language that has seen "aab": after "a" come "a" and "b" once each.
    grams = np.array([0x000061, 0x6161, 0x616162])
    model = language_id.build_model(("x",), np.zeros(3, np.int64), grams, np.ones(3))
    order0 = {"a": -np.log2(2 / 5), "b": -np.log2(1 / 5)}
    assert np.isclose(model.lengths(pa.array(["b"]))[0, 0], order0["b"] + 3 * -np.log2(1 / 2))
    assert np.isclose(model.lengths(pa.array(["a"]))[0, 0], -np.log2(1 / 2))


def test_code_lengths_against_a_walk_through_the_contexts():
    texts = {"x": ["banana bandana", "an ant"], "y": ["abba babble", "\u00fcber", "banal"]}
    counts = collections.defaultdict(collections.Counter)  # by language and context
    grams = collections.Counter()
    for k, name in enumerate(texts):
        for data in (t.encode() for t in texts[name]):
            for i, byte in enumerate(data):
                before = (b"\0\0\0" + data)[i : i + 3]
                grams[k, int.from_bytes(before + data[i : i + 1])] += 1
                for length in range(4):
                    counts[name, before[3 - length :]][byte] += 1
    table = np.array([(*key, n) for key, n in grams.items()])
    model = language_id.build_model(("x", "y"), *table.T)

    def bits(name, before, byte):
        seen = counts[name, before]
        total, kinds = sum(seen.values()), len(seen)
        if byte in seen:
            return -np.log2(seen[byte] / (total + kinds))
        escape = -np.log2(kinds / (total + kinds)) if total else 0
        return escape + (bits(name, before[1:], byte) if before else 8)

    known = set("".join(sum(texts.values(), [])).encode())
    probes = ["banana", "ab\u00fc", "zebra", "b"]
    found = model.lengths(pa.array(probes))
    for row, text in zip(found, probes):
        data = bytes(b if b in known else 0 for b in text.encode())  # bytes never seen stand for the start of a text
        for value, name in zip(row, texts):
            assert np.isclose(value, sum(bits(name, (b"\0\0\0" + data)[i : i + 3], byte) for i, byte in enumerate(data)), rtol=1e-4)


def test_stages_keep_columns(spark, root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.names == docs.schema.names
    if os.environ.get("TOKENIZER_DIR"):
        assert corpus_pipeline.to_tokens(spark, docs.limit(20), root).where("not decodes").count() == 0


def test_near_duplicates_without_ids_or_with_shared_ids(spark):
    import corpus_pipeline

    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("north", "south", "east")]
    # Texts without an id, two texts that share id 5, and copies of each kind.
    rows = [(None, texts[0]), (None, texts[0]), (5, texts[1]), (5, texts[2]), (5, texts[2]), (7, texts[1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("odd"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, ""), (0, texts[0]), (5, texts[1]), (5, texts[2])])


def test_language_model_keeps_long_texts_and_counts_copies_once(spark):
    # Made-up texts.
    texts = [("the cat and the dog were with the other animals " * 50, "en"), ("der Hund und die Katze waren bei den anderen Tieren " * 50, "de")]
    frame = lambda rows: spark.createDataFrame(rows, "text string, lang string")
    probe = pa.array([text for text, _ in texts])
    once = language_id.fit(frame(texts), max_bytes=10).lengths(probe)
    assert once.argmin(axis=1).tolist() == [1, 0]
    assert np.array_equal(once, language_id.fit(frame(texts + texts[:1] * 30)).lengths(probe))
