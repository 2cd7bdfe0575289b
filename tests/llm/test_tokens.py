import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, jobs, token_store
from tessera.session import checkpoint, new_run_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.ByteBpe.from_file(RANKS)


def test_encoder_equals_the_library(encoder):
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", None, "  a", "a   b \n c", "=" * 5000, "ab" * 3000, "\u0085 x  y", "it's 12 345's"]
    texts += ["".join(draw.choice("ab c\n'st é1=.") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += ["".join(draw.choice("etaoinshr") for _ in range(300)) for _ in range(300)]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [expected.encode_ordinary(t or "") for t in texts]
    assert encoder.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


def test_columns_round_trip(spark, documents, no_documents):
    encoded = documents.select("text", byte_bpe.encode(spark, "text", RANKS).alias("ids"))
    for row in encoded.select("text", byte_bpe.decode(spark, "ids", RANKS).alias("data")).collect():
        assert bytes(row.data).decode() == (row.text or "")
    assert no_documents.select(byte_bpe.encode(spark, "text", RANKS)).count() == 0
    both = encoded.select("ids", byte_bpe.round_trip(spark, "text", RANKS).alias("coded"), "text")
    for row in both.collect():
        assert row.coded.ids == row.ids and bytes(row.coded.data).decode() == (row.text or "")
    assert no_documents.select(byte_bpe.round_trip(spark, "text", RANKS)).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], np.random.default_rng(0).integers(0, 70_000, 5000)])
def test_segment_gives_every_id(ids):
    ids = np.array(ids, np.uint32)
    segment = token_store.Segment(token_store.pack_segment(ids))
    assert (segment.all() == ids).all() and len(segment) == len(ids)
    assert (segment.take(np.arange(len(ids))[::-1]) == ids[::-1]).all()


def test_files_hold_documents_in_order(spark, documents, no_documents):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = checkpoint(token_store.write_tokens(documents, new_run_dir(spark, "tokens"), path, end_id=2, segment_ids=1000))
    rows = sorted(token_store.read_documents(files).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    start = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (start, len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids) + 1)
        start += row.n_tokens
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in documents.collect())
    first = files.orderBy("file").first()
    file = token_store.TokenFile(first.path)
    stored = np.concatenate([ids for _, ids in file.stored()])
    assert (file.take(1, len(stored) - 1) == stored[1:-1]).all()
    empty = checkpoint(token_store.write_tokens(no_documents, new_run_dir(spark, "tokens"), path, end_id=2))
    assert token_store.read_documents(empty).count() == 0


def test_file_encoder_equals_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(4)
    texts = ["", " ", "<|endoftext|> a", "a\n\nb", "it's, 12. ", "\u00a0 x\u3000 y \u2003z", "x\x1cy \x1c", "é, è.\né", "..., !a"]
    texts += ["".join(draw.choice("ab é1.,'s \n\t\u00a0\u2003\x1c\x85日") for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    ids, offsets = token_store._FileEncoder(path)(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_job_gives_checksums_of_the_library(spark, documents, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected, start = [], 0
    for key, text in sorted((r.doc_id, r.text or "") for r in documents.collect()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.token_file_index(spark, str(tmp_path)).collect()) == expected


def test_several_files_follow_each_other(spark):
    # Made-up texts, enough for more than one file.
    many = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 50).alias("text"))
    files = checkpoint(token_store.write_tokens(many, new_run_dir(spark, "tokens"), os.path.join(FOLDER, "byte_bpe_50k.json"), end_id=2))
    rows = sorted(token_store.read_documents(files).collect(), key=lambda r: r.doc_id)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
