import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm import jobs, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_the_library(model):
    draw = random.Random(1)
    texts = [None, "", " ", "  ", " a", "a ", "a  ", "a ▁b", "▁ a", "<s> a</s>", "日本 語", "a\n\n b", "x" * 3000, "one\ntwo\n" * 50, "\n", "\r\na"]
    texts += ["".join(draw.choice("ab c ▁\n\té1.<s>") for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    expected = [len(model.encode(t or "")) for t in texts]
    assert token_counts.TokenCounter(MODEL)(pa.array(texts)).tolist() == expected
    # A tiny batch, so that nearly all pieces are cut at line breaks.
    assert token_counts.TokenCounter(MODEL, batch_bytes=3)(pa.array(texts)).tolist() == expected


def test_job_counts_every_document(spark, model, documents, no_documents, tmp_path):
    documents = documents.union(documents.where("doc_id = 3").withColumn("text", F.repeat(F.lit("some words "), 3000)))
    documents.write.parquet(f"{tmp_path}/some/documents.parquet")
    no_documents.write.parquet(f"{tmp_path}/none/documents.parquet")
    found = sorted(tuple(r) for r in jobs.token_lengths(spark, f"{tmp_path}/some").collect())
    texts = [(r.doc_id, r.text or "") for r in documents.collect()]
    assert found == sorted((i, len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in texts)
    assert any(r[3] for r in found)
    assert jobs.token_lengths(spark, f"{tmp_path}/none").count() == 0
