"""The corpus operators applied to whole tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, html_text, language_id, lexical_search, mixing, phrases, quality_classifier, quality_rules, simhash, token_counts, token_store, vector_search, warc
from tessera.session import checkpoint, new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list where each document lies in them."""
    folder = new_run_dir(spark, "tokens")
    files = token_store.write_tokens(_table(spark, root, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_store.read_documents(checkpoint(files))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, root, "documents").select("doc_id", byte_bpe.round_trip(spark, "text", ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document, and keep those that pass the full policy."""
    judged = _table(spark, root, "documents").select("doc_id", quality_rules.ledger("text").alias("m")).select("doc_id", "m.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failures"), "base-1")).alias("base_failed"),
        quality_rules.passes(F.col("failures"), "full-2").alias("kept"),
        "n_lines", "failures",
    )


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality, with a third of the labels held out."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = quality_classifier.fit(documents, _table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.score(model, "text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of every document, with a quarter of them held out."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = _table(spark, root, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page with equal payloads stored once, then list the archives' records."""
    archives = warc.write_archives(_table(spark, root, "pages"), new_run_dir(spark, "archives"))
    return warc.read_archives(checkpoint(archives))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to weights 5, 2, 1 of their sources; words taken from each document."""
    pieces = mixing.mix(_table(spark, root, "documents")).select("doc_id", "mix.*")
    same = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    return pieces.groupBy("row").agg(*same, F.sum("taken").alias("taken")).drop("row")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    tokens = token_counts.count_tokens(spark, "text", _tokenizer("piece_bpe_32k.model"))
    counted = _table(spark, root, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=20)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(_table(spark, root, "documents"), top=2000, least=30)
