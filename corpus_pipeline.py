"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before kept.  ``run`` writes every
stage's result as Parquet in the cluster's shared folder and reads it back, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, mixing, quality_classifier, quality_rules, simhash
from tessera.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, scores at 0.5 or more."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_classifier.score(model, F.col("text")) >= 0.5)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return docs.where(quality_rules.passes(quality_rules.ledger("text")["failures"], "full-2"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A row is known by its id and text, so documents without an id, or with an id
    that others have too, aren't taken for each other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    rows = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, mixed by source; n_chars is the length of the piece."""
    mixed = mixing.mix(docs).where("mix.taken > 0")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", "source", "text", byte_bpe.round_trip(spark, "text", ranks).alias("coded")).select("*", "coded.*")
    same = F.col("data") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
