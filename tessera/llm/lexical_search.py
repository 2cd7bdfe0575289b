"""Ranked search for the words of given items in all documents.

The index holds blocks of documents: for each block the lengths of its
documents, and for each term the documents that hold it.  Terms are owned by
successive stages, rare terms first.  A bundle of items visits the stages once
for each block and carries the scores found so far as a sparse list; each
stage adds what its own terms contribute.  The last stage owns the frequent
terms, which nearly every document holds, so the long lists never travel: it
selects the best documents of its block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ragged import text_pieces
from tessera.llm.words import PhraseFilter, cut_words, word_hashes
from tessera.session import checkpoint, new_run_dir

#: Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_INDEX = "block long, term string, places array<int>, counts array<int>, doc_ids array<long>"
_BUNDLE = "block long, bundle int, doc_ids array<long>, lengths array<int>, found array<int>, scores array<long>"
_RANKED = "bundle int, place int, doc_id long, score long"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """bundle, place, text to the terms of each text and how often each occurs."""
    for batch in batches:
        done = 0
        for texts in text_pieces(batch.column(2)):
            words, owner, _ = cut_words(texts, _SEPARATORS)
            counted = pa.table({"at": owner + done, "term": words.cast(pa.string())}).group_by(["at", "term"]).aggregate([([], "count_all")])
            at = counted["at"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), counted["term"].combine_chunks(), counted["count_all"].combine_chunks()], ["bundle", "place", "term", "repeats"]
            )
            done += len(texts)


def build_index(documents: DataFrame, wanted: PhraseFilter, block_rows: int = 8192) -> DataFrame:
    """Blocks of at most ``block_rows`` documents; only terms that ``wanted`` may hold are kept.

    A block's own row has no term: its counts are the lengths of the documents,
    in terms with repeats.  Every other row lists the places of a term's
    documents in the block, and how often each holds the term.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, done = batch.column(0).slice(start, block_rows), 0
                for texts in text_pieces(batch.column(1).slice(start, block_rows)):
                    yield _index_block(block, ids.slice(done, len(texts)), texts, wanted)
                    done, block = done + len(texts), block + 1

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX)


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray, missing: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind), mask=pa.array(missing))


def _index_block(block: int, ids: pa.Array, texts: pa.Array, wanted: PhraseFilter) -> pa.RecordBatch:
    words, owner, _ = cut_words(texts, _SEPARATORS)
    coded = words.dictionary_encode()
    code, n = coded.indices.to_numpy().astype(np.int64), len(texts)
    used = wanted(word_hashes(coded.dictionary))[code] if len(code) else np.zeros(0, bool)
    pairs, counts = np.unique(code[used] * n + owner[used], return_counts=True)
    terms, first = np.unique(pairs // max(n, 1), return_index=True)
    # The block's own row comes first, then a row for each term.
    ends = np.concatenate([[0, n], n + np.append(first, len(pairs))[1:]])
    own = np.arange(len(terms) + 1) == 0
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(own), block)),
            pa.concat_arrays([pa.nulls(1, pa.large_string()), coded.dictionary.take(pa.array(terms))]).cast(pa.string()),
            _lists(np.concatenate([np.zeros(n, np.int64), pairs % max(n, 1)]), ends, own, pa.int32()),
            _lists(np.concatenate([np.bincount(owner, minlength=n), counts]), ends, np.zeros(len(own), bool), pa.int32()),
            _lists(ids, np.minimum(ends, n), ~own, pa.int64()),
        ],
        ["block", "term", "places", "counts", "doc_ids"],
    )


def _numbers(table: pa.Table, name: str, row: int) -> np.ndarray:
    return table[name][row].values.to_numpy()


def _stage(bundle_items: int, k: int | None, n_documents: int, n_terms: int):
    """Adds one stage's contributions to a bundle; with ``k``, returns its best documents instead."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        lengths = _numbers(bundle, "lengths", 0).astype(np.int64)
        norm = 100 - 25 + 25 * lengths * n_documents // max(n_terms, 1)
        scores = np.zeros((bundle_items, len(lengths)), np.int64)
        scores.reshape(-1)[_numbers(bundle, "found", 0)] = _numbers(bundle, "scores", 0)
        for row in range(len(postings)):
            at, times = _numbers(postings, "places", row), _numbers(postings, "counts", row).astype(np.int64)
            share = 1_000_000_000 * times // (1000 * times + 12 * norm[at])
            scores[_numbers(postings, "items", row)[:, None], at] += _numbers(postings, "weights", row)[:, None] * share
        if k is None:
            found = np.flatnonzero(scores)
            lists = {"found": pa.array([found], pa.list_(pa.int32())), "scores": pa.array([scores.reshape(-1)[found]], pa.list_(pa.int64()))}
            return pa.table([lists.get(name, bundle[name]) for name in bundle.column_names], bundle.column_names)
        return _best(bundle, scores, k)

    return add


def _best(bundle: pa.Table, scores: np.ndarray, k: int) -> pa.Table:
    ids = bundle["doc_ids"][0].values
    order = pc.fill_null(ids, -(2**63)).to_numpy()
    items, places = [], []
    for item, row in enumerate(scores):
        least = max(1, np.partition(row, -k)[-k] if len(row) > k else 1)
        at = np.flatnonzero(row >= least)
        at = at[np.lexsort((order[at], -row[at]))[:k]]
        items.append(np.full(len(at), item))
        places.append(at)
    items, places = np.concatenate(items), np.concatenate(places)
    number = bundle["bundle"][0].as_py()
    columns = [pa.array(np.full(len(items), number), pa.int32()), pa.array(items, pa.int32()), ids.take(pa.array(places)), pa.array(scores[items, places])]
    return pa.table(columns, ["bundle", "place", "doc_id", "score"])


def search(documents: DataFrame, items: DataFrame, k: int = 20, bundle_items: int = 256, shares: tuple[float, ...] = (1 / 64, 1 / 8)) -> DataFrame:
    """The ``k`` documents that score highest for each item, by the item's terms.

    ``documents`` has doc_id and text, ``items`` has item_id and text.  Terms
    are runs of letters, digits and characters beyond ASCII, with A to Z in
    lower case.  A document's score adds up, over the item's terms with
    repeats, the term's weight (rarer weighs more) times a share that grows
    with its occurrences and shrinks with the document's length; all of it is
    integer arithmetic.  ``shares`` are the largest shares of all documents
    that a term of each stage but the last may occur in.

    Returns item_id, rank, doc_id and score for scores above 0; ties go to the
    smaller doc_id, a null id first.  Null or empty texts match nothing.
    Repeated rows of documents are documents of their own.  Repeated rows of
    items count once; an id with different texts gets a ranking for each.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text").distinct()
    bundles = max(1, -(-items.count() // (bundle_items // 2)))  # by hash, so leave room
    key = F.xxhash64("item_id", "text")
    number = F.row_number().over(Window.partitionBy("half").orderBy(key, "item_id", "text")) - 1
    items = items.withColumn("half", F.pmod(key, F.lit(bundles)).cast("int")).withColumn("number", number)
    # A bundle that is still too full goes on in further ones.
    items = checkpoint(items.select("item_id", "text", (F.col("half") + bundles * F.floor(F.col("number") / bundle_items)).cast("int").alias("bundle"), (F.col("number") % bundle_items).alias("place")))
    terms = checkpoint(items.select("bundle", "place", "text").mapInArrow(_terms, "bundle int, place int, term string, repeats long"))

    path = new_run_dir(spark, "lexical-index")
    build_index(documents, PhraseFilter(terms, "term")).write.parquet(path)
    blocks = spark.read.parquet(path).where("term IS NULL")
    postings = spark.read.parquet(path).where("term IS NOT NULL").drop("doc_ids")
    sizes = blocks.select(F.size(F.filter("counts", lambda n: n > 0)).alias("n"), F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms"))
    n_documents, n_terms = (int(x or 0) for x in sizes.agg(F.sum("n"), F.sum("terms")).first())

    held = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    stage = sum(((F.col("df") > share * n_documents).cast("int") for share in shares), F.lit(0))
    asked = terms.join(held, "term").groupBy("term", "bundle", stage.alias("stage")).agg(
        F.collect_list("place").alias("items"), F.collect_list(F.col("repeats") * weight).alias("weights")
    )
    asked = checkpoint(asked)

    none = F.array().cast
    last_bundle = items.agg(F.max("bundle")).first()[0] or 0
    travelling = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(last_bundle))).alias("bundle"), "doc_ids", F.col("counts").alias("lengths"), none("array<int>").alias("found"), none("array<long>").alias("scores")
    )
    for s in range(len(shares) + 1):
        last = s == len(shares)
        own = postings.join(asked.where(F.col("stage") == s).drop("stage"), "term").drop("term")
        travelling = travelling.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle")).applyInArrow(
            _stage(bundle_items, k if last else None, n_documents, n_terms), _RANKED if last else _BUNDLE
        )
    place = F.row_number().over(Window.partitionBy("bundle", "place").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    best = travelling.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(items, ["bundle", "place"]).select("item_id", "rank", "doc_id", "score")
