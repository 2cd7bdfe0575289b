"""Nearest vectors by cosine through an index of learned binary codes.

A rotation learned on principal components turns a vector into bits.  A code is
split into substrings.  Two codes within a Hamming radius are, in some substring,
within the radius divided by the number of substrings; so comparing the distinct
substrings of a block that far finds every code within the radius.  The vectors
behind them are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

_SUBSTRING = 16


@dataclass(frozen=True)
class BinaryCodes:
    """Rotation from centred unit vectors to bits, and the radius that holds the nearest vectors."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as substrings of 16 bits, one row for each vector."""
        bits = (_unit(vectors) - self.mean) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % _SUBSTRING))), axis=1).view(np.uint16)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, k: int, bits: int = 64, recall: float = 0.98, rounds: int = 40) -> BinaryCodes:
    """Learn codes by iterative quantisation, and the radius with the given recall on the sample.

    Neighbours in a sample are farther apart than in the whole table, so the
    radius is on the safe side.  Equal vectors count once: copies are at distance
    0 and would hide how far other neighbours are.  The result doesn't depend on
    the order of the rows.
    """
    draw = np.random.default_rng(0)
    unit = _unit(np.unique(sample, axis=0))
    mean = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - mean).T @ (unit - mean))
    axes = axes[:, ::-1][:, :bits]
    projected = (unit - mean) @ axes
    turn = np.linalg.qr(draw.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (u @ v).T
    codes = BinaryCodes(mean, axes @ turn, 0)
    own = codes.encode(unit)
    far = []
    for q in draw.permutation(len(unit))[:500]:
        nearness = unit @ unit[q]
        nearness[q] = -2
        far.append(_distance(own[np.argsort(-nearness)[:k]], own[q]))
    return BinaryCodes(mean, codes.rotation, int(np.ceil(np.quantile(np.concatenate(far), recall))))


def _within(codes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which codes (columns) lie within the radius of which queries (rows)."""
    probed = np.zeros((len(queries), len(codes)), bool)
    for column, wanted in zip(codes.T, queries.T):
        keys, row = np.unique(column, return_inverse=True)  # the substring's index
        probed |= (np.bitwise_count(keys ^ wanted[:, None]) <= radius // codes.shape[1])[:, row]
    query, row = np.nonzero(probed)
    probed[query, row] = np.bitwise_count(codes[row] ^ queries[query]).sum(axis=1, dtype=np.int64) <= radius
    return probed


def _packed(vectors: DataFrame, name: str, rows: int, count: int) -> tuple[DataFrame, int]:
    """Vectors in blocks of about ``rows``, one row for each block."""
    blocks = max(1, -(-count // rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)
    return vectors.groupBy(block).agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(f"{name}_vectors")), blocks


def nearest(vectors: DataFrame, queries: DataFrame, k: int, max_sample: int = 20_000, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest found vectors of each query, by cosine, the query's own row left out.

    Both tables have vec_id and embedding.  Codes are learned on about
    ``max_sample`` distinct vectors chosen by a hash; every vector is indexed.  Blocks of
    queries meet blocks of vectors, both of about ``block_rows`` rows, so the vectors are
    copied once for each block of queries.  A query with fewer than ``k`` vectors within
    the radius is compared with all.  Vectors that are null, zero, of another
    length than most, or that hold null or non-finite components take no part; nor
    do rows without vec_id.  Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller vec_id.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("vec_id").isNotNull() & F.coalesce(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors, queries = (x.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable) for x in (vectors, queries))
    sizes = vectors.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("embedding")).alias("kinds"))
    lengths = sorted(sizes.collect(), key=lambda r: (-r.n, r.length))
    schema = "query_id long, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, count, kinds = lengths[0]
    vectors, queries = (x.where(F.size("embedding") == length) for x in (vectors, queries))
    share = min(1.0, max_sample / kinds)
    sample = vectors.select("embedding").where(F.pmod(F.xxhash64("embedding", F.lit(3)), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).distinct().toArrow()
    sample = sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length)
    codes = learn_codes(sample, k) if len(sample) > max(k, 2) else None

    def search(radius: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in range(len(batch)):
                    part = {c: batch.column(c).slice(pair, 1).flatten().to_numpy() for c in ("base_ids", "base_vectors", "query_ids", "query_vectors")}
                    yield _search_block(codes, radius, k, part["base_ids"], part["base_vectors"].reshape(-1, length), part["query_ids"], part["query_vectors"].reshape(-1, length))

        return run

    def found(asked: DataFrame, radius: int | None) -> DataFrame:
        base, n_base = _packed(vectors, "base", block_rows, count)
        blocks, n_query = _packed(asked, "query", block_rows, asked.count())
        pairs = base.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(n_query - 1)))).join(
            blocks.withColumn("base", F.explode(F.sequence(F.lit(0), F.lit(n_base - 1)))), ["base", "query"]
        )
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return pairs.mapInArrow(search(radius), schema).withColumn("rank", place).where(F.col("rank") <= k)

    near = checkpoint(found(queries, codes.radius if codes else None))
    full = near.groupBy("query_id").count().where(F.col("count") >= min(k, count - 1)).select(F.col("query_id").alias("vec_id"))
    short = checkpoint(queries.join(full, "vec_id", "left_anti"))
    if codes and not short.isEmpty():
        near = near.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(found(short, None))
    return near.select("query_id", "rank", "vec_id", "score")


def _search_block(codes: BinaryCodes | None, radius: int | None, k: int, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    own, asked = (codes.encode(vectors), codes.encode(queries)) if radius is not None else (None, None)
    out = []
    for start in range(0, len(queries), 64):
        part = slice(start, start + 64)
        near = _within(own, asked[part], radius) if radius is not None else np.ones((len(queries[part]), len(ids)), bool)
        for q, row in enumerate(near, start):
            at = np.flatnonzero(row & (ids != query_ids[q]))
            score = (vectors[at] * queries[q]).sum(axis=1) / (norms[at] * query_norms[q])
            if len(at) > k:
                cut = np.partition(score, -k)[-k]
                at, score = at[score >= cut], score[score >= cut]
            best = np.lexsort((ids[at], -score))[:k]
            out += [(int(query_ids[q]), int(ids[at[b]]), float(score[b])) for b in best]
    return pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})
