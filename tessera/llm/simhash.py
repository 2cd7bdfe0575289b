"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are grouped first, so copies never meet as pairs.  Links
between different fingerprints come from a search over parts of their bits
(generalised pigeonhole principle), and groups from the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.components import connected
from tessera.llm.ragged import text_bytes, text_pieces
from tessera.session import checkpoint

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text, see :func:`fingerprint`."""
    out = []
    for piece in text_pieces(texts):
        data, offsets = text_bytes(piece)
        data = _LOWER[data]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            out.append(_fingerprint(data[start:stop], shingle_words))
    return np.array(out, np.uint64)


def _fingerprint(data: np.ndarray, k: int) -> int:
    # Keep one space after each word, and note where words start and end.
    visible = ~_SPACE[data]
    last = visible.copy()
    last[:-1] &= ~visible[1:]
    ends = np.flatnonzero(last)
    if not len(ends):
        return 0
    keep = visible.copy()
    keep[np.minimum(ends + 1, len(data) - 1)] = True
    text = np.where(visible, data, 32)[keep].astype(np.uint8)
    place = np.cumsum(keep) - 1
    ends = place[ends] + 1
    starts = np.concatenate([[0 if visible[0] else int(place[np.argmax(visible)])], ends[:-1] + 1])
    k = min(k, len(ends))
    buffer, digest = text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(buffer[a:b], 42) for a, b in zip(starts[: len(ends) - k + 1].tolist(), ends[k - 1 :].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text as a long, over its shingles of ``shingle_words`` words, repeats included.

    A-Z count as a-z and any white space as one space.  A bit is set if more than
    half of the shingles' XXH64 hashes (seed 42) have it.  A text with fewer words
    is one shingle; a null text or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return bits(text)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each two bits are both set in the long column ``f``, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        for batch in batches:
            rows = np.frombuffer(batch.column(0).to_numpy().tobytes(), np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(4096), "n": both.ravel()})

    cells = prints.select("f").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(4096)
    both[[r.cell for r in cells]] = [r.n for r in cells]
    return both.reshape(64, 64)


def partition_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of about equal size, with correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, groups = list(range(64)), []
    for k in range(parts):
        group = [left.pop(int(correlation[np.ix_(left, left)].sum(axis=1).argmax()))]
        while len(group) < (64 + k) // parts and left:
            group.append(left.pop(int(correlation[np.ix_(left, group)].mean(axis=1).argmax())))
        groups.append(group)
    groups[-1] += left
    return groups


def allocate(both: np.ndarray, n: int, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """Threshold of each part, -1 for a part that isn't probed, with the least estimated work.

    By the generalised pigeonhole principle, fingerprints that differ in at most
    ``max_bits`` bits are within the threshold in some part if all thresholds add
    up to ``max_bits`` less the number of parts plus one.  A part's work is its
    probes and the candidates they are expected to meet; dynamic programming over
    the parts finds the best thresholds.
    """
    share = np.diag(both) / max(n, 1)
    differ = 2 * share * (1 - share)
    best = {0: (0.0, [])}  # by the sum of thresholds plus one each
    for group in groups:
        chance = np.zeros(max_bits + 2)  # of a number of different bits between two fingerprints
        chance[0] = 1
        for bit in group:
            chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
            chance[0] *= 1 - differ[bit]
        work = [0.0] + [n * sum(comb(len(group), d) for d in range(t + 1)) / 2 + n * n / 2 * chance[: t + 1].sum() for t in range(max_bits + 1)]
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits - used + 1):
                option = (cost + work[t + 1], [*chosen, t])
                following[used + t + 1] = min(option, following.get(used + t + 1, option))
        best = following
    return best[max_bits + 1]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs a, b of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has each fingerprint once, as the long column ``f``.  Every
    fingerprint is stored under its bits in each part and probes for those near it.
    """
    n = prints.count()
    both = bit_counts(prints)
    options = []
    for parts in range(1, max_bits + 2):
        groups = partition_bits(both, n, parts)
        options.append((*allocate(both, n, groups, max_bits), groups))
    _, thresholds, groups = min(options)
    long = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))
    stored, probes = [], []
    for part, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        stored.append((part, long(group)))
        # Of two fingerprints, the one that lacks the first differing bit probes for the other.
        probes += [(part, long(group), long(flip), long(flip[:1])) for d in range(threshold + 1) for flip in combinations(group, d)]
    fields = lambda rows, names: F.inline(F.array(*(F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(names, row))) for row in rows)))
    stored = prints.select(F.col("f").alias("b"), fields(stored, ("part", "mask"))).select("b", "part", F.col("b").bitwiseAND(F.col("mask")).alias("key"))
    probes = prints.select(F.col("f").alias("a"), fields(probes, ("part", "mask", "flip", "first"))).where(F.col("a").bitwiseAND(F.col("first")) == 0)
    probes = probes.select("a", "part", F.col("a").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"), (F.col("flip") != 0).alias("flipped"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (F.col("flipped") | (F.col("a") < F.col("b")))
    return probes.join(stored.hint("merge"), ["part", "key"]).where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links lead to.  Equal fingerprints are linked, those of
    texts without words too.  Repeated rows stay; a null doc_id is never a
    component_id unless its group has no other.
    """
    printed = checkpoint(documents.select("doc_id", fingerprint("text", shingle_words).alias("f")))
    first = checkpoint(printed.groupBy("f").agg(F.min("doc_id").alias("first")))
    roots = connected(near_links(first.select("f"), max_bits))
    grouped = first.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("f", "component_id")
    return printed.join(members, "f").select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
