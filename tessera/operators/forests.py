"""Random forests of two classes, grown many at once.

Selecting features and comparing settings take hundreds of forests on the same rows.
So the rows are binned once and kept, and the trees of all forests grow together: for
each level, Spark sums the classes by tree, node, feature and bin, and finds the best
split of each node.  Only the splits reach the driver.

How often a tree draws a row depends on the row's key, not on its place, so a task that
runs again draws the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 32
#: Rows that a task handles at once.
_BLOCK_ROWS = 32_768
#: Rows that are worth a task of their own.
_SMALLEST_TASK = 2_500
#: How often a row is drawn, by a random number of 16 bits: a Poisson variable with mean 1, as for draws with replacement.
_DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass(frozen=True)
class ForestPlan:
    """A forest to grow: the places of its features, the parts of the rows it learns from, its trees and its seed."""

    features: Sequence[int]
    learn: Sequence[int]
    trees: int
    seed: int


@dataclass
class Forest:
    """Grown trees, a row for each.  All are complete: where a node wasn't split, its rows go left."""

    feature: np.ndarray
    cut: np.ndarray  # rows with a higher bin go right
    value: np.ndarray  # share of the second class at each leaf
    importances: np.ndarray  # by feature; they add up to 1


def binned_rows(data: DataFrame, features: Sequence[str], key: str, part: Column) -> RDD:
    """The rows of ``data`` (features, ``label`` 0 or 1) in blocks of bins, kept for many forests; unpersist them after use.

    ``part`` is a small number, by which forests choose rows.  Features are split at up to 31 of their quantiles.
    """
    rows = data.select(*(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)),
                       F.col("label").cast("long").alias("y"), part.cast("long").alias("part"), F.xxhash64(key).alias("row"))
    names = rows.columns[: len(features)]
    edges = [np.unique(q) for q in rows.approxQuantile(names, np.linspace(0, 1, _BINS)[:-1].tolist(), 0.001)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            x, *rest = (np.concatenate(parts, axis=-1) for parts in zip(*held))
            return pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in zip(("x", "y", "part", "row"), (x, *rest))})

        held, size = [], 0
        for batch in batches:
            if len(batch):
                column = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
                held.append((np.stack([np.searchsorted(e, column(c)) for c, e in zip(names, edges)]).astype(np.uint8), *map(column, ("y", "part", "row"))))
                size += len(batch)
            if size >= _BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    def unpack(r):
        y, part, row = (np.frombuffer(a, np.int64) for a in (r.y, r.part, r.row))
        return np.frombuffer(r.x, np.uint8).reshape(-1, len(y)), y, part, row.astype(np.uint32)

    tasks = max(1, min(-(-rows.count() // _SMALLEST_TASK), data.sparkSession.sparkContext.defaultParallelism))
    packed = rows.repartition(tasks).mapInArrow(pack, "x binary, y binary, part binary, row binary")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _draws(row: np.ndarray, seed: np.uint32) -> np.ndarray:
    """How often the tree with this seed draws each row."""
    mixed = (row ^ seed) * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA77)
    return _DRAWS.take(mixed >> np.uint32(16))


def _reached(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node, numbered within its level, that each row of ``x`` has reached after some levels of a tree.

    Each node is compared with all rows: in shallow trees, that takes less time than looking up each row's own node.
    """
    node = np.zeros(x.shape[1], np.min_scalar_type(2**levels))
    for level in range(levels):
        right = np.zeros(x.shape[1], bool)
        for k in range(2**level):
            split = 2**level - 1 + k
            if cut[split] < _BINS:
                right |= (x[feature[split]] > cut[split]) & (node == k)
        node += node
        node += right
    return node


def _best_splits(sums: np.ndarray, tried: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Feature, bin, gain and the classes on both sides for each node, from sums by node, tried feature, class and bin.

    The gain is how much the split lowers the Gini impurity, times the node's rows; 0 if no split does.
    """
    left = sums.cumsum(axis=3)
    right = left[..., -1:] - left
    purity = lambda a: (a**2).sum(axis=2) / np.maximum(a.sum(axis=2), 1)
    gain = purity(left) + purity(right) - purity(left[..., -1:])
    allowed = (left.sum(axis=2) >= min_leaf) & (right.sum(axis=2) >= min_leaf) & (gain > 1e-9)
    gain = np.where(allowed, gain, 0.0).reshape(len(sums), -1)
    best, node = gain.argmax(axis=1), np.arange(len(sums))
    place, cut = np.divmod(best, _BINS)
    return tried[node, place], cut, gain[node, best], np.stack([left[node, place, :, cut], right[node, place, :, cut]], axis=1)


def grow_forests(rows: RDD, plans: Sequence[ForestPlan], depth: int, min_leaf: int = 1) -> list[Forest]:
    """Grow a forest for each plan on ``binned_rows``.

    Each tree draws its rows with replacement, and each node tries as many random
    features as the root of their number.  Both sides of a split have at least
    ``min_leaf`` drawn rows.
    """
    owner = np.repeat(np.arange(len(plans)), [p.trees for p in plans])
    random = [np.random.default_rng([plans[m].seed, t]) for m, p in enumerate(plans) for t in range(p.trees)]
    seeds = [r.integers(1 << 32, dtype=np.uint32) for r in random]
    learns = [np.isin(np.arange(max(p.learn) + 2), p.learn) for p in plans]  # the last place is for all higher parts
    size, width = len(owner), 1 + max(max(p.features) for p in plans)
    feature, cut = np.zeros((size, 2**depth - 1), np.int64), np.full((size, 2**depth - 1), _BINS, np.uint8)
    going, value, gains = np.ones((size, 1), bool), np.zeros((size, 1)), np.zeros((size, width))
    reducers = min(size, rows.getNumPartitions())
    for level in range(depth):
        tried = {t: random[t].permuted(np.tile(plans[m].features, (2**level, 1)), axis=1)[:, : ceil(sqrt(len(plans[m].features)))]
                 for t, m in enumerate(owner) if going[t].any()}

        def sums(blocks, level=level, tried=tried, going=going):
            found = {}
            for x, y, part, row in blocks:
                own = [learn[np.minimum(part, len(learn) - 1)] for learn in learns]
                # Trees of several forests may share a seed, and then their draws.
                draws = {seed: _draws(row, seed) for seed in {seeds[t] for t in tried}}
                flat, label = x.ravel(), y * _BINS
                for t, features in tried.items():
                    drawn, node = draws[seeds[t]], _reached(x, feature[t], cut[t], level)
                    at = np.flatnonzero(own[owner[t]] & (drawn > 0) & (going[t].all() or going[t][node]))
                    # All places are in range; "clip" only spares numpy's slower check.
                    node = node.take(at, mode="clip").astype(np.int64)
                    weight, cell = drawn.take(at, mode="clip").astype(float), 2 * _BINS * node + label.take(at, mode="clip")
                    counts = np.stack([np.bincount(cell + flat.take(start.take(node, mode="clip") + at, mode="clip"), weight, len(features) * 2 * _BINS)
                                       for start in (features * len(y)).T])
                    found[t] = found[t] + counts if t in found else counts
            return iter(found.items())

        def split(item, tried=tried):
            t, counts = item
            return t, _best_splits(counts.reshape(len(counts), -1, 2, _BINS).swapaxes(0, 1), tried[t], min_leaf)

        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        # A node that isn't split passes its value on.
        value, parents = np.repeat(value, 2, axis=1), going
        going = np.zeros((size, 2 ** (level + 1)), bool)
        for t, (best, bins, gain, sides) in rows.mapPartitions(sums).reduceByKey(np.add, reducers).map(split).collect():
            if level == 0:
                value[t] = sides[0].sum(axis=0)[1] / max(sides.sum(), 1)
            done = parents[t] & (gain > 0)
            feature[t, nodes][done], cut[t, nodes][done] = best[done], bins[done]
            np.add.at(gains[t], best[done], gain[done])
            both = np.repeat(done, 2)
            going[t] = both & (sides.min(axis=2) > 0).ravel()  # a node of one class is done
            value[t][both] = (sides[:, :, 1] / np.maximum(sides.sum(axis=2), 1)).ravel()[both]
        if not going.any():
            value = np.repeat(value, 2 ** (depth - level - 1), axis=1)
            break

    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    forests = []
    for m in range(len(plans)):
        own = owner == m
        total = shares[own].sum(axis=0)
        forests.append(Forest(feature[own], cut[own], value[own], total / (total.sum() or 1.0)))
    return forests


def accuracies(rows: RDD, forests: Sequence[Forest], parts: Sequence[int]) -> list[float]:
    """For each forest, the share of the rows of a part whose class it predicts; NaN for a part without rows."""

    def hits(blocks):
        found = np.zeros((len(forests), 2))
        for x, y, part, _ in blocks:
            own = {p: np.flatnonzero(part == p) for p in set(parts)}
            held = {p: x[:, at] for p, at in own.items()}
            for m, (forest, p) in enumerate(zip(forests, parts)):
                levels = forest.value.shape[1].bit_length() - 1
                votes = sum(v[_reached(held[p], f, c, levels)] for f, c, v in zip(forest.feature, forest.cut, forest.value))
                found[m] += ((votes > len(forest.value) / 2) == y[own[p]]).sum(), len(own[p])
        return [found]

    return [float(right / n) if n else float("nan") for right, n in rows.mapPartitions(hits).reduce(np.add)]
