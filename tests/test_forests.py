"""Forests grown together."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import forests as growing
from tessera.operators.forests import ForestPlan, accuracies, binned_rows, grow_forests
from tessera.plans import diagnoses


@pytest.fixture(scope="module")
def cases(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 4))
    label = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(int)
    return spark.createDataFrame([(i, *map(float, v), int(c)) for i, (v, c) in enumerate(zip(x, label))], "id long, a double, b double, c double, d double, label int")


def test_forests_find_the_features_that_matter(cases):
    rows, found = binned_rows(cases, list("abcd"), "id", F.col("id") % 3), []
    for dealt in (rows, rows.repartition(5)):
        forests = grow_forests(dealt, [ForestPlan(range(4), [0, 1], 20, 1), ForestPlan([2, 3], [0, 1], 20, 1), ForestPlan([0, 1], [0, 2], 1, 5)], depth=5)
        found.append((accuracies(dealt, forests, [2, 2, 1]), [f.importances.round(9).tolist() for f in forests]))
    assert found[0] == found[1]
    (both, noise, single), importances = found[0]
    assert both > 0.9 and single > 0.85 and 0.4 < noise < 0.65
    assert sum(importances[0][:2]) > 0.8 and importances[1][:2] == [0, 0] and sum(importances[1]) == pytest.approx(1)


def test_nodes_keep_a_minimum_of_rows_and_one_class_has_one_leaf(cases):
    rows = binned_rows(cases.withColumn("label", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("label"))), list("abcd"), "id", F.col("id") % 2)
    pure, coarse = grow_forests(rows, [ForestPlan(range(4), [0], 3, 1), ForestPlan(range(4), [1], 3, 1)], depth=3, min_leaf=1000)
    assert (pure.value == 1).all() and (pure.cut == 32).all() and not pure.importances.any()
    assert (coarse.cut == 32).all() and ((0 < coarse.value) & (coarse.value < 1)).all()
    assert np.isnan(accuracies(rows, [pure], [9])[0])


def test_eliminations_share_their_jobs(spark, small_root):
    """The number of jobs follows the number of features, not that of forests."""
    rows = diagnoses._selection_rows(diagnoses._labelled(spark, small_root))
    spark.sparkContext.setJobGroup("elimination", "elimination")
    runs = diagnoses.eliminate(rows, [diagnoses._without(f) for f in diagnoses.FOLDS], [3] * 5, diagnoses.FOLDS, stop=27)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("elimination")) <= 4 * (diagnoses.FOREST_DEPTH + 1)
    assert all(len(order) == 3 and sorted(scores) == [27, 28, 29, 30] and min(scores.values()) > 0.8 for order, scores in runs)


class _Here:
    """Blocks of rows whose functions run in this process, so that calls can be counted."""

    def __init__(self, items):
        self.items = list(items)
        self.map = lambda f: _Here(map(f, self.items))
        self.mapPartitions = lambda f: _Here(f(iter(self.items)))
        self.reduceByKey = lambda f, n: self
        self.collect, self.getNumPartitions = lambda: self.items, lambda: 1


def test_forests_with_the_same_seed_share_their_draws(monkeypatch):
    draw, drawn, draws = np.random.default_rng(2), [], growing._draws
    monkeypatch.setattr(growing, "_draws", lambda row, seed: drawn.append(seed) or draws(row, seed))
    x = draw.integers(0, 32, (4, 500), dtype=np.uint8)
    block = (x, (x[0] > x[1]).astype(int), np.arange(500) % 3, np.arange(500, dtype=np.uint32))
    both = grow_forests(_Here([block]), [ForestPlan(range(4), learn, 5, 7) for learn in ([0, 1], [1, 2])], depth=3)
    assert len(drawn) == 3 * 5 and (both[0].value != both[1].value).any()
    # Following each row down a tree by itself leads to the same leaves.
    feature, cut, node = both[0].feature[0], both[0].cut[0], np.zeros(500, int)
    for i in range(500):
        for level in range(3):
            at = 2**level - 1 + node[i]
            node[i] = 2 * node[i] + (x[feature[at], i] > cut[at])
    assert (growing._reached(x, feature, cut, 3) == node).all()
