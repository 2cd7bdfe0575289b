"""Kernel densities against direct sums with numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.profile import _CellSums, kde, kde_2d

X = np.array([1.0, 1.0, 1.0, 2.0, 3.5, 3.5, 7.0, 8.0])
Y = np.array([2.0, 2.0, 5.0, 1.0, 4.0, 4.0, 9.0, 3.0])


@pytest.fixture(scope="module")
def points(spark):
    rows = [("a", float(x), float(y)) for x, y in zip(X, Y)]
    return spark.createDataFrame([*rows, ("a", None, 1.0), ("b", 1.0, 1.0)], "g_name string, x double, y double")


def test_density_with_repeated_values(points):
    h = X.std(ddof=1) * len(X) ** -0.2
    found = kde(points, "x", ["g_name"], ["g_name"], points=9).orderBy("point").collect()
    grid = np.linspace(X.min(), X.max(), 9)
    expected = np.exp(-0.5 * ((grid[:, None] - X) / h) ** 2).sum(axis=1) / (len(X) * h * np.sqrt(2 * np.pi))
    assert [r.g for r in found] == pytest.approx(grid)
    assert [r.density for r in found] == pytest.approx(expected)


def test_density_of_pairs_with_repeated_points(points):
    cov = np.cov(X, Y) * len(X) ** (-1 / 3)
    found = kde_2d(points, "x", "y", ["g_name"], points=5).collect()
    assert len(found) == 25
    for r in found:
        d = np.array([r.gx - X, r.gy - Y])
        quad = (d * (np.linalg.inv(cov) @ d)).sum(axis=0)
        assert r.density == pytest.approx(np.exp(-0.5 * quad).mean() / (2 * np.pi * np.sqrt(np.linalg.det(cov))))


@pytest.fixture(scope="module")
def many(spark):
    # Made-up values: two skewed groups, one with a far outlier.
    draw = np.random.default_rng(2)
    x = np.concatenate([draw.gamma(2.0, 3.0, 3000), draw.normal(5, 1, 2000), [400.0]])
    y = 0.7 * x + draw.normal(0, 2, len(x))
    g = np.where(np.arange(len(x)) < 3000, "a", "b")
    return x, y, g, spark.createDataFrame(list(zip(g.tolist(), x.tolist(), y.tolist())), "g string, x double, y double")


def test_density_of_many_values_equals_direct_sums(many):
    x, _, g, df = many
    grid = np.linspace(x.min(), x.max(), 100)
    found = kde(df.withColumnRenamed("g", "name"), "x", ["name"], []).collect()
    assert len(found) == 200
    for name in "ab":
        own = x[g == name]
        h = own.std(ddof=1) * len(own) ** -0.2
        expected = np.exp(-0.5 * ((grid[:, None] - own) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        density = [r.density for r in sorted(found, key=lambda r: r.point) if r.name == name]
        assert density == pytest.approx(expected, abs=1e-6 / h)


def test_density_of_many_pairs_equals_direct_sums(many):
    x, y, g, df = many
    found = kde_2d(df, "x", "y", ["g"], points=9).collect()
    assert len(found) == 2 * 81
    for r in found:
        own = np.array([x[g == r.g], y[g == r.g]])
        cov = np.cov(own) * own.shape[1] ** (-1 / 3)
        d = np.array([[r.gx], [r.gy]]) - own
        height = 1 / (2 * np.pi * np.sqrt(np.linalg.det(cov)))
        assert r.density == pytest.approx(np.exp(-0.5 * (d * (np.linalg.inv(cov) @ d)).sum(axis=0)).mean() * height, abs=1e-6 * height)


def test_grid_meets_cells_and_not_values(many):
    df = many[3]
    cells = _CellSums(1).cells(df, [F.col("x")], ["g"])
    assert cells.count() < 200 < df.select("g", "x").distinct().count()
