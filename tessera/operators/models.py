"""Model fitting on MLlib, with settings that reproduce the textbook objectives of each model.

Penalties are rescaled where MLlib averages the loss over rows while the
usual formulations sum it: an L2 weight C on summed errors becomes
regParam = 1 / (C * n) on MLlib's averaged loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(
        df.withColumns({c: F.col(c).cast("double") for c in features}))


def forest_classifier(trees: int = 100, seed: int = 1, depth: int = 10, label: str = "label",
                      subset: str = "sqrt", min_leaf: int = 1) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity="gini", seed=seed, labelCol=label,
                                  featureSubsetStrategy=subset, maxBins=32, minInstancesPerNode=min_leaf,
                                  maxMemoryInMB=1024)


def tree_classifier(depth: int = 20, label: str = "label") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, impurity="gini", labelCol=label, maxBins=64, seed=1)


def linear_svm(C: float, n: int, label: str = "label") -> LinearSVC:
    """Hinge loss with weight C on the summed errors and 0.5*|w|^2, as MLlib's averaged objective."""
    return LinearSVC(regParam=1.0 / (C * n), standardization=False, maxIter=100, tol=1e-6, labelCol=label)


def logistic_l2(C: float, n: int, label: str = "label") -> LogisticRegression:
    return LogisticRegression(regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False, maxIter=1000,
                              tol=1e-12, labelCol=label)


def mlp(inputs: int, hidden=(64, 64), seed: int = 1234, label: str = "label") -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=[inputs, *hidden, 2], seed=seed, maxIter=200, blockSize=128,
                                          labelCol=label)


def ridge(alpha: float, n: int, sd_y: float, label: str = "label") -> LinearRegression:
    """sum of squares + alpha*|w|^2 expressed in MLlib's scaling: regParam = alpha*sd_y/n."""
    return LinearRegression(regParam=alpha * sd_y / n, elasticNetParam=0.0, standardization=False, solver="normal",
                            labelCol=label)


def lasso(alpha: float, label: str = "label") -> LinearRegression:
    """(1/(2m))*sum of squares + alpha*|w|_1 is MLlib's objective with regParam = alpha, elasticNet 1."""
    return LinearRegression(regParam=alpha, elasticNetParam=1.0, standardization=False, maxIter=1000, tol=1e-10,
                            labelCol=label)


def ols(label: str = "label") -> LinearRegression:
    return LinearRegression(regParam=0.0, solver="normal", standardization=False, labelCol=label)


def forest_regressor(trees: int, seed: int = 1, depth: int = 12, label: str = "label") -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed,
                                 labelCol=label, maxBins=64)
