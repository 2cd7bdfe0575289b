"""Ridge regression on vectors that name one of many groups, solved without iterations.

With an indicator for each group, the coefficients grow with the groups, and an
iterative fit sends all of them to every task at each step.  But given the other
coefficients, a group's own follows from the sums of its rows.  So the groups are
summed up in Spark, and only a small system for the other features is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import join_per_key
from tessera.session import checkpoint


def _dot(values: Column, weights: np.ndarray) -> Column:
    return F.aggregate(F.zip_with(values, F.lit(weights.tolist()), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)


def _products(rows: DataFrame) -> np.ndarray:
    """Sums over all rows of the products of each two entries of their vectors."""
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows)).computeGramianMatrix().toArray()


@dataclass
class GroupedRidge:
    """A fitted model: weights of the features at ``places``, and a table of each group's effect."""

    group: str
    places: list[int]
    weights: np.ndarray
    intercept: float
    effects: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds the column prediction; a group without rows in training has no effect."""
        sliced = VectorSlicer(inputCol="features", outputCol="_known", indices=self.places).transform(df)
        known = _dot(vector_to_array("_known"), self.weights) + self.intercept
        return join_per_key(sliced, self.effects, [self.group], "left").withColumn(
            "prediction", known + F.coalesce("_effect", F.lit(0.0))).drop("_known", "_effect")


def fit_ridge_with_groups(train: DataFrame, group: str, levels: int, steps: int, others: int, reg: float = 1e-3) -> GroupedRidge:
    """Fit ``label`` on ``features``: for each step, ``levels`` indicators, one for each group, and ``others`` features.

    The indicators are the same in all steps, so each step gets an equal part of
    their effect.  The penalty on squared weights is ``reg`` over the deviation of
    the label, as in MLlib's LinearRegression; the intercept has none.
    """
    width = train.select("features").first().features.size // steps
    places = [*range(levels), *(k * width + i for k in range(steps) for i in range(width - others, width))]
    sliced = VectorSlicer(inputCol="features", outputCol="_known", indices=places).transform(train).withColumn("_one", F.lit(1.0))
    rows = VectorAssembler(inputCols=["_known", "_one", "label"], outputCol="_row").transform(sliced).select(group, "_row")
    sums = checkpoint(rows.groupBy(group).agg(vector_to_array(Summarizer.sum(F.col("_row"))).alias("_sums")))

    whole = _products(rows.select("_row"))
    n, total, squares = whole[-2, -2], whole[-2, -1], whole[-1, -1]
    deviation = np.sqrt(max(squares - total**2 / n, 0) / max(n - 1, 1))
    penalty = n * reg / (deviation or 1.0)
    size = F.get("_sums", F.lit(len(places))) + penalty / steps
    by_group = _products(sums.select(array_to_vector(F.transform("_sums", lambda v: v / F.sqrt(size))).alias("_row")))
    left = whole - by_group
    own = np.concatenate([np.full(levels, penalty / steps), np.full(len(places) - levels, penalty), [0.0]])
    weights = np.linalg.solve(left[:-1, :-1] + np.diag(own), left[:-1, -1])
    # The last weight is the intercept; the last sum is that of the label.
    effects = sums.select(group, (-_dot(F.col("_sums"), np.append(weights, -1.0)) / size).alias("_effect"))
    return GroupedRidge(group, places, weights[:-1], float(weights[-1]), effects)
