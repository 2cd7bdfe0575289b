"""Splits, folds and scores.

Splits and folds are functions of a row's key (and a seed), never of the
row's position in a partition, so they survive repartitioning and retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranks import rank_values

_SCALE = 1 << 40


def hash_unit(key: str, seed: int):
    """A uniform number in [0, 1) derived from the key and a seed."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.7, seed: int = 42,
                  train: str = "train", test: str = "test") -> DataFrame:
    """Adds ``split``: ``train`` for a hash of (key, seed) below ``fraction``, else ``test``."""
    return df.withColumn("split", F.when(hash_unit(key, seed) < fraction, F.lit(train)).otherwise(F.lit(test)))


def _placed(df: DataFrame, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Adds each row's place (_pos, from 0) in ``order`` within its group and the group's size (_m).

    Places come from the bucketed exact ranking, so no task orders a whole group.
    """
    keyed = df.withColumn("_ord", F.struct(*[F.col(c) for c in order]))
    r = rank_values(keyed, "_ord", by)
    pos = r.values.select(*r.by, "_ord", F.col("start").alias("_pos"), F.col("n").alias("_m"))
    if not by:
        pos = pos.drop("_all")
    return keyed.join(pos, list(by) + ["_ord"]).drop("_ord")


def consecutive_folds(df: DataFrame, order: Sequence[str], k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Deal rows, in ``order`` within each ``by`` group, into k consecutive folds.

    A group of m rows puts floor(m/k)+1 rows in each of its first (m mod k)
    folds and floor(m/k) in the rest.  ``order`` must identify rows.
    """
    m, p = F.col("_m"), F.col("_pos")
    q, rem = F.floor(m / k), F.pmod(m, F.lit(k))
    big = rem * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(rem + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return _placed(df, order, by).withColumn("fold", fold.cast("int")).drop("_pos", "_m")


def dealt_folds(df: DataFrame, order: Sequence[str], k: int = 5) -> DataFrame:
    """Deal rows in ``order`` to k folds in turn; ``order`` must identify rows."""
    return _placed(df, order, ()).withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos", "_m")


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.agg(F.avg((F.col(label).cast("double") == F.col(pred).cast("double")).cast("double")).alias("accuracy"),
                  F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """Zero-filled counts per (actual, predicted) over the listed classes."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    counts = df.groupBy(F.col(label).cast("string").alias("actual"), F.col(pred).cast("string").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return F.broadcast(grid).join(counts, ["actual", "predicted"], "left").fillna(0, subset=["n"])


def rmsle(df: DataFrame, label: str, pred: str) -> DataFrame:
    """sqrt(mean((ln(1+p) - ln(1+y))^2)) with p floored at 0."""
    p = F.greatest(F.col(pred).cast("double"), F.lit(0.0))
    return df.agg(F.sqrt(F.avg(F.pow(F.log1p(p) - F.log1p(F.col(label).cast("double")), 2))).alias("rmsle"),
                  F.count(F.lit(1)).alias("n"))


def first_by_order(df: DataFrame, order: Sequence) -> DataFrame:
    """Flag the best row (best = True) of a small results table."""
    w = Window.orderBy(*order)
    return df.withColumn("best", F.row_number().over(w) == 1)
