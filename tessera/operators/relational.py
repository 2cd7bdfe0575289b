"""Filters and joins: key restriction, enrichment, prediction attachment, extremes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregate import attach_scalar
from tessera.session import checkpoint


def join_per_key(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner", max_rows: int = 100_000, spread: int = 32) -> DataFrame:
    """Join rows to a table with one row for each key, without gathering a key's rows in one task.

    The table is materialised and counted.  Up to ``max_rows`` rows are sent to
    every task, so the rows of ``df`` stay where they are.  A larger table is
    repeated ``spread`` times, and each row of ``df`` meets the copy that a hash
    of the whole row names, so even a hot key's rows are dealt to many tasks.
    ``how`` is inner, left or left_semi; null keys match nothing.
    """
    keys, table = list(keys), checkpoint(table)
    if table.count() <= max_rows:
        return df.join(F.broadcast(table), keys, how)
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return df.withColumn("_copy", F.pmod(F.xxhash64(*df.columns), F.lit(spread)).cast("int")).join(copies, [*keys, "_copy"], how).drop("_copy")


def restrict_to_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose value of each key occurs in ``other`` (one semi-join per key, independently).

    Null keys never match.  Each semi-join reads only the distinct keys of ``other``.
    """
    for k in keys:
        df = join_per_key(df, other.select(k).filter(F.col(k).isNotNull()).distinct(), [k], "left_semi")
    return df


def enrich(df: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join facts to a dimension; the planner picks broadcast or shuffle from its size."""
    return df.join(dim, list(on), how)


def attach_predictions(requests: DataFrame, preds: DataFrame, keys: Sequence[str], value: str, default=0.0) -> DataFrame:
    """Every request with its prediction, ``default`` where there is none."""
    return requests.join(preds.select(*keys, value), list(keys), "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(default)))


def drop_extreme(df: DataFrame, value: str) -> DataFrame:
    """Remove every row tied at the overall maximum of ``value`` (and nothing else)."""
    top = df.agg(F.max(value).alias("_max"))
    return attach_scalar(df, top).filter(F.col(value) < F.col("_max")).drop("_max")


def nearest_period(history: DataFrame, keys: Sequence[str], period: str, anchors: Sequence[int],
                   values: Sequence[str]) -> DataFrame:
    """For each key and anchor, the history row in the nearest period; the earlier wins ties.

    ``history`` has one row per (keys, period).  Each row is paired with the
    (few, fixed) anchors and the best row per (keys, anchor) is chosen by
    ``min_by`` over (distance, period), a partial aggregation with no window
    over the keys.  Keys without history produce no row.
    """
    anchor_arr = F.array(*[F.lit(int(a)) for a in anchors])
    pairs = history.select(*keys, period, *values, F.explode(anchor_arr).alias("anchor"))
    order: Column = F.struct(F.abs(F.col(period) - F.col("anchor")).alias("d"), F.col(period).alias("p"))
    best = pairs.groupBy(*keys, "anchor").agg(
        F.min_by(F.struct(F.col(period).alias(period), *[F.col(v) for v in values]), order).alias("_b"))
    return best.select(*keys, F.col("anchor").cast("int").alias("anchor"), f"_b.{period}",
                       *[f"_b.{v}" for v in values])


def key_audit(source: DataFrame, target: DataFrame, keys: Sequence[str], rows: str | None = None) -> DataFrame:
    """One row on how ``source`` refers to ``target`` by the columns ``keys``.

    rows of the source, orphan_rows whose key the target lacks, orphan_keys
    (distinct such keys) and unused_keys (distinct target keys without a source
    row).  A key with a null points nowhere and isn't counted as a key.  ``rows``
    names the column with the number of rows if the source is already counted.
    Both sides are reduced to their distinct keys before they meet.
    """
    used = source.groupBy(*keys).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"))
    both = used.join(target.select(*keys).distinct().withColumn("_known", F.lit(True)), list(keys), "full")
    whole = reduce(and_, [F.col(k).isNotNull() for k in keys])
    orphan, total = F.col("_known").isNull(), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return both.agg(total(F.col("_n")).alias("rows"), total(F.when(orphan, F.col("_n"))).alias("orphan_rows"),
                    F.count(F.when(orphan & whole, 1)).alias("orphan_keys"),
                    F.count(F.when(F.col("_n").isNull() & whole, 1)).alias("unused_keys"))
