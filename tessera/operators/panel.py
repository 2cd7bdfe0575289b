"""Monthly panels: completion with zero months, carried prices and fixed-length windows.

All windows here are partitioned by a shop-item pair (or a request) and
ordered by month, so a partition never holds more rows than months, however
hot the shop or item is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_panel(totals: DataFrame, keys: Sequence[str], period: str, last: int,
                   fill_zero: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Every period from each key's first observed period through ``last``.

    A key first seen after ``last`` has no rows.  Only observed keys are completed, never the product of all keys and
    periods.  Listed ``fill_zero`` columns become 0 in added periods; ``keep``
    columns stay NULL there; ``observed`` marks the periods with records.
    """
    months = F.col(period)
    following = F.coalesce(F.lead(months).over(Window.partitionBy(*keys).orderBy(period)), F.lit(last + 1))
    # Each observed period brings the empty ones up to the next, so nothing is joined.
    gap = F.greatest(F.least(following, F.lit(last + 1)) - months - 1, F.lit(0))
    rows = totals.where(months <= last).select(*keys, period, *fill_zero, *keep, gap.alias("_gap")).select("*", F.explode(F.sequence(F.lit(0), F.col("_gap"))).alias("_step"))
    observed = F.col("_step") == 0
    return rows.select(*keys, (months + F.col("_step")).cast("int").alias(period),
                       *[F.when(observed, F.coalesce(F.col(c), F.lit(0.0))).otherwise(0.0).alias(c) for c in fill_zero],
                       *[F.when(observed, F.col(c)).alias(c) for c in keep], observed.alias("observed"))


def carry_forward(df: DataFrame, keys: Sequence[str], period: str, value: str, out: str) -> DataFrame:
    """The latest non-null ``value`` of the same keys at or before each period."""
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def dense_codes(values: DataFrame, kind: str, value: str) -> DataFrame:
    """Codes 0..k-1 for distinct values in ascending numeric order.

    Codes are positions among the distinct values, computed with the bucketed
    ranking so no single task orders the whole value list.
    """
    from tessera.operators.ranks import rank_values

    distinct = values.select(F.col(value).alias("value")).filter(F.col("value").isNotNull()).distinct()
    r = rank_values(distinct, "value")
    return r.values.select(F.lit(kind).alias("kind"), F.col("value").cast("long").alias("value"),
                           F.col("start").cast("int").alias("code"))
