"""Exact ranks and quantiles without holding a group in one task.

Rank-based statistics (midranks, medians, quartiles, order statistics) need
each value's position in its group.  A window ordered over a whole group
would send every row of that group to one task, and a hot group may hold a
third of all rows.  Instead:

1. rows are reduced to one row per distinct (group, value) with its tie count
   (partial aggregation runs before the shuffle);
2. the distinct values of all groups are dealt to range buckets, whose number
   grows with them and whose edges Spark samples from the values themselves;
3. a window inside each (group, bucket) counts the rows before each value, and
   the result is materialised, so every later read sees the same buckets;
4. a small window over (group, bucket) totals gives each bucket's offset.

Every step is exact; the edges only decide how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint

ALL = "_all"


@dataclass
class Ranked:
    """Distinct values with positions, plus the per-bucket offsets table."""

    values: DataFrame  # by..., value, ties, start, n, _bucket
    offsets: DataFrame  # by..., _bucket, _off, _bt, n
    by: list[str]
    value: str


def present(df: DataFrame, value: str) -> Column:
    """True where ``value`` holds a number or value: not NULL and, for floating types, not NaN."""
    cond = F.col(value).isNotNull()
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(F.col(value))
    return cond


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    by = list(by)
    if not by:
        return df.withColumn(ALL, F.lit(0)), [ALL]
    return df, by


def rank_values(df: DataFrame, value: str, by: Sequence[str] = (), bucket_values: int = 250_000) -> Ranked:
    """Position every distinct non-null value of ``value`` within its group.

    Rows whose group keys are NULL belong to no group and are left out, as in
    grouped statistics that drop missing keys.  A bucket holds about
    ``bucket_values`` distinct values and is the work of one task.
    """
    df, keys = _keys(df, by)
    # NaN is not NULL in Spark and sorts above every number; it counts as missing here.
    grouped = df.filter(reduce(and_, [F.col(k).isNotNull() for k in keys], present(df, value)))
    counts = grouped.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("ties")).persist()
    buckets = 1 + counts.count() // bucket_values
    ranged = counts.repartitionByRange(buckets, *keys, value).withColumn("_bucket", F.spark_partition_id())
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = checkpoint(ranged.withColumn("_before", F.coalesce(F.sum("ties").over(w_in), F.lit(0))))
    counts.unpersist()
    totals = placed.groupBy(*keys, "_bucket").agg(F.sum("ties").alias("_bt"))
    w_run = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("_off", F.coalesce(F.sum("_bt").over(w_run), F.lit(0)))
               .withColumn("n", F.sum("_bt").over(Window.partitionBy(*keys))))
    values = (placed.join(offsets.select(*keys, "_bucket", "_off", "n"), keys + ["_bucket"])
              .withColumn("start", F.col("_off") + F.col("_before")).drop("_off", "_before"))
    return Ranked(values=values, offsets=offsets, by=keys, value=value)


def _strip(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.drop(ALL) if not list(by) else df


def midranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct value: ties, midrank (average of the 1-based ranks it occupies), n."""
    r = rank_values(df, value, by)
    out = r.values.select(*r.by, value, "ties", "n",
                          (F.col("start") + (F.col("ties") + 1) / 2.0).alias("midrank"), "start")
    return _strip(out, by)


def order_statistics(r: Ranked, positions: DataFrame) -> DataFrame:
    """Values at 0-based positions ``_k`` (columns by..., _k, plus any extras) of each group."""
    keys = r.by
    located = (positions.join(r.offsets.select(*keys, "_bucket", "_off", "_bt"), keys)
               .filter((F.col("_k") >= F.col("_off")) & (F.col("_k") < F.col("_off") + F.col("_bt")))
               .drop("_off", "_bt"))
    vals = r.values.select(*keys, "_bucket", r.value, "start", "ties")
    hit = (located.join(vals, keys + ["_bucket"])
           .filter((F.col("_k") >= F.col("start")) & (F.col("_k") < F.col("start") + F.col("ties")))
           .drop("start", "ties", "_bucket"))
    return hit


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    ranked: Ranked | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position q*(n-1)), one row per group and q.

    Columns: by..., q, n, <value> (the quantile, as double).
    """
    r = ranked or rank_values(df, value, by)
    keys = r.by
    sizes = r.offsets.groupBy(*keys).agg(F.max("n").alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    pos = (sizes.select(*keys, "n", F.explode(qs).alias("q"))
           .withColumn("_h", F.col("q") * (F.col("n") - 1))
           .withColumn("_lo", F.floor("_h").cast("long"))
           .withColumn("_hi", F.least(F.ceil("_h").cast("long"), F.col("n") - 1))
           .withColumn("_frac", F.col("_h") - F.col("_lo")))
    ends = pos.select(*keys, "q", "n", "_frac",
                      F.explode(F.array(
                          F.struct(F.lit("lo").alias("_end"), F.col("_lo").alias("_k")),
                          F.struct(F.lit("hi").alias("_end"), F.col("_hi").alias("_k")))).alias("_e"))
    ends = ends.select(*keys, "q", "n", "_frac", "_e._end", "_e._k")
    hit = order_statistics(r, ends)
    wide = hit.groupBy(*keys, "q", "n", "_frac").agg(
        F.max(F.when(F.col("_end") == "lo", F.col(value).cast("double"))).alias("_vlo"),
        F.max(F.when(F.col("_end") == "hi", F.col(value).cast("double"))).alias("_vhi"))
    out = wide.select(*keys, "q", "n",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(value))
    return _strip(out, by)


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles as named columns, one row per group: by..., n, <name>..."""
    q = exact_quantiles(df, value, list(probs.values()), by)
    keys = list(by) or []
    aggs = [F.max(F.when(F.abs(F.col("q") - F.lit(float(p))) < 1e-12, F.col(value))).alias(name)
            for name, p in probs.items()]
    if keys:
        return q.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
    return q.agg(F.max("n").alias("n"), *aggs)


def positions(df: DataFrame, value: str, by: Sequence[str] = (), chunk: int = 1 << 20) -> DataFrame:
    """Every row's 1-based position ``i`` among the sorted values of its group (ties in any order).

    A value repeated c times yields positions start+1 .. start+c.  Long runs of
    one value are cut into chunks that are spread over tasks before they are
    expanded, so a hot value does not expand inside a single task.
    Columns: by..., value, i, n.
    """
    r = rank_values(df, value, by)
    keys = r.by
    v = r.values.select(*keys, value, "start", "ties", "n")
    chunks = (v.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("ties") - 1) / chunk).cast("long"))))
              .repartition(*keys, value, "_c"))
    first = F.col("start") + F.col("_c") * chunk + 1
    last = F.least(F.col("start") + F.col("ties"), first + chunk - 1)
    out = chunks.select(*keys, value, "n", F.explode(F.sequence(first, last)).alias("i"))
    return _strip(out, by)
