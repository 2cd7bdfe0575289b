"""Grouped aggregation and reshaping: rates, summaries, counts, crosstabs, melt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranks import present, quantile_columns
from tessera.session import checkpoint


def level_text(c: Column | str) -> Column:
    """A level shown as text; integral numbers carry no decimals."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def target_rate(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Rows and mean outcome per group (NULL keys left out)."""
    keep = df
    for k in by:
        keep = keep.filter(F.col(k).isNotNull())
    return keep.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("rate"))


def rates_by_feature(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Outcome rate per level of several features at once: feature, level, n, rate.

    The features are stacked into (feature, level) pairs in one projection so a
    single aggregation covers all of them.
    """
    stacked = df.select(
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), level_text(f).alias("level")) for f in features])).alias("_p"),
    ).select("_p.feature", "_p.level", "_y").filter(F.col("level").isNotNull())
    return stacked.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("rate"))


def group_summary(df: DataFrame, by: Sequence[str], value: str, with_median: bool = True) -> DataFrame:
    """n, mean, sample std (NULL below two rows), max and the interpolated median per group."""
    base = df.filter(present(df, value))
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("std"),
        F.max(value).alias("max"),
    )
    if not with_median:
        return stats
    med = quantile_columns(base, value, {"median": 0.5}, by).drop("n")
    return stats.join(med, list(by), "left") if by else attach_scalar(stats, med)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts per (column, value) for several columns in one aggregation."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), level_text(c).alias("value")) for c in columns])).alias("_p"))
    return (stacked.select("_p.column_name", "_p.value").filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def crosstab(df: DataFrame, row: str, column: str, levels: Sequence) -> DataFrame:
    """Zero-filled contingency counts, one column per listed level of ``column``."""
    base = df.filter(F.col(row).isNotNull() & F.col(column).isNotNull())
    return (base.groupBy(row).pivot(column, list(levels)).agg(F.count(F.lit(1))).fillna(0, subset=[str(v) for v in levels]))


def crosstab_margins(df: DataFrame, row: str, column: str, total: str = "All") -> DataFrame:
    """Long-form zero-filled contingency counts with ``All`` margins on both sides.

    One cube counts cells and margins, so the table may have any number of
    levels.  Levels are shown as text; rows where either is NULL are left out.
    """
    base = df.select(F.col(row).cast("string").alias(row), F.col(column).cast("string").alias(column)).dropna()
    label = lambda c: F.coalesce(F.col(c), F.lit(total)).alias(c)
    cells = checkpoint(base.cube(row, column).agg(F.count(F.lit(1)).alias("n")).select(label(row), label(column), "n").where("n > 0"))
    levels = cells.filter(F.col(row) == total).agg(F.collect_list(column).alias("_levels"))
    grid = attach_scalar(cells.filter(F.col(column) == total).select(row), levels).select(row, F.explode("_levels").alias(column))
    return grid.join(cells, [row, column], "left").select(row, column, F.coalesce("n", F.lit(0)).alias("n"))


def with_margin_shares(cells: DataFrame, row: str, column: str, total: str = "All") -> DataFrame:
    """Shares of the grand total, of the row's total and of the column's total (cells are few)."""
    n = F.col("n").cast("double")
    row_tot = F.max(F.when(F.col(column) == total, n)).over(Window.partitionBy(row))
    col_tot = F.max(F.when(F.col(row) == total, n)).over(Window.partitionBy(column))
    grand = F.max(F.when((F.col(row) == total) & (F.col(column) == total), n)).over(Window.partitionBy())
    return cells.select(row, column,
                        F.try_divide(n, grand).alias("share_all"),
                        F.try_divide(n, row_tot).alias("share_row"),
                        F.try_divide(n, col_tot).alias("share_col"))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row result to every row (broadcast on a constant key)."""
    return (df.withColumn("_one", F.lit(0))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one"))


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column."""
    return df.unpivot(list(ids), list(columns), name, value)


def period_rollup(df: DataFrame, keys: Sequence[str], period: str, sums: Sequence[str] = (), means: Sequence[str] = ()) -> DataFrame:
    aggs = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    return df.groupBy(*keys, period).agg(*aggs, F.count(F.lit(1)).alias("records"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by ``order`` with their 1-based rank (a top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(w).cast("int"))
