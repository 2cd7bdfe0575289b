"""Profiling and distribution summaries; charts are re-aimed as the tables behind them."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import product
from operator import add, mul

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.normal import norm_ppf
from tessera.operators.aggregate import attach_scalar
from tessera.operators.ranks import exact_quantiles, positions, present, quantile_columns, rank_values
from tessera.operators.relational import join_per_key
from tessera.session import checkpoint


def table_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): declared type, table rows and non-null values (NaN counts as a value)."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
        stacked = agg.select(
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                         F.col(f"_nn{i}").alias("non_null"))
                for i, c in enumerate(df.columns)])).alias("_c"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "_c.column_name", "_c.data_type",
                                    "rows", "_c.non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): missing count, any-missing flag and percent of the table's rows."""
    info = table_info(tables)
    missing = F.col("rows") - F.col("non_null")
    return info.select("table_name", "column_name", (missing > 0).alias("any_missing"), missing.alias("missing"),
                       F.try_divide(F.lit(100.0) * missing, F.col("rows")).alias("percent"))


DESCRIBE_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p10": 0.10, "p20": 0.20, "p50": 0.50,
                        "p80": 0.80, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def describe_numeric(df: DataFrame, value: str, percentiles: Mapping[str, float] = DESCRIBE_PERCENTILES,
                     by: Sequence[str] = ()) -> DataFrame:
    """Long-form describe: by..., statistic, value (count, mean, std, min, percentiles, max)."""
    x = F.col(value).cast("double")
    base = df.filter(present(df, value))
    moments = base.groupBy(*by).agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    m_long = moments.unpivot(list(by), ["count", "mean", "std", "min", "max"], "statistic", "value")
    names = {float(p): n for n, p in percentiles.items()}
    q = exact_quantiles(base, value, list(percentiles.values()), by)
    name_map = F.create_map(*[a for p, n in names.items() for a in (F.lit(p), F.lit(n))])
    q_long = q.select(*by, F.element_at(name_map, F.col("q")).alias("statistic"), F.col(value).alias("value"))
    return m_long.unionByName(q_long)


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and its frequency."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_p"))
    counts = (stacked.select("_p.column_name", "_p.v").filter(F.col("v").isNotNull())
              .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("f")))
    per = counts.groupBy("column_name").agg(
        F.sum("f").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("v", F.struct(-F.col("f"), F.col("v"))).alias("top"), F.max("f").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(per, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).alias("count"),
                    F.coalesce("distinct", F.lit(0)).alias("distinct"), "top",
                    F.coalesce("freq", F.lit(0)).alias("freq")))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct non-null keys, rows repeated exactly, and whether every row has its own key."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    both = attach_scalar(counts, distinct_rows)
    return both.select("rows", "distinct_ids", (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                       (F.col("rows") == F.col("distinct_ids")).alias("unique"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair (x, y), NULL for zero variance or n < 2.

    Tasks multiply matrices of values, around the columns' means, and of what is
    present; so each gives the sums of every pair over the rows where both are
    present, and only these sums are shuffled.
    """
    names, width = list(columns), len(columns)
    values = df.select(*(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"c{i}") for i, c in enumerate(names)))
    means = values.agg(*(F.avg(F.nanvl(f"c{i}", F.lit(None).cast("double"))).alias(f"c{i}") for i in range(width))).first()
    centre = np.array([m if m is not None and math.isfinite(m) else 0.0 for m in means])
    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), width, width))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1) - centre
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x, posinf=np.inf, neginf=-np.inf)
            total += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        pair = np.indices((width, width), np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*pair, *total.reshape(len(sums), -1))], ["i", "j", *sums])

    schema = ", ".join(["i int", "j int", *(f"{c} double" for c in sums)])
    s = values.mapInArrow(multiply, schema).groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in sums))
    spread = lambda a, b, ab: F.col(ab) - F.try_divide(F.col(a) * F.col(b), F.col("n"))
    vx, vy = spread("sx", "sx", "sxx"), spread("sy", "sy", "syy")
    # Equal values leave nothing but rounding errors.
    varies = (F.col("n") >= 2) & (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(spread("sx", "sy", "sxy"), F.sqrt(vx) * F.sqrt(vy)))))
    name = lambda c: F.element_at(F.array(*map(F.lit, names)), F.col(c) + 1)
    return s.select(name("i").alias("x"), name("j").alias("y"), F.when(varies, r).alias("r"))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from each group's min to max, left-closed, the max in the last bin.

    All bins 0..bins-1 are returned (zero-filled) with their edges.  A group
    whose values are all equal puts every row in bin 0.
    """
    x = F.col(value).cast("double")
    base = df.filter(present(df, value))
    rng = base.groupBy(*by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    idx = F.when(span > 0, F.least(F.floor((x - F.col("_lo")) * F.lit(bins) / span), F.lit(bins - 1))).otherwise(0)
    joined = join_per_key(base, rng, by) if by else attach_scalar(base, rng)
    counts = joined.groupBy(*by, idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (grid.join(counts, list(by) + ["bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * width).alias("lo"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("n", F.lit(0)).alias("n")))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """n, quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    base = df.filter(present(df, value))
    ranked = rank_values(base, value, by)
    q = exact_quantiles(base, value, [0.25, 0.5, 0.75], by, ranked)
    wide = q.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("q") == 0.25, F.col(value))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col(value))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col(value))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    wide = wide.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    x = F.col(value).cast("double")
    wide = checkpoint(wide)
    joined = join_per_key(ranked.values.select(*by, value, "ties"), wide.select(*by, "_lf", "_uf"), by)
    wh = joined.groupBy(*by).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("_lf")) | (x > F.col("_uf")), F.col("ties")).otherwise(0)).alias("outliers"))
    return wide.drop("_lf", "_uf").join(wh, list(by)).select(
        *by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


class _CellSums:
    """Sums of Gaussian kernels over many points, from a few sums for each cell of points.

    In units of the bandwidth, space is cut into cells half a unit wide.  Around
    its centre, a cell's kernels add up to a polynomial times one Gaussian, by
    the Hermite expansion of exp(-(u - t)^2 / 2), and sums of powers of t give
    the polynomial.  Leaving out terms of degree 9 and above changes the density
    by less than 5e-7 of one kernel's height, in one or two dimensions.
    """

    WIDTH, DEGREE = 0.5, 9

    def __init__(self, dimensions: int):
        self.names = [f"_c{d}" for d in range(dimensions)]
        self.powers = [p for p in product(range(self.DEGREE), repeat=dimensions) if sum(p) < self.DEGREE]

    def cells(self, df: DataFrame, at: Sequence[Column], by: Sequence[str]) -> DataFrame:
        """One row for each group and cell: by..., the centre and the polynomial's coefficients."""
        centre = [((F.floor(z / self.WIDTH) + 0.5) * self.WIDTH).alias(c) for z, c in zip(at, self.names)]
        near = df.select(*by, *centre, *(z.alias(f"_z{d}") for d, z in enumerate(at)))
        apart = [F.col(f"_z{d}") - F.col(c) for d, c in enumerate(self.names)]
        term = lambda p: reduce(mul, [t for t, k in zip(apart, p) for _ in range(k)], F.lit(1.0))
        sums = near.groupBy(*by, *self.names).agg(*(F.sum(term(p)).alias(f"_s{i}") for i, p in enumerate(self.powers)))
        hermite = [herme2poly([0] * k + [1]) / math.factorial(k) for k in range(self.DEGREE)]

        def coefficient(q: tuple[int, ...]) -> Column:
            weights = [(i, math.prod(hermite[k][j] for k, j in zip(p, q))) for i, p in enumerate(self.powers) if all(k >= j for k, j in zip(p, q))]
            return reduce(add, [F.col(f"_s{i}") * F.lit(float(w)) for i, w in weights if w])

        return sums.select(*by, *self.names, *(coefficient(q).alias(f"_a{i}") for i, q in enumerate(self.powers)))

    def value(self, at: Sequence[Column]) -> Column:
        """What a cell adds at a point, before division by the kernel's norm."""
        u = [z - F.col(c) for z, c in zip(at, self.names)]
        places = {q: F.col(f"_a{i}") for i, q in enumerate(self.powers)}

        def polynomial(start: tuple[int, ...]) -> Column:
            if start in places and len(start) == len(u):
                return places[start]
            parts = [polynomial((*start, k)) for k in range(self.DEGREE - sum(start))]
            return reduce(lambda total, part: total * u[len(start)] + part, reversed(parts))

        return polynomial(()) * F.exp(-0.5 * reduce(add, [x * x for x in u]))


def kde(df: DataFrame, value: str, by: Sequence[str], grid_by: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density on a grid, Scott's bandwidth h = s * n^(-1/5) per group.

    The grid runs from the minimum to the maximum of ``value`` over each
    ``grid_by`` group (a subset of ``by``).  Rows are summed up in cells half a
    bandwidth wide, and only the cells meet the grid (see ``_CellSums``).
    Groups with n < 2 or s = 0 produce no rows.
    """
    x = F.col(value).cast("double")
    base = df.filter(x.isNotNull() & ~F.isnan(x)).select(*by, x.alias("_x"))
    stats = base.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = stats.groupBy(*grid_by).agg(F.min("_lo").alias("_gmin"), F.max("_hi").alias("_gmax"))
    spread = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0))
    params = (spread.join(ranges, list(grid_by)) if grid_by else attach_scalar(spread, ranges)).select(
        *by, "_n", "_gmin", "_gmax", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"))
    sums = _CellSums(1)
    cells = sums.cells(join_per_key(base, params, by), [(F.col("_x") - F.col("_gmin")) / F.col("_h")], [*by, "_n", "_gmin", "_gmax", "_h"])
    step = (F.col("_gmax") - F.col("_gmin")) / F.lit(points - 1)
    met = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn(
        "g", F.when(F.col("point") == points - 1, F.col("_gmax")).otherwise(F.col("_gmin") + F.col("point") * step))
    height = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    total = F.sum(sums.value([(F.col("g") - F.col("_gmin")) / F.col("_h")]) / height)
    return met.groupBy(*by, "point", "g").agg(F.greatest(total, F.lit(0.0)).alias("density"))


def kde_2d(df: DataFrame, x: str, y: str, by: Sequence[str], points: int = 25) -> DataFrame:
    """Bivariate Gaussian kernel density on a points x points grid per group.

    The bandwidth matrix is Scott's factor n^(-1/6) squared times the sample
    covariance; the grid spans each group's range of x and y.  Rows are summed
    up in cells along the axes in which the kernel is round (see ``_CellSums``).
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    base = df.filter(xs.isNotNull() & ys.isNotNull() & ~F.isnan(xs) & ~F.isnan(ys)).select(*by, xs.alias("_x"), ys.alias("_y"))
    st = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.var_samp("_x").alias("_vx"), F.var_samp("_y").alias("_vy"),
        F.covar_samp("_x", "_y").alias("_cxy"),
        F.min("_x").alias("_x0"), F.max("_x").alias("_x1"), F.min("_y").alias("_y0"), F.max("_y").alias("_y1"))
    factor = F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 6.0))
    # Deviation of x, slope of y on x, and deviation of y around that line, all in the kernel.
    params = st.filter((F.col("_n") >= 3) & (F.col("_vx") * F.col("_vy") - F.col("_cxy") * F.col("_cxy") > 0)).select(
        *by, "_n", "_x0", "_x1", "_y0", "_y1", (F.col("_cxy") / F.col("_vx")).alias("_slope"), (factor * F.sqrt("_vx")).alias("_sx"),
        (factor * F.sqrt(F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx"))).alias("_sy"))

    def along(px: Column, py: Column) -> list[Column]:
        dx = px - F.col("_x0")
        return [dx / F.col("_sx"), (py - F.col("_y0") - F.col("_slope") * dx) / F.col("_sy")]

    sums = _CellSums(2)
    cells = sums.cells(join_per_key(base, params, by), along(F.col("_x"), F.col("_y")), params.columns)
    place = F.explode(F.sequence(F.lit(0), F.lit(points * points - 1)))
    met = cells.select("*", place.alias("_at")).withColumns({"ix": (F.col("_at") / points).cast("int"), "iy": F.pmod(F.col("_at"), F.lit(points))})
    met = met.withColumns({f"g{c}": F.col(f"_{c}0") + F.col(f"i{c}") * (F.col(f"_{c}1") - F.col(f"_{c}0")) / F.lit(points - 1) for c in "xy"})
    height = F.col("_n") * F.col("_sx") * F.col("_sy") * F.lit(2 * math.pi)
    total = F.sum(sums.value(along(F.col("gx"), F.col("gy"))) / height)
    return met.groupBy(*by, "ix", "iy", "gx", "gy").agg(F.greatest(total, F.lit(0.0)).alias("density"))


def bootstrap_mean_ci(df: DataFrame, value: str, by: Sequence[str], replicates: int = 1000, seed: int = 7,
                      level: float = 0.95, rows: str | None = None) -> DataFrame:
    """Group mean (``rate``) and number of rows (``n``) with a percentile bootstrap interval.

    Poisson bootstrap: each row would count Poisson(1) times in a replicate.  Rows
    with equal values are counted first, and one Poisson draw around their number
    stands for all of them, which has the same distribution.  So the work grows
    with distinct values, not with rows.  ``rows`` names the column with the
    number of rows if ``df`` is already counted.
    """
    def draws(n: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, k % 2**64]).poisson(c, replicates) for c, k in zip(n, key)])

    draw = F.pandas_udf(draws, "array<long>")
    base = df.filter(present(df, value)).groupBy(*by, F.col(value).cast("double").alias("_y"))
    counts = checkpoint(base.agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_c")))
    point = counts.groupBy(*by).agg(F.sum("_c").alias("n"), (F.sum(F.col("_c") * F.col("_y")) / F.sum("_c")).alias("rate"))
    drawn = counts.select(*by, "_y", F.posexplode(draw("_c", F.xxhash64(*by, "_y"))).alias("_r", "_w"))
    means = (drawn.groupBy(*by, "_r").agg(F.try_divide(F.sum(F.col("_w") * F.col("_y")), F.sum("_w")).alias("_m"))
             .filter(F.col("_m").isNotNull()))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = means.groupBy(*by).agg(F.percentile("_m", lo).alias("lower"), F.percentile("_m", hi).alias("upper"))
    return point.join(ci, list(by), "left").select(*by, "n", "rate",
                                                    F.least("lower", "rate").alias("lower"),
                                                    F.greatest("upper", "rate").alias("upper"))


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """n, mean, std, min, quartiles and max of every numeric column; null and NaN are left out.

    Columns are stacked per table, so each table is read once for the moments and
    once for the exact quartiles.  A column without values has n 0.
    """
    columns = {t: [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)] for t, df in tables.items()}
    by = ["table_name", "column_name"]
    stacked = [tables[t].select(F.lit(t).alias("table_name"), F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in names)))) for t, names in columns.items() if names]
    values = reduce(DataFrame.unionByName, stacked)
    values = values.filter(present(values, "value"))
    moments = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                      F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = quantile_columns(values, "value", {"q25": 0.25, "median": 0.5, "q75": 0.75}, by).drop("n")
    every = values.sparkSession.createDataFrame([(t, c) for t, names in columns.items() for c in names], "table_name string, column_name string")
    return every.join(moments, by, "left").join(quartiles, by, "left").select(
        *by, F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", "q25", "median", "q75", "max")


def pair_regression(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Least-squares line y = intercept + slope*x and r^2 per pair, over rows where both are present."""
    aggs, structs = [], []
    for k, (a, b) in enumerate(pairs):
        xa, yb = F.col(a).cast("double"), F.col(b).cast("double")
        both = xa.isNotNull() & yb.isNotNull()
        xx, yy = F.when(both, xa), F.when(both, yb)
        aggs += [F.count(xx).alias(f"n{k}"), F.covar_samp(xx, yy).alias(f"c{k}"), F.var_samp(xx).alias(f"vx{k}"),
                 F.var_samp(yy).alias(f"vy{k}"), F.avg(xx).alias(f"mx{k}"), F.avg(yy).alias(f"my{k}")]
    row = df.agg(*aggs)
    for k, (a, b) in enumerate(pairs):
        ok = F.col(f"vx{k}") > 0
        slope = F.when(ok, F.try_divide(F.col(f"c{k}"), F.col(f"vx{k}")))
        r2 = F.when(ok & (F.col(f"vy{k}") > 0),
                    F.try_divide(F.col(f"c{k}") * F.col(f"c{k}"), F.col(f"vx{k}") * F.col(f"vy{k}")))
        intercept = F.col(f"my{k}") - slope * F.col(f"mx{k}")
        structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n{k}").alias("n"),
                                slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")))
    return row.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def qq_points(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Sorted values against normal quantiles at i/(n+1), with the mean + std * quantile line."""
    base = df.filter(F.col(value).isNotNull())
    pos = positions(base, value, by)
    st = base.groupBy(*by).agg(F.avg(F.col(value).cast("double")).alias("_m"),
                               F.stddev_samp(F.col(value).cast("double")).alias("_s"))
    theo = norm_ppf(F.col("i") / (F.col("n") + 1))
    return (join_per_key(pos, st, by).select(*by, F.col("i").cast("long").alias("i"),
                                          F.col(value).cast("double").alias("sample"),
                                          theo.alias("theoretical"),
                                          (F.col("_m") + F.col("_s") * theo).alias("line")))


def sample_per_group(df: DataFrame, key: str, by: Sequence[str], n: int, seed: int = 11) -> DataFrame:
    """Up to n rows per group, chosen by a seeded hash of the key (repeatable, each row eligible).

    The row_number <= n filter lets Spark keep only the n best rows per group
    in each task before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def sigma_filter(df: DataFrame, value: str, k: float = 3.0) -> DataFrame:
    """Rows, mean, sample sd and how many rows lie within mean +- k sd (inclusive)."""
    x = F.col(value).cast("double")
    base = df.filter(x.isNotNull())
    st = base.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))
    joined = attach_scalar(base.select(x.alias("_x")), st)
    within = (F.col("_x") >= F.col("mean") - k * F.col("sd")) & (F.col("_x") <= F.col("mean") + k * F.col("sd"))
    cnt = joined.agg(F.count(F.when(within, 1)).alias("n_within"))
    return attach_scalar(st, cnt).select("n", "mean", "sd", "n_within", (F.col("n") - F.col("n_within")).alias("n_outside"))

