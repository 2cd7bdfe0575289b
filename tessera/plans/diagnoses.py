"""Feature selection on the wide diagnostic table (30 non-negative measurements, label B/M).

Per-feature work is done in long form (one row per record and feature) so a
single aggregation covers all 30 features; model-based selection grows its
forests together on rows binned once.  Only bounded results (30 x 30
correlations, importances, eigenvalues) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import RDD
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregate import attach_scalar
from tessera.operators.evaluation import consecutive_folds, holdout_split
from tessera.operators.features import mean_normalize
from tessera.operators.forests import ForestPlan, accuracies, binned_rows, grow_forests
from tessera.operators.models import assemble, forest_classifier
from tessera.operators.profile import box_stats, correlation_matrix, kde, kde_2d, pair_regression, sample_per_group
from tessera.session import checkpoint
from tessera.sources.tables import DIAGNOSIS_FEATURES, read_table

FEATURES = DIAGNOSIS_FEATURES
SPLIT_SEED = 42
PRUNE_THRESHOLD = 0.9
PAIRS = [("radius_worst", "perimeter_worst"), ("concavity_worst", "concave_points_worst"),
         ("area_mean", "radius_mean"), ("texture_mean", "smoothness_mean")]
FOREST_DEPTH = 6
RFE_TREES, RFE_CV_TREES = 20, 10
FOLDS, TEST = range(5), 5


def diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "diagnoses")


def diagnosis_class_counts(spark: SparkSession, root: str) -> DataFrame:
    d = diagnoses(spark, root).filter(F.col("diagnosis").isNotNull())
    counts = d.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


DIAGNOSIS_CLASS_COUNTS_SQL = """
SELECT diagnosis, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM diagnoses WHERE diagnosis IS NOT NULL GROUP BY diagnosis
"""


def feature_long(d: DataFrame) -> DataFrame:
    """z = (x - mean) / sample sd per feature over its non-null values, in long form."""
    st = d.agg(*[F.avg(c).alias(f"_mu_{c}") for c in FEATURES], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in FEATURES])
    j = attach_scalar(d.select("id", "diagnosis", *FEATURES), st)
    zs = [F.struct(F.lit(c).alias("feature"),
                   F.when(F.col(f"_sd_{c}") != 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias("z"))
          for c in FEATURES]
    return j.select("id", "diagnosis", F.explode(F.array(*zs)).alias("_f")).select("id", "diagnosis", "_f.feature", "_f.z")


def diagnosis_feature_long(spark: SparkSession, root: str) -> DataFrame:
    return feature_long(diagnoses(spark, root))


DIAGNOSIS_FEATURE_LONG_SQL = " UNION ALL ".join(
    f"SELECT id, diagnosis, '{c}' AS feature, ({c} - avg({c}) OVER ()) / nullif(stddev_samp({c}) OVER (), 0) AS z "
    f"FROM diagnoses" for c in FEATURES)


def diagnosis_density(spark: SparkSession, root: str) -> DataFrame:
    long = feature_long(diagnoses(spark, root)).filter(F.col("z").isNotNull())
    return kde(long, "z", ["feature", "diagnosis"], ["feature"], points=100)


def diagnosis_box_stats(spark: SparkSession, root: str) -> DataFrame:
    long = feature_long(diagnoses(spark, root)).filter(F.col("z").isNotNull())
    return box_stats(long, "z", ["feature", "diagnosis"])


DIAGNOSIS_BOX_STATS_SQL = f"""
WITH l AS ({DIAGNOSIS_FEATURE_LONG_SQL}),
z AS (SELECT * FROM l WHERE z IS NOT NULL),
q AS (SELECT feature, diagnosis, count(*) AS n, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median,
             quantile_cont(z, 0.75) AS q3 FROM z GROUP BY ALL)
SELECT q.feature, q.diagnosis, q.n, q.q1, q.median, q.q3,
       min(z.z) FILTER (WHERE z.z >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(z.z) FILTER (WHERE z.z <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE z.z < q.q1 - 1.5 * (q.q3 - q.q1) OR z.z > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN z ON q.feature = z.feature AND q.diagnosis IS NOT DISTINCT FROM z.diagnosis
GROUP BY q.feature, q.diagnosis, q.n, q.q1, q.median, q.q3
"""


def diagnosis_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(diagnoses(spark, root), FEATURES)


def prune_correlated(corr: DataFrame, columns, threshold: float = PRUNE_THRESHOLD) -> list[tuple]:
    """Walk the columns in order; keep one unless |r| > threshold with an already kept column.

    Works on the bounded correlation table (columns squared rows).
    """
    r = {(row["x"], row["y"]): row["r"] for row in corr.collect()}
    kept: list[str] = []
    out = []
    for pos, c in enumerate(columns, start=1):
        hit = next((k for k in kept if r.get((c, k)) is not None and abs(r[(c, k)]) > threshold), None)
        if hit is None:
            kept.append(c)
        out.append((c, pos, hit is None, hit))
    return out


def diagnosis_prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    rows = prune_correlated(correlation_matrix(diagnoses(spark, root), FEATURES), FEATURES)
    return spark.createDataFrame(rows, "feature string, position int, kept boolean, dropped_for string")


def chi2_scores(d: DataFrame) -> DataFrame:
    """chi2 of per-class sums of each non-negative feature; rank 1 = largest (ties by name)."""
    lab = d.filter(F.col("diagnosis").isNotNull())
    long = lab.select("diagnosis", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(0.0)).alias("v")) for c in FEATURES])).alias("_f")
    ).select("diagnosis", "_f.feature", "_f.v")
    sums = long.groupBy("feature", "diagnosis").agg(F.sum("v").alias("O"), F.count(F.lit(1)).alias("nc"),
                                                   F.min("v").alias("_min"))
    wf = Window.partitionBy("feature")
    e = (sums.withColumn("T", F.sum("O").over(wf)).withColumn("N", F.sum("nc").over(wf))
         .withColumn("fmin", F.min("_min").over(wf))
         .withColumn("E", F.col("T") * F.col("nc") / F.col("N")))
    chi = (e.filter(F.col("fmin") >= 0).groupBy("feature")
           .agg(F.sum(F.try_divide(F.pow(F.col("O") - F.col("E"), 2), F.col("E"))).alias("chi2")))
    w = Window.orderBy(F.desc("chi2"), F.asc("feature"))
    return (chi.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("selected", F.col("rank") <= 5))


def diagnosis_chi2_top5(spark: SparkSession, root: str) -> DataFrame:
    return chi2_scores(diagnoses(spark, root))


DIAGNOSIS_CHI2_TOP5_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT diagnosis, '{c}' AS feature, coalesce({c}, 0) AS v FROM diagnoses WHERE diagnosis IS NOT NULL"
    for c in FEATURES) + """),
s AS (SELECT feature, diagnosis, sum(v) AS o, count(*) AS nc FROM l GROUP BY ALL),
e AS (SELECT *, sum(o) OVER (PARTITION BY feature) * nc / sum(nc) OVER (PARTITION BY feature) AS ex FROM s),
c AS (SELECT feature, sum((o - ex) * (o - ex) / ex) AS chi2 FROM e GROUP BY feature)
SELECT feature, chi2, CAST(row_number() OVER (ORDER BY chi2 DESC, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY chi2 DESC, feature) <= 5 AS selected
FROM c
"""


def diagnosis_pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratios of the principal components of the mean-normalized features."""
    d = diagnoses(spark, root)
    complete = d.dropna(subset=FEATURES)
    normed = assemble(mean_normalize(complete, FEATURES), FEATURES)
    model = PCA(k=len(FEATURES), inputCol="features", outputCol="pc").fit(normed)
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    total = sum(ratios) or 1.0
    rows, cum = [], 0.0
    for i, v in enumerate(sorted(ratios, reverse=True), start=1):
        cum += v / total
        rows.append((i, v / total, cum))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def diagnosis_pair_regression(spark: SparkSession, root: str) -> DataFrame:
    return pair_regression(diagnoses(spark, root), PAIRS)


DIAGNOSIS_PAIR_REGRESSION_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
        CASE WHEN var_samp({x}) > 0 THEN covar_samp({x}, {y}) / var_samp({x}) END AS slope,
        avg({y}) - CASE WHEN var_samp({x}) > 0 THEN covar_samp({x}, {y}) / var_samp({x}) END * avg({x}) AS intercept,
        CASE WHEN var_samp({x}) > 0 AND var_samp({y}) > 0 THEN power(corr({x}, {y}), 2) END AS r2
        FROM diagnoses WHERE {x} IS NOT NULL AND {y} IS NOT NULL""" for x, y in PAIRS)


def diagnosis_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """Bivariate Gaussian kernel density of each listed feature pair per class on a 25 x 25 grid."""
    d = diagnoses(spark, root).filter(F.col("diagnosis").isNotNull())
    parts = []
    for x, y in PAIRS:
        k = kde_2d(d, x, y, ["diagnosis"], points=25)
        parts.append(k.select(F.lit(x).alias("x"), F.lit(y).alias("y"), "diagnosis", "ix", "iy", "gx", "gy", "density"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnosis_sample_points(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    d = diagnoses(spark, root).filter(F.col("diagnosis").isNotNull())
    s = sample_per_group(d, "id", ["diagnosis"], n)
    feats = F.create_map(*[a for c in FEATURES for a in (F.lit(c), F.col(c))])
    return s.select("id", "diagnosis", feats.alias("features"))


def split_table(d: DataFrame) -> DataFrame:
    return holdout_split(d, "id", 0.7, SPLIT_SEED)


def diagnosis_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return split_table(diagnoses(spark, root)).select("id", "split")


def fold_table(d: DataFrame) -> DataFrame:
    return consecutive_folds(d.filter(F.col("diagnosis").isNotNull()), ["id"], 5, ["diagnosis"])


def diagnosis_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return fold_table(diagnoses(spark, root)).select("id", "diagnosis", "fold")


DIAGNOSIS_STRATIFIED_FOLDS_SQL = """
WITH r AS (SELECT id, diagnosis, row_number() OVER (PARTITION BY diagnosis ORDER BY id) - 1 AS p,
                  count(*) OVER (PARTITION BY diagnosis) AS m FROM diagnoses WHERE diagnosis IS NOT NULL),
q AS (SELECT *, m // 5 AS q, m % 5 AS rem FROM r)
SELECT id, diagnosis,
       CAST(CASE WHEN p < rem * (q + 1) THEN p // (q + 1) ELSE rem + (p - rem * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM q
"""


# ---- models -------------------------------------------------------------------------


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with split, fold (labelled rows only), label M = 1, nulls as 0; cached."""
    d = diagnoses(spark, root).filter(F.col("diagnosis").isin("B", "M")).fillna(0.0, subset=FEATURES)
    d = split_table(d)
    folds = fold_table(d).select("id", "fold")
    d = d.join(folds, "id", "left").withColumn("label", (F.col("diagnosis") == "M").cast("double"))
    return checkpoint(d.select("id", "diagnosis", "label", "split", "fold", *FEATURES))


def _forest(trees: int = 30, seed: int = 7):
    return forest_classifier(trees=trees, seed=seed, depth=FOREST_DEPTH)


def _fit(train: DataFrame, feats, trees: int = 30, seed: int = 7):
    return _forest(trees, seed).fit(assemble(train, feats))


def _selection_rows(data: DataFrame) -> RDD:
    """Rows for forests that compare features: parts 0 to 4 are the folds of the train rows, ``TEST`` the test rows."""
    return binned_rows(data, FEATURES, "id", F.when(F.col("split") == "train", F.col("fold")).otherwise(TEST))


def eliminate(rows: RDD, learn: Sequence[Sequence[int]], trees: Sequence[int], score: Sequence[int], stop: int = 1) -> list[tuple[list[str], dict[int, float]]]:
    """Recursive eliminations side by side: fit, drop the least important feature, repeat until ``stop`` remain.

    Each learns from some parts of the rows, with forests of so many ``trees``, and
    is scored on another part.  Returns (elimination order, {size: accuracy}) for each.
    """
    current = [list(range(len(FEATURES))) for _ in learn]
    found = [([], {}) for _ in learn]
    while True:
        forests = grow_forests(rows, [ForestPlan(tuple(c), p, t, 7) for c, p, t in zip(current, learn, trees)], FOREST_DEPTH)
        for c, (_, scores), accuracy in zip(current, found, accuracies(rows, forests, score)):
            scores[len(c)] = accuracy
        if len(current[0]) <= stop:
            return found
        for c, (order, _), forest in zip(current, found, forests):
            worst = min(c, key=lambda i: (forest.importances[i], -i))
            c.remove(worst)
            order.append(FEATURES[worst])


def diagnosis_rfe(spark: SparkSession, root: str) -> DataFrame:
    rows = _selection_rows(_labelled(spark, root))
    [(order, _)] = eliminate(rows, [FOLDS], [RFE_TREES], [TEST], stop=5)
    rows.unpersist()
    at = {f: i + 1 for i, f in enumerate(order)}
    return spark.createDataFrame([(f, at.get(f), f not in at) for f in FEATURES], "feature string, eliminated_at int, selected boolean")


def _without(fold: int) -> list[int]:
    return [f for f in FOLDS if f != fold]


def _mean_scores(folds: Sequence[tuple[list[str], dict[int, float]]]) -> tuple[dict[int, float], int]:
    """Mean accuracy over the folds for each number of features, and the best number (ties: fewer features)."""
    mean = {k: sum(scores[k] for _, scores in folds) / len(folds) for k in range(1, len(FEATURES) + 1)}
    return mean, max(mean, key=lambda k: (mean[k], -k))


def diagnosis_rfe_cv(spark: SparkSession, root: str) -> DataFrame:
    rows = _selection_rows(_labelled(spark, root))
    mean, best = _mean_scores(eliminate(rows, [_without(f) for f in FOLDS], [RFE_CV_TREES] * len(FOLDS), FOLDS))
    rows.unpersist()
    return spark.createDataFrame([(k, mean[k], k == best) for k in sorted(mean)], "n_features int, mean_accuracy double, best boolean")


def diagnosis_forest_importance(spark: SparkSession, root: str) -> DataFrame:
    data = _labelled(spark, root)
    model = _fit(data.filter(F.col("split") == "train"), FEATURES, trees=50)
    imp = model.featureImportances.toArray()
    per_tree = [t.featureImportances.toArray() for t in model.trees]
    rows = []
    for i, f in enumerate(FEATURES):
        vals = [float(t[i]) for t in per_tree]
        mu = sum(vals) / len(vals)
        rows.append((f, float(imp[i]), math.sqrt(sum((v - mu) ** 2 for v in vals) / len(vals))))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    return spark.createDataFrame([(f, i, s, rank[f]) for f, i, s in rows],
                                 "feature string, importance double, spread double, rank int")


def _pruned(spark: SparkSession, root: str) -> list[str]:
    rows = prune_correlated(correlation_matrix(diagnoses(spark, root), FEATURES), FEATURES)
    return [f for f, _, kept, _ in rows if kept]


def _forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test rows as a forest of the uncorrelated features sees them: diagnosis, prediction and the probability of M."""
    data, feats = _labelled(spark, root), _pruned(spark, root)
    model = _fit(data.filter(F.col("split") == "train"), feats, trees=100)
    return model.transform(assemble(data.filter(F.col("split") == "test"), feats)).select(
        "diagnosis", "prediction", vector_to_array("probability")[1].alias("score"))


def diagnosis_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    pred = _forest_scores(spark, root).select("diagnosis", F.when(F.col("prediction") == 1, "M").otherwise("B").alias("predicted"))
    grid = spark.createDataFrame([(a, p) for a in "BM" for p in "BM"], "actual string, predicted string")
    counts = pred.groupBy(F.col("diagnosis").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = F.broadcast(grid).join(counts, ["actual", "predicted"], "left").fillna(0, subset=["n"])
    acc = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).over(Window.partitionBy()) / \
        F.sum("n").over(Window.partitionBy())
    return cells.withColumn("accuracy", acc.cast("double"))


def threshold_report(scores: DataFrame, step: int = 5) -> DataFrame:
    """Cases found and missed and false alarms if rows with a score of at least each threshold are called M.

    ``scores`` has diagnosis (B or M) and score.  Each row is counted at the
    highest threshold it reaches; sums over the 21 counts give all thresholds.
    """
    percents = F.sequence(F.lit(0), F.lit(100), F.lit(step))
    reached = F.array_max(F.filter(percents, lambda p: F.col("score") >= p / 100))
    counts = scores.groupBy(reached.alias("reached")).agg(*(F.count(F.when(F.col("diagnosis") == c, 1)).alias(c) for c in "MB"))
    none = scores.sparkSession.range(1).select(F.lit(0).alias("reached"), F.lit(0).alias("M"), F.lit(0).alias("B"))
    met = counts.unionByName(none).withColumn("threshold_percent", F.explode(percents))
    at = F.coalesce(F.col("reached") >= F.col("threshold_percent"), F.lit(False))
    total = lambda c, called: F.coalesce(F.sum(F.when(at if called else ~at, F.col(c))), F.lit(0)).cast("long")
    found = met.groupBy("threshold_percent").agg(
        total("M", True).alias("found_m"), total("M", False).alias("missed_m"), total("B", True).alias("false_m"), total("B", False).alias("cleared_b"))
    share = lambda a, b: F.try_divide(F.col(a), F.col(a) + F.col(b))
    return found.select("*", share("found_m", "missed_m").alias("sensitivity"), share("cleared_b", "false_m").alias("specificity"))


def diagnosis_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """What the diagnosis forest finds, misses and wrongly reports on test rows at thresholds from 0 to 100%."""
    return threshold_report(_forest_scores(spark, root))


def diagnosis_selection_comparison(spark: SparkSession, root: str) -> DataFrame:
    rows = _selection_rows(_labelled(spark, root))
    chi = [r["feature"] for r in chi2_scores(diagnoses(spark, root)).filter("selected").collect()]
    (order, _), *folds = eliminate(rows, [FOLDS, *map(_without, FOLDS)], [RFE_TREES, *[RFE_CV_TREES] * len(FOLDS)], [TEST, *FOLDS])
    survivors = [f for f in FEATURES if f not in order] + list(reversed(order))
    sets = {"pruned": _pruned(spark, root), "chi2": chi, "rfe": survivors[:5], "rfe_cv": survivors[:_mean_scores(folds)[1]],
            "all": FEATURES}
    forests = grow_forests(rows, [ForestPlan(tuple(map(FEATURES.index, names)), FOLDS, 100, 7) for names in sets.values()], FOREST_DEPTH)
    scores = accuracies(rows, forests, [TEST] * len(sets))
    rows.unpersist()
    return spark.createDataFrame([(name, len(sets[name]), score) for name, score in zip(sets, scores)], "method string, n_features int, accuracy double")


def diagnosis_feature_study(spark: SparkSession, root: str) -> DataFrame:
    """End to end per feature: profile, standardization check, pruning, chi-squared and importance ranks.

    The PCA step contributes the number of components needed for 95% of the
    variance, repeated on every row.
    """
    d = diagnoses(spark, root)
    prof = d.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in FEATURES]))
                    .alias("_f")).select("_f.feature", "_f.v").groupBy("feature").agg(
        F.count("v").alias("non_null"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    z = feature_long(d).groupBy("feature").agg(F.avg("z").alias("z_mean"), F.stddev_samp("z").alias("z_std"))
    pr = spark.createDataFrame(prune_correlated(correlation_matrix(d, FEATURES), FEATURES),
                               "feature string, position int, kept boolean, dropped_for string")
    chi = chi2_scores(d).select("feature", "chi2", F.col("rank").alias("chi2_rank"))
    imp = diagnosis_forest_importance(spark, root).select("feature", "importance", F.col("rank").alias("importance_rank"))
    pca = diagnosis_pca_variance(spark, root)
    n95 = pca.filter(F.col("cumulative") >= 0.95).agg(F.min("component").alias("components_for_95pct"))
    out = (pr.join(prof, "feature").join(z, "feature").join(chi, "feature", "left").join(imp, "feature", "left"))
    return attach_scalar(out, n95).orderBy("position")


DIAGNOSIS_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
    f"{'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM diagnoses WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in FEATURES for b in FEATURES)
