"""Passenger survival: profiling, the eight model features and a classifier comparison.

Imputation and band statistics are fitted on the labelled passengers only and
applied to everyone, so scoring rows never leak into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import band, map_values, name_title
from tessera.operators.aggregate import rates_by_feature
from tessera.operators.classifiers import batch_linear_classifier, gaussian_nb, knn_vote, linear_predict
from tessera.operators.evaluation import hash_unit
from tessera.operators.features import (equal_width_bands, fill_from_groups, fill_scalar, group_medians,
                                        most_frequent, quantile_bands, random_fourier, scalar_median)
from tessera.operators.models import assemble, forest_classifier, linear_svm, logistic_l2, tree_classifier
from tessera.operators.profile import bootstrap_mean_ci, describe_text, histogram
from tessera.session import checkpoint, new_run_dir
from tessera.sources.sinks import write_predictions, write_table
from tessera.sources.tables import read_table
from tessera.sources.validation import split_valid

# Title recoding: spelling variants to their common form, then rare titles to 'Rare'.
TITLE_VARIANTS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer", "Dona"]
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}
SEX_CODES = {"female": 1, "male": 0}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
AGE_EDGES = [16, 32, 48, 64]
FARE_EDGES = [7.91, 14.454, 31]
FEATURES = ["sex", "Pclass", "age_band", "fare_band", "port", "title", "is_alone", "age_class"]
def is_labelled():
    return F.col("Survived").isNotNull()


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def validate_passengers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    checks = [
        ("missing passenger id", F.col("PassengerId").isNotNull()),
        ("survived not 0/1", F.col("Survived").isNull() | F.col("Survived").isin(0, 1)),
        ("class not 1-3", F.col("Pclass").isin(1, 2, 3)),
        ("sex not female/male", F.col("Sex").isin("female", "male")),
        ("unknown port", F.col("Embarked").isNull() | F.col("Embarked").isin("S", "C", "Q")),
        ("age out of range", F.col("Age").isNull() | F.col("Age").between(0, 120)),
        ("negative fare", F.col("Fare").isNull() | (F.col("Fare") >= 0)),
        ("negative siblings", F.col("SibSp") >= 0),
        ("negative parents", F.col("Parch") >= 0),
    ]
    valid, quarantined = split_valid(raw, checks)
    return valid.withColumn("split", F.when(is_labelled(), "train").otherwise("score")), quarantined


def ingest_passengers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "passengers")
    valid, quarantined = validate_passengers(passengers(spark, root))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_table(valid, f"{out}/typed")


INGEST_PASSENGERS_SQL = """
SELECT *, CASE WHEN Survived IS NOT NULL THEN 'train' ELSE 'score' END AS split FROM passengers
WHERE PassengerId IS NOT NULL AND (Survived IS NULL OR Survived IN (0, 1)) AND Pclass IN (1, 2, 3)
  AND Sex IN ('female', 'male') AND (Embarked IS NULL OR Embarked IN ('S', 'C', 'Q'))
  AND (Age IS NULL OR Age BETWEEN 0 AND 120) AND (Fare IS NULL OR Fare >= 0) AND SibSp >= 0 AND Parch >= 0
"""


def title_code(name) -> F.Column:
    t = name_title(name)
    t = F.coalesce(map_values(t, TITLE_VARIANTS), t)
    t = F.when(t.isin(*RARE_TITLES), F.lit("Rare")).otherwise(t)
    return F.coalesce(map_values(t, TITLE_CODES), F.lit(0)).cast("int")


def build_features(df: DataFrame) -> DataFrame:
    """The eight model features; statistics from the labelled rows of ``df``."""
    train = df.filter(is_labelled())
    age_fill = group_medians(train, "Age", ["Sex", "Pclass"], "_age_fill", step=0.5)
    out = fill_from_groups(df, age_fill, "Age", ["Sex", "Pclass"], "_age_fill")
    out = fill_scalar(out, scalar_median(train, "Fare", "_fare_fill"), "Fare", "_fare_fill")
    out = fill_scalar(out, most_frequent(train, "Embarked", "_port_fill"), "Embarked", "_port_fill")
    age = F.col("Age").cast("int")
    age_band = band(age, AGE_EDGES)
    return out.select(
        "PassengerId", "Survived", "Pclass", map_values("Sex", SEX_CODES).cast("int").alias("sex"),
        age_band.alias("age_band"), band("Fare", FARE_EDGES).alias("fare_band"),
        map_values("Embarked", PORT_CODES).cast("int").alias("port"), title_code("Name").alias("title"),
        ((F.col("SibSp") + F.col("Parch")) == 0).cast("int").alias("is_alone"),
        (age_band * F.col("Pclass")).cast("int").alias("age_class"))


def survival_features(spark: SparkSession, root: str) -> DataFrame:
    return build_features(passengers(spark, root))


_RARE_SQL = ", ".join(f"'{t}'" for t in RARE_TITLES)
SURVIVAL_FEATURES_SQL = rf"""
WITH lab AS (SELECT * FROM passengers WHERE Survived IS NOT NULL),
am AS (SELECT Sex, Pclass, floor(quantile_cont(Age, 0.5) / 0.5 + 0.5) * 0.5 AS age_fill
       FROM lab WHERE Age IS NOT NULL GROUP BY ALL),
fm AS (SELECT quantile_cont(Fare, 0.5) AS fare_fill FROM lab WHERE Fare IS NOT NULL),
pm AS (SELECT Embarked AS port_fill FROM lab WHERE Embarked IS NOT NULL GROUP BY Embarked
       ORDER BY count(*) DESC, Embarked LIMIT 1),
p AS (SELECT p.*, CAST(trunc(coalesce(p.Age, am.age_fill)) AS INTEGER) AS age_i,
             coalesce(p.Fare, (SELECT fare_fill FROM fm)) AS fare_f, coalesce(p.Embarked, (SELECT port_fill FROM pm)) AS port_s,
             nullif(regexp_extract(p.Name, ' ([A-Za-z]+)\.', 1), '') AS t
      FROM passengers p LEFT JOIN am ON p.Sex IS NOT DISTINCT FROM am.Sex AND p.Pclass IS NOT DISTINCT FROM am.Pclass),
q AS (SELECT *, CASE WHEN age_i IS NULL THEN NULL WHEN age_i <= 16 THEN 0 WHEN age_i <= 32 THEN 1 WHEN age_i <= 48 THEN 2
                     WHEN age_i <= 64 THEN 3 ELSE 4 END AS age_band,
             CASE WHEN t IN ('Mlle', 'Ms') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs' WHEN t IN ({_RARE_SQL}) THEN 'Rare' ELSE t END AS tt
      FROM p)
SELECT PassengerId, Survived, Pclass, CASE Sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END AS sex,
       CAST(age_band AS INTEGER) AS age_band,
       CAST(CASE WHEN fare_f IS NULL THEN NULL WHEN fare_f <= 7.91 THEN 0 WHEN fare_f <= 14.454 THEN 1 WHEN fare_f <= 31 THEN 2 ELSE 3 END AS INTEGER) AS fare_band,
       CAST(CASE port_s WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS INTEGER) AS port,
       CAST(CASE tt WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mrs' THEN 3 WHEN 'Master' THEN 4 WHEN 'Rare' THEN 5 ELSE 0 END AS INTEGER) AS title,
       CAST(SibSp + Parch = 0 AS INTEGER) AS is_alone, CAST(age_band * Pclass AS INTEGER) AS age_class
FROM q
"""


def title_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    p = passengers(spark, root).withColumn("title", name_title("Name")).filter(F.col("title").isNotNull())
    return p.groupBy("title").agg(F.count(F.when(F.col("Sex") == "female", 1)).alias("female"),
                                  F.count(F.when(F.col("Sex") == "male", 1)).alias("male"))


TITLE_SEX_CROSSTAB_SQL = r"""
WITH t AS (SELECT nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS title, Sex FROM passengers)
SELECT title, count(*) FILTER (WHERE Sex = 'female') AS female, count(*) FILTER (WHERE Sex = 'male') AS male
FROM t WHERE title IS NOT NULL GROUP BY title
"""


def survival_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled())
    return rates_by_feature(lab, ["Pclass", "Sex", "SibSp", "Parch", "Embarked"], "Survived")


SURVIVAL_RATE_BY_SEGMENT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, count(*) AS n, avg(Survived) AS rate "
    f"FROM passengers WHERE Survived IS NOT NULL AND {c} IS NOT NULL GROUP BY {c}"
    for c in ["Pclass", "Sex", "SibSp", "Parch", "Embarked"])


def describe_passenger_text(spark: SparkSession, root: str) -> DataFrame:
    return describe_text(passengers(spark, root), ["Name", "Sex", "Ticket", "Cabin", "Embarked"])


DESCRIBE_PASSENGER_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM passengers) AS count,
       (SELECT count(DISTINCT {c}) FROM passengers) AS "distinct",
       (SELECT {c} FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS top,
       coalesce((SELECT count(*) FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0) AS freq"""
    for c in ["Name", "Sex", "Ticket", "Cabin", "Embarked"])


def passenger_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled() & F.col("Age").isNotNull())
    return histogram(lab, "Age", 20, ["Survived"])


def _band_rates(banded: DataFrame) -> DataFrame:
    return banded.groupBy("band").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                                      F.count(F.lit(1)).alias("n"), F.avg(F.col("Survived").cast("double")).alias("rate"))


def age_equal_width_bands(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled() & F.col("Age").isNotNull())
    return _band_rates(equal_width_bands(lab, "Age", 5))


def fare_quartile_bands(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled() & F.col("Fare").isNotNull())
    return _band_rates(quantile_bands(lab, "Fare", 4))


FARE_QUARTILE_BANDS_SQL = """
WITH p AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Fare IS NOT NULL),
e AS (SELECT quantile_cont(Fare, 0.0) AS e0, quantile_cont(Fare, 0.25) AS e1, quantile_cont(Fare, 0.5) AS e2,
             quantile_cont(Fare, 0.75) AS e3, quantile_cont(Fare, 1.0) AS e4 FROM p),
b AS (SELECT p.*, CAST((Fare > e1)::INT + (Fare > e2)::INT + (Fare > e3)::INT AS INTEGER) AS band, e.* FROM p, e)
SELECT band, CASE band WHEN 0 THEN any_value(e0) WHEN 1 THEN any_value(e1) WHEN 2 THEN any_value(e2) ELSE any_value(e3) END AS lo,
       CASE band WHEN 0 THEN any_value(e1) WHEN 1 THEN any_value(e2) WHEN 2 THEN any_value(e3) ELSE any_value(e4) END AS hi,
       count(*) AS n, avg(Survived) AS rate
FROM b GROUP BY band
"""


def survival_rate_ci(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled())
    return bootstrap_mean_ci(lab, "Survived", ["Pclass", "Sex"])


def family_size_counts(spark: SparkSession, root: str) -> DataFrame:
    lab = passengers(spark, root).filter(is_labelled())
    fs = (F.col("SibSp") + F.col("Parch") + 1).cast("int")
    return lab.groupBy(fs.alias("family_size")).agg(
        F.first((fs == 1).cast("int")).alias("is_alone"), F.count(F.lit(1)).alias("n"),
        F.avg(F.col("Survived").cast("double")).alias("rate")).filter(F.col("family_size").isNotNull())


FAMILY_SIZE_COUNTS_SQL = """
SELECT CAST(SibSp + Parch + 1 AS INTEGER) AS family_size, CAST(SibSp + Parch + 1 = 1 AS INTEGER) AS is_alone,
       count(*) AS n, avg(Survived) AS rate
FROM passengers WHERE Survived IS NOT NULL GROUP BY ALL
"""


# ---- models ---------------------------------------------------------------------


def _model_table(spark: SparkSession, root: str) -> DataFrame:
    """Features with NULL codes as 0 (unknown), assembled, labelled rows flagged."""
    f = survival_features(spark, root).fillna(0, subset=FEATURES)
    return checkpoint(assemble(f, FEATURES).withColumn("label", F.col("Survived").cast("double")))


def survival_logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression with C = 1 on unscaled features; coefficients ranked."""
    data = _model_table(spark, root).filter(is_labelled())
    model = logistic_l2(1.0, data.count()).fit(data)
    rows = [(f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = [(f, c, ranked.index((f, c)) + 1) for f, c in rows] + [("intercept", float(model.intercept), None)]
    return spark.createDataFrame(out, "feature string, coefficient double, rank int")


def survival_knn_vote(spark: SparkSession, root: str) -> DataFrame:
    f = survival_features(spark, root).fillna(0, subset=FEATURES)
    return knn_vote(f.filter(is_labelled()), f.filter(~is_labelled()), FEATURES, "PassengerId", "Survived", k=3)


def survival_gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    f = survival_features(spark, root).fillna(0, subset=FEATURES)
    return gaussian_nb(f.filter(is_labelled()), f.filter(~is_labelled()), FEATURES, "Survived", "PassengerId")


def survival_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    data = _model_table(spark, root)
    model = tree_classifier(depth=30).fit(data.filter(is_labelled()))
    return model.transform(data.filter(~is_labelled())).select("PassengerId", F.col("prediction").cast("int").alias("predicted"))


def _forest_scores(model, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array("probability")[1]
    return model.transform(df).select("PassengerId", (p > 0.5).cast("int").alias("predicted"), p.alias("prob_survived"))


def survival_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    data = _model_table(spark, root)
    model = forest_classifier(trees=100, seed=1, depth=8).fit(data.filter(is_labelled()))
    return _forest_scores(model, data.filter(~is_labelled()))


def _holdout(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    lab = data.filter(is_labelled()).withColumn("_u", hash_unit("PassengerId", 3))
    return lab.filter(F.col("_u") < 0.7).drop("_u"), lab.filter(F.col("_u") >= 0.7).drop("_u")


def survival_sgd_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron and hinge-loss linear classifiers fitted by batch gradient steps; accuracy per split."""
    data = _model_table(spark, root)
    train, hold = _holdout(data)
    rows = []
    for name, loss in (("perceptron", "perceptron"), ("stochastic gradient descent", "hinge")):
        w, b = batch_linear_classifier(train, FEATURES, "Survived", loss=loss)
        for split, part in (("train", train), ("holdout", hold)):
            acc = part.agg(F.avg((linear_predict(part, FEATURES, w, b) == F.col("Survived")).cast("double"))).first()[0]
            rows.append((name, split, float(acc), w, b))
    return spark.createDataFrame(rows, "model string, split string, accuracy double, weights array<double>, bias double")


def _acc(pred: DataFrame, truth: DataFrame) -> float:
    j = pred.join(truth.select("PassengerId", "Survived"), "PassengerId")
    return float(j.agg(F.avg((F.col("predicted") == F.col("Survived")).cast("double"))).first()[0])


def survival_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Nine classifiers trained on a 70% split of the labelled passengers, ranked by holdout accuracy."""
    data = _model_table(spark, root)
    train, hold = _holdout(data)
    train, hold = checkpoint(train), checkpoint(hold)
    n = train.count()
    scores = {}

    def mllib(est, tr=train, ho=hold):
        m = est.fit(tr)
        return _acc(m.transform(ho).select("PassengerId", F.col("prediction").cast("int").alias("predicted")), ho)

    scores["logistic regression"] = mllib(logistic_l2(1.0, n))
    scores["linear svc"] = mllib(linear_svm(1.0, n))
    scores["decision tree"] = mllib(tree_classifier(depth=30))
    scores["random forest"] = mllib(forest_classifier(trees=100, seed=1, depth=8))
    both = train.withColumn("_part", F.lit("train")).unionByName(hold.withColumn("_part", F.lit("hold")))
    mapped, cols = random_fourier(both.drop("features"), FEATURES, gamma=0.1, dims=64)
    mapped = checkpoint(assemble(mapped, cols))
    scores["support vector machine"] = mllib(linear_svm(1.0, n), mapped.filter(F.col("_part") == "train"),
                                             mapped.filter(F.col("_part") == "hold"))
    scores["k nearest neighbours"] = _acc(knn_vote(train, hold, FEATURES, "PassengerId", "Survived"), hold)
    scores["gaussian naive bayes"] = _acc(gaussian_nb(train, hold, FEATURES, "Survived", "PassengerId"), hold)
    for name, loss in (("perceptron", "perceptron"), ("stochastic gradient descent", "hinge")):
        w, b = batch_linear_classifier(train, FEATURES, "Survived", loss=loss)
        scores[name] = _acc(hold.select("PassengerId", linear_predict(hold, FEATURES, w, b).alias("predicted")), hold)
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(m, "holdout", s, i + 1) for i, (m, s) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, split string, score double, rank int")


def survival_submission_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end: validate, build features from labelled statistics, fit a 100-tree forest, write predictions."""
    out = out or new_run_dir(spark, "survival_submission")
    valid, quarantined = validate_passengers(passengers(spark, root))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid = write_table(valid, f"{out}/typed")
    feats = build_features(valid).fillna(0, subset=FEATURES)
    data = checkpoint(assemble(feats, FEATURES).withColumn("label", F.col("Survived").cast("double")))
    model = forest_classifier(trees=100, seed=1, depth=8).fit(data.filter(is_labelled()))
    preds = _forest_scores(model, data.filter(~is_labelled())).select("PassengerId", F.col("predicted").alias("Survived"))
    return write_predictions(preds, ["PassengerId", "Survived"], f"{out}/submission")


AGE_EQUAL_WIDTH_BANDS_SQL = """
WITH p AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Age IS NOT NULL),
r AS (SELECT min(Age) AS m, max(Age) AS mx, (max(Age) - min(Age)) / 5 AS w FROM p),
b AS (SELECT p.Survived, CAST((p.Age > r.m + 1 * r.w)::INT + (p.Age > r.m + 2 * r.w)::INT + (p.Age > r.m + 3 * r.w)::INT
                             + (p.Age > r.m + 4 * r.w)::INT AS INTEGER) AS band, r.* FROM p, r)
SELECT band, CASE WHEN band = 0 THEN any_value(m) - (any_value(mx) - any_value(m)) / 1000 ELSE any_value(m) + band * any_value(w) END AS lo,
       CASE WHEN band = 4 THEN any_value(mx) ELSE any_value(m) + (band + 1) * any_value(w) END AS hi,
       count(*) AS n, avg(Survived) AS rate
FROM b GROUP BY band
"""

PASSENGER_AGE_HISTOGRAM_SQL = """
WITH p AS (SELECT * FROM passengers WHERE Survived IS NOT NULL AND Age IS NOT NULL),
r AS (SELECT Survived, min(Age) AS lo, max(Age) AS hi FROM p GROUP BY Survived),
b AS (SELECT p.Survived, CASE WHEN r.hi > r.lo THEN least(floor((p.Age - r.lo) * 20 / (r.hi - r.lo)), 19) ELSE 0 END AS bin
      FROM p JOIN r USING (Survived)),
c AS (SELECT Survived, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT Survived, lo, hi, unnest(range(0, 20)) AS bin FROM r)
SELECT g.Survived, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / 20 AS lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 20 AS hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.Survived = c.Survived AND g.bin = c.bin
"""
