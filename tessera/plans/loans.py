"""Loan payments: status audit, segment crosstabs and paid-off classification.

Dates arrive as M/d/yyyy text and payment times as M/d/yyyy H:mm.  A loan
marked PAIDOFF but paid more than 30 days after it started contradicts its
status; the audit lists those loans and the models treat them as collections.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import cross_key, days_between, parse_local_time
from tessera.operators.aggregate import crosstab_margins, with_margin_shares
from tessera.operators.evaluation import hash_unit
from tessera.operators.features import random_fourier
from tessera.operators.forests import ForestPlan, accuracies, binned_rows, grow_forests
from tessera.operators.models import assemble, forest_classifier, linear_svm, mlp
from tessera.operators.profile import box_stats, missing_report
from tessera.session import checkpoint, new_run_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table
from tessera.sources.validation import split_valid

STATUSES = ["PAIDOFF", "COLLECTION", "COLLECTION_PAIDOFF"]
# Education levels with an indicator each; "Master or Above" is the baseline level.
EDUCATION_LEVELS = {"Bachelor": "is_bachelor", "High School or Below": "is_high_school_or_below",
                    "college": "is_college"}
FEATURES = ["Principal", "terms", "age", *EDUCATION_LEVELS.values(), "is_male"]
FOREST_SIZES = [1, 5, 10, 50, 100, 200, 500]
SVM_PENALTIES = [0.1, 0.5, 1.0, 5.0, 10.0]
RBF_WIDTHS = [0.001, 0.01, 0.1, 1.0, 10.0]
SPLIT_SEED = 0
TRAIN_SHARE = 0.8
# Shallow trees with a minimum leaf size: the loan features carry little signal, so deep trees fit noise.
FOREST_DEPTH = 4
FOREST_MIN_LEAF = 10
THREADS = 8


def validate_loans(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid loans with day_to_pay, quarantined raw rows with a reason)."""
    parsed = raw.select(
        "*",
        F.try_to_date(F.col("effective_date"), "M/d/yyyy").alias("_eff"),
        F.try_to_date(F.col("due_date"), "M/d/yyyy").alias("_due"),
        parse_local_time("paid_off_time", "M/d/yyyy H:mm").alias("_paid"))
    status = F.col("loan_status")
    checks = [
        ("missing loan id", F.col("Loan_ID").isNotNull()),
        ("unparseable effective date", F.col("_eff").isNotNull()),
        ("unparseable due date", F.col("_due").isNotNull()),
        ("unknown status", status.isin(*STATUSES)),
        ("payment time contradicts status",
         F.when(status == "COLLECTION", F.col("paid_off_time").isNull()).otherwise(F.col("_paid").isNotNull())),
        ("terms not positive", F.col("terms") > 0),
        ("principal not positive", F.col("Principal") > 0),
        ("age not positive", F.col("age") > 0),
    ]
    valid, quarantined = split_valid(parsed, checks)
    typed = valid.select(
        "Loan_ID", "loan_status", "Principal", "terms", F.col("_eff").alias("effective_date"),
        F.col("_due").alias("due_date"), F.col("_paid").alias("paid_off_time"), "past_due_days", "age",
        "education", "Gender", days_between("_eff", "_paid").alias("day_to_pay"))
    return typed, quarantined.drop("_eff", "_due", "_paid")


def valid_loans(spark: SparkSession, root: str) -> DataFrame:
    return validate_loans(read_table(spark, root, "loan_payments"))[0]


def ingest_loan_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "loan_payments")
    typed, quarantined = validate_loans(read_table(spark, root, "loan_payments"))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_table(typed, f"{out}/typed")


VALID_LOANS_SQL = """
WITH p AS (
  SELECT *, try_strptime(effective_date, '%m/%d/%Y')::DATE AS eff, try_strptime(due_date, '%m/%d/%Y')::DATE AS due,
         try_strptime(paid_off_time, '%m/%d/%Y %H:%M') AS paid
  FROM loan_payments)
SELECT Loan_ID, loan_status, Principal, terms, eff AS effective_date, due AS due_date, paid AS paid_off_time,
       past_due_days, age, education, Gender, CAST(date_diff('day', eff, paid::DATE) AS INTEGER) AS day_to_pay
FROM p
WHERE Loan_ID IS NOT NULL AND eff IS NOT NULL AND due IS NOT NULL
  AND loan_status IN ('PAIDOFF', 'COLLECTION', 'COLLECTION_PAIDOFF')
  AND (CASE WHEN loan_status = 'COLLECTION' THEN paid_off_time IS NULL ELSE paid IS NOT NULL END)
  AND terms > 0 AND Principal > 0 AND age > 0
"""
INGEST_LOAN_PAYMENTS_SQL = VALID_LOANS_SQL


def loan_outstanding_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Loans and principal that are open, and overdue, at the end of each day from the first loan to the last event.

    Every loan adds to the day it opens or falls overdue and is taken off on the
    day it is paid; the sums of a day's changes then run over the calendar.
    """
    loans = valid_loans(spark, root).select(
        F.col("effective_date").alias("start"), F.greatest("effective_date", F.date_add("due_date", 1)).alias("late"),
        F.to_date("paid_off_time").alias("paid"), F.col("Principal").cast("long").alias("principal"))
    lasts = lambda since: F.col("paid").isNull() | (F.col("paid") > F.col(since))
    change = lambda day, since, opened, overdue: F.struct(
        F.when(lasts(since), F.col(day)).alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))
    changes = loans.select("principal", F.inline(F.array(
        change("start", "start", 1, 0), change("paid", "start", -1, 0), change("late", "late", 0, 1), change("paid", "late", 0, -1))))
    parts = {"open_loans": F.col("opened"), "open_principal": F.col("opened") * F.col("principal"),
             "overdue_loans": F.col("overdue"), "overdue_principal": F.col("overdue") * F.col("principal")}
    daily = changes.where("day is not null").groupBy("day").agg(*(F.sum(c).alias(name) for name, c in parts.items()))
    span = loans.agg(F.min("start").alias("first"), F.greatest(F.max("start"), F.max("paid")).alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    return calendar.join(daily, "day", "left").select("day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in parts))


LOAN_OUTSTANDING_BY_DAY_SQL = f"""
WITH v AS (SELECT effective_date AS start, due_date, CAST(paid_off_time AS DATE) AS paid, Principal FROM ({VALID_LOANS_SQL})),
d AS (SELECT CAST(unnest(generate_series(min(start), greatest(max(start), max(paid)), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT day, count(start) AS open_loans, CAST(coalesce(sum(Principal), 0) AS BIGINT) AS open_principal,
       count(start) FILTER (due_date < day) AS overdue_loans, CAST(coalesce(sum(Principal) FILTER (due_date < day), 0) AS BIGINT) AS overdue_principal
FROM d LEFT JOIN v ON start <= day AND (paid IS NULL OR paid > day) GROUP BY day
"""


def loan_status_terms_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per term and status (zero-filled over statuses present) plus each term's 'All' total."""
    raw = read_table(spark, root, "loan_payments").filter(F.col("terms").isNotNull() & F.col("loan_status").isNotNull())
    counts = crosstab_margins(raw, "terms", "loan_status").filter("terms != 'All'")
    return counts.select(F.col("terms").cast(raw.schema["terms"].dataType).alias("terms"), "loan_status", "n")


LOAN_STATUS_TERMS_COUNTS_SQL = """
WITH r AS (SELECT * FROM loan_payments WHERE terms IS NOT NULL AND loan_status IS NOT NULL),
t AS (SELECT DISTINCT terms FROM r), s AS (SELECT DISTINCT loan_status FROM r),
c AS (SELECT terms, loan_status, count(*) AS n FROM r GROUP BY ALL)
SELECT t.terms, s.loan_status, coalesce(c.n, 0) AS n FROM t, s LEFT JOIN c ON c.terms = t.terms AND c.loan_status = s.loan_status
UNION ALL SELECT terms, 'All', count(*) FROM r GROUP BY terms
"""


def loan_daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    loans = valid_loans(spark, root)
    eff = loans.select(F.lit("effective").alias("kind"), F.col("effective_date").alias("day"), "loan_status")
    paid = (loans.filter(F.col("loan_status").isin("PAIDOFF", "COLLECTION_PAIDOFF") & F.col("paid_off_time").isNotNull())
            .select(F.lit("paid_off").alias("kind"), F.to_date("paid_off_time").alias("day"), "loan_status"))
    return eff.unionByName(paid).groupBy("kind", "day", "loan_status").agg(F.count(F.lit(1)).alias("n"))


LOAN_DAILY_STATUS_COUNTS_SQL = f"""
WITH v AS ({VALID_LOANS_SQL})
SELECT 'effective' AS kind, effective_date AS day, loan_status, count(*) AS n FROM v GROUP BY ALL
UNION ALL
SELECT 'paid_off', paid_off_time::DATE, loan_status, count(*) FROM v
WHERE loan_status IN ('PAIDOFF', 'COLLECTION_PAIDOFF') AND paid_off_time IS NOT NULL GROUP BY ALL
"""


def loan_status_counts_by_principal(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "loan_payments").filter(F.col("loan_status").isNotNull() & F.col("Principal").isNotNull())
    return raw.groupBy("loan_status", "Principal").agg(F.count(F.lit(1)).alias("n"))


LOAN_STATUS_COUNTS_BY_PRINCIPAL_SQL = """
SELECT loan_status, Principal, count(*) AS n FROM loan_payments
WHERE loan_status IS NOT NULL AND Principal IS NOT NULL GROUP BY ALL
"""


def _segments(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "loan_payments")
    return raw.select("loan_status", cross_key(["Gender", "education"], "_").alias("segment"))


def loan_status_segment_margins(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_margins(_segments(spark, root), "loan_status", "segment")


LOAN_STATUS_SEGMENT_MARGINS_SQL = """
WITH r AS (SELECT loan_status, Gender || '_' || education AS segment FROM loan_payments
           WHERE loan_status IS NOT NULL AND Gender IS NOT NULL AND education IS NOT NULL),
s AS (SELECT DISTINCT loan_status FROM r UNION ALL SELECT 'All'),
g AS (SELECT DISTINCT segment FROM r UNION ALL SELECT 'All')
SELECT s.loan_status, g.segment,
       (SELECT count(*) FROM r WHERE (s.loan_status = 'All' OR r.loan_status = s.loan_status)
                                 AND (g.segment = 'All' OR r.segment = g.segment)) AS n
FROM s, g
"""


def loan_status_segment_shares(spark: SparkSession, root: str) -> DataFrame:
    return with_margin_shares(crosstab_margins(_segments(spark, root), "loan_status", "segment"),
                              "loan_status", "segment")


LOAN_STATUS_SEGMENT_SHARES_SQL = f"""
WITH m AS ({LOAN_STATUS_SEGMENT_MARGINS_SQL})
SELECT loan_status, segment,
       n / (SELECT n FROM m WHERE loan_status = 'All' AND segment = 'All') AS share_all,
       n / (SELECT n FROM m m2 WHERE m2.loan_status = m.loan_status AND m2.segment = 'All') AS share_row,
       n / (SELECT n FROM m m2 WHERE m2.segment = m.segment AND m2.loan_status = 'All') AS share_col
FROM m
"""


def loan_days_to_pay(spark: SparkSession, root: str) -> DataFrame:
    loans = valid_loans(spark, root).filter((F.col("loan_status") == "PAIDOFF") & F.col("day_to_pay").isNotNull())
    return loans.groupBy("terms", "day_to_pay").agg(F.count(F.lit(1)).alias("n"))


LOAN_DAYS_TO_PAY_SQL = f"""
WITH v AS ({VALID_LOANS_SQL})
SELECT terms, day_to_pay, count(*) AS n FROM v WHERE loan_status = 'PAIDOFF' AND day_to_pay IS NOT NULL GROUP BY ALL
"""


def contradicting_loans(loans: DataFrame) -> DataFrame:
    return loans.filter((F.col("loan_status") == "PAIDOFF") & (F.col("day_to_pay") > 30)).select(
        "Loan_ID", "terms", "effective_date", "due_date", "paid_off_time", "day_to_pay")


def loan_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loans marked PAIDOFF but paid more than 30 days after the effective date; the count is reported."""
    bad = checkpoint(contradicting_loans(valid_loans(spark, root)))
    print(f"loans contradicting their status: {bad.count()}")
    return bad


LOAN_STATUS_AUDIT_SQL = f"""
WITH v AS ({VALID_LOANS_SQL})
SELECT Loan_ID, terms, effective_date, due_date, paid_off_time, day_to_pay FROM v
WHERE loan_status = 'PAIDOFF' AND day_to_pay > 30
"""


def loan_principal_box_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "loan_payments")
    long = raw.select("loan_status", F.explode(F.array(
        F.struct(F.lit("Principal").alias("column_name"), F.col("Principal").cast("double").alias("v")),
        F.struct(F.lit("age").alias("column_name"), F.col("age").cast("double").alias("v")))).alias("_c")).select(
        "loan_status", "_c.column_name", "_c.v")
    out = box_stats(long, "v", ["column_name", "loan_status"])
    return out.select("column_name", "loan_status", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "outliers")


def model_features(loans: DataFrame) -> DataFrame:
    """Target 1 for loans paid off on time (audited PAIDOFF), else 0, with seven numeric features."""
    paid_on_time = (F.col("loan_status") == "PAIDOFF") & ~F.coalesce(F.col("day_to_pay") > 30, F.lit(False))
    cols = {name: (F.col("education") == level).cast("int") for level, name in EDUCATION_LEVELS.items()}
    return loans.select("Loan_ID", paid_on_time.cast("int").alias("target"), "Principal", "terms", "age",
                        *[c.alias(n) for n, c in cols.items()], (F.col("Gender") == "male").cast("int").alias("is_male"))


def loan_model_features(spark: SparkSession, root: str) -> DataFrame:
    return model_features(valid_loans(spark, root))


def _split(features: DataFrame) -> DataFrame:
    return features.withColumn("split", F.when(hash_unit("Loan_ID", SPLIT_SEED) < TRAIN_SHARE, "train")
                               .otherwise("holdout"))


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    df = assemble(_split(loan_model_features(spark, root)), FEATURES).withColumn("label", F.col("target").cast("double"))
    return checkpoint(df)


def _holdout_accuracy(model, holdout: DataFrame) -> float:
    row = model.transform(holdout).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return float(row[0]) if row and row[0] is not None else float("nan")


def _forest_sweep(data: DataFrame) -> list[tuple[int, float, float]]:
    """Mean and spread of the holdout accuracy of five forests of each size, all grown together."""
    rows = binned_rows(data, FEATURES, "Loan_ID", F.when(F.col("split") == "train", 0).otherwise(1))
    plans = [ForestPlan(range(len(FEATURES)), [0], t, s) for t in FOREST_SIZES for s in range(5)]
    scores = accuracies(rows, grow_forests(rows, plans, FOREST_DEPTH, FOREST_MIN_LEAF), [1] * len(plans))
    rows.unpersist()
    out = []
    for t in FOREST_SIZES:
        acc = [a for p, a in zip(plans, scores) if p.trees == t]
        mean = sum(acc) / len(acc)
        out.append((t, mean, math.sqrt(sum((a - mean) ** 2 for a in acc) / len(acc))))
    return out


def loan_forest_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    rows = _forest_sweep(_prepared(spark, root))
    return spark.createDataFrame(rows, "trees int, mean_accuracy double, sd_accuracy double")


def _svm_sweep(data: DataFrame) -> list[tuple[float, float]]:
    train, hold = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "holdout")
    n = train.count()
    with ThreadPoolExecutor(THREADS) as pool:
        return list(pool.map(lambda c: (c, _holdout_accuracy(linear_svm(c, n).fit(train), hold)), SVM_PENALTIES))


def _with_summary(rows: list[tuple[float, float]]) -> list[tuple]:
    acc = [a for _, a in rows]
    mean = sum(acc) / len(acc)
    sd = math.sqrt(sum((a - mean) ** 2 for a in acc) / len(acc))
    return [(c, a, None) for c, a in rows] + [(None, mean, sd)]


def loan_linear_svm_sweep(spark: SparkSession, root: str) -> DataFrame:
    rows = _with_summary(_svm_sweep(_prepared(spark, root)))
    return spark.createDataFrame(rows, "C double, accuracy double, sd double")


def loan_rbf_svm_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of an RBF-kernel SVM, approximated by random Fourier features and a linear SVM."""
    base = checkpoint(_split(loan_model_features(spark, root)).withColumn("label", F.col("target").cast("double")))
    n = base.filter(F.col("split") == "train").count()

    def run(gamma):
        mapped, cols = random_fourier(base, FEATURES, gamma, dims=64)
        data = checkpoint(assemble(mapped, cols).select("split", "label", "features"))
        train, hold = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "holdout")
        return gamma, _holdout_accuracy(linear_svm(1.0, n).fit(train), hold)

    with ThreadPoolExecutor(THREADS) as pool:
        rows = list(pool.map(run, RBF_WIDTHS))
    return spark.createDataFrame(rows, "gamma double, accuracy double")


def loan_mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Two hidden layers of 64 on standardized features: accuracy and log loss per split, final training loss."""
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import vector_to_array

    data = _prepared(spark, root)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(
        data.filter(F.col("split") == "train"))
    scaled = scaler.transform(data).drop("features").withColumnRenamed("scaled", "features")
    model = mlp(len(FEATURES)).fit(scaled.filter(F.col("split") == "train"))
    summary = model.summary() if callable(model.summary) else model.summary
    history = list(summary.objectiveHistory or [])
    loss = history[-1] if history else None
    p1 = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-7)), F.lit(1 - 1e-7))
    out = model.transform(scaled).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("label") * F.log(p1) + (1 - F.col("label")) * F.log(1 - p1))).alias("log_loss"))
    return out.withColumn("final_training_loss", F.lit(loss).cast("double"))


def loan_status_classifier_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end: validate, report missing values and audit, sweep models, refit the best, predict every loan."""
    out = out or new_run_dir(spark, "loan_classifier")
    raw = read_table(spark, root, "loan_payments")
    typed, quarantined = validate_loans(raw)
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    typed = write_table(typed, f"{out}/typed")
    missing_report({"loan_payments": raw}).write.parquet(f"{out}/missing_report")
    print(f"loans contradicting their status: {contradicting_loans(typed).count()}")
    data = checkpoint(assemble(_split(model_features(typed)), FEATURES).withColumn("label", F.col("target").cast("double")))
    forest = _forest_sweep(data)
    svm = _svm_sweep(data)
    spark.createDataFrame(forest, "trees int, mean_accuracy double, sd_accuracy double").write.parquet(f"{out}/forest_sweep")
    spark.createDataFrame(_with_summary(svm), "C double, accuracy double, sd double").write.parquet(f"{out}/svm_sweep")
    best_forest = max(forest, key=lambda r: (r[1], -r[0]))
    best_svm = max(svm, key=lambda r: (r[1], -r[0]))
    if best_forest[1] >= best_svm[1]:
        estimator = forest_classifier(trees=best_forest[0], seed=0, depth=FOREST_DEPTH, min_leaf=FOREST_MIN_LEAF)
    else:
        estimator = linear_svm(best_svm[0], data.count())
    model = estimator.fit(data)
    preds = model.transform(data).select("Loan_ID", "target", F.col("prediction").cast("int").alias("predicted"), "split")
    return write_table(preds, f"{out}/predictions")


LOAN_PRINCIPAL_BOX_STATS_SQL = """
WITH l AS (SELECT 'Principal' AS column_name, loan_status, Principal::DOUBLE AS v FROM loan_payments
           UNION ALL SELECT 'age', loan_status, age::DOUBLE FROM loan_payments),
z AS (SELECT * FROM l WHERE v IS NOT NULL),
q AS (SELECT column_name, loan_status, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM z GROUP BY ALL)
SELECT q.column_name, q.loan_status, q.n, q.q1, q.median, q.q3,
       min(z.v) FILTER (WHERE z.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(z.v) FILTER (WHERE z.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE z.v < q.q1 - 1.5 * (q.q3 - q.q1) OR z.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN z ON q.column_name = z.column_name AND q.loan_status IS NOT DISTINCT FROM z.loan_status
GROUP BY q.column_name, q.loan_status, q.n, q.q1, q.median, q.q3
"""

LOAN_MODEL_FEATURES_SQL = f"""
WITH v AS ({VALID_LOANS_SQL})
SELECT Loan_ID, CAST(loan_status = 'PAIDOFF' AND NOT coalesce(day_to_pay > 30, false) AS INTEGER) AS target,
       Principal, terms, age, CAST(education = 'Bachelor' AS INTEGER) AS is_bachelor,
       CAST(education = 'High School or Below' AS INTEGER) AS is_high_school_or_below,
       CAST(education = 'college' AS INTEGER) AS is_college, CAST(Gender = 'male' AS INTEGER) AS is_male
FROM v
"""
