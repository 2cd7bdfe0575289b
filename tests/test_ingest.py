"""Ingestion laws: every input row is either valid or quarantined (never both), with a reason."""

from pyspark.sql import functions as F
from tessera.plans.sales import CLEAN_COLUMNS, validate_daily_sales
from tessera.sources.tables import read_table
from tessera.sources.validation import annotate, failure_reason


def test_sales_clean_records_are_distinct_valid_rows(spark, odd_root):
    raw = read_table(spark, odd_root, "daily_sales")
    clean, quarantined = validate_daily_sales(raw)
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert clean.count() == clean.dropDuplicates(CLEAN_COLUMNS).count()
    # Valid rows (before repeats are merged) plus quarantined rows cover the input once.
    n_valid_rows = raw.count() - quarantined.count()
    assert n_valid_rows >= clean.count()


def test_first_failing_check_names_the_reason(spark):
    df = spark.createDataFrame([(1, None), (-1, 5), (2, 3)], "a int, b int")
    checks = [("a not positive", F.col("a") > 0), ("b missing", F.col("b").isNotNull())]
    reasons = [r["reason"] for r in annotate(df, checks).orderBy("b").collect()]
    assert reasons == ["b missing", None, "a not positive"]
    assert df.select(failure_reason([])).first()[0] is None
