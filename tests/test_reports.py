import csv
import math

import numpy as np
import pytest
from pyspark.sql import types as T

from tessera.operators.profile import bootstrap_mean_ci
from tessera.operators.relational import key_audit
from tessera.plans import games, sales, sales_reports
from tessera.sources.csv_files import combine_csv, read_headed_csv


def test_key_audit_counts_orphans_and_unused(spark):
    source = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    target = spark.createDataFrame([(1,), (3,), (4,), (4,), (None,)], "k long")
    assert tuple(key_audit(source, target, ["k"]).first()) == (4, 2, 1, 2)


def test_retention_of_two_arms(spark):
    rows = [(arm, i < kept, i < 10) for arm, kept in (("a", 40), ("b", 60)) for i in range(100)]
    found = {r.measure: r for r in games.retention_tests(spark.createDataFrame(rows, "version string, retention_1 boolean, retention_7 boolean"), "a", "b").collect()}
    day1 = found["ret1"]
    assert day1.z == pytest.approx(2.8284, abs=1e-4) and day1.p_value == pytest.approx(math.erfc(2), rel=1e-9)
    assert day1.hypothesis == "Reject H0" and day1.lower == pytest.approx(0.2 - 1.959964 * math.sqrt(0.0048))
    assert found["both"].z == 0 and found["ret7"].hypothesis == "Fail to Reject H0"
    alone = games.retention_tests(spark.createDataFrame(rows[:100], "version string, retention_1 boolean, retention_7 boolean"), "a", "b").first()
    assert alone.z is None and alone.hypothesis == "Fail to Reject H0"


def test_bootstrap_interval_has_its_width(spark):
    values = np.random.default_rng(1).integers(0, 5, 400).astype(float)
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("one", 2.0)] * 3, "g string, v double")
    found = {r.g: r for r in bootstrap_mean_ci(df, "v", ["g"]).collect()}
    width = 3.92 * values.std() / math.sqrt(len(values))
    assert found["g"].n == 400 and found["g"].rate == pytest.approx(values.mean())
    assert found["g"].lower < values.mean() < found["g"].upper
    assert found["g"].upper - found["g"].lower == pytest.approx(width, rel=0.15)
    assert tuple(found["one"])[1:] == (3, 2.0, 2.0, 2.0)


def test_season_means(spark, small_root):
    found = sales_reports.category_month_mean_units(spark, small_root).collect()
    assert found and all(r.lower <= r.mean_units <= r.upper for r in found)


def test_csv_columns_by_name(spark, tmp_path):
    # Made-up texts that are hard to keep in CSV.
    texts = ['a, "b" \\', " edge ", "two\nlines", "two\r\nlines", "NA", "null", "É\\", None]
    orders = {"first": ["n", "text", "x"], "second": ["x", "n"]}
    for name, columns in orders.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.DictWriter(file, columns, extrasaction="ignore", lineterminator="\n")
            out.writeheader()
            out.writerows({"n": n, "text": t, "x": 0.1 + n / 3} for n, t in enumerate(texts))
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])
    found = combine_csv(spark, {name: str(tmp_path / f"{name}.csv") for name in orders}, schema)
    want = {(t if name == "first" else None, n, 0.1 + n / 3, name) for name in orders for n, t in enumerate(texts)}
    assert {tuple(r) for r in found.collect()} == want and found.columns == ["text", "n", "x", "source"]


def test_csv_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id as n", """concat('some "quoted", text ', id) as text""").coalesce(1)
    rows.write.options(header=True, escape='"').csv(f"{tmp_path}/plain")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        found = read_headed_csv(spark, f"{tmp_path}/plain", rows.schema)
        assert found.rdd.getNumPartitions() > 4 and found.exceptAll(rows).isEmpty() and found.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_forecast_covers_every_request(spark, small_root, tmp_path):
    found = sales.monthly_sales_submission(spark, small_root, str(tmp_path / "out")).collect()
    wanted = spark.read.parquet(f"{small_root}/forecast_requests.parquet").select("ID").collect()
    assert sorted(r.ID for r in found) == sorted(r.ID for r in wanted)
    assert all(0 <= r.item_cnt_month < math.inf for r in found)
    assert spark.read.parquet(str(tmp_path / "out" / "key_audit")).count() == 6
