import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import block_first_day, calendar_parts
from tessera.operators.aggregate import crosstab_margins
from tessera.operators.panel import complete_panel
from tessera.operators.profile import correlation_matrix, describe_numeric, histogram
from tessera.operators.relational import drop_extreme, join_per_key, nearest_period
from tessera.operators.evaluation import consecutive_folds
from tessera.session import checkpoint, training_rows


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    stats = {r["statistic"]: r["value"] for r in describe_numeric(df, "x", {"p25": 0.25, "p50": 0.5}).collect()}
    assert stats["p25"] == 1.75 and stats["p50"] == 3.0 and stats["count"] == 4


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,)], "x double")
    assert [r["n"] for r in histogram(df, "x", 2).orderBy("bin").collect()] == [2, 2]


def test_histogram_constant_group_in_bin_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = histogram(df, "x", 3).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    r = {(x["x"], x["y"]): x["r"] for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] is None and r[("a", "a")] == 1.0


def test_correlation_with_missing_values_is_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 6.0), (4.0, 8.1)], "a double, b double")
    r = {(x["x"], x["y"]): x["r"] for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert 0.99 < r[("a", "b")] <= 1.0


def test_drop_extreme_removes_all_ties(spark):
    df = spark.createDataFrame([(1,), (9,), (9,)], "v long")
    assert [r["v"] for r in drop_extreme(df, "v").collect()] == [1]


def test_nearest_period_prefers_earlier_and_skips_unknown(spark):
    hist = spark.createDataFrame([(1, 16, 1.0), (1, 20, 2.0)], "k int, p int, v double")
    got = {r["anchor"]: (r["p"], r["v"]) for r in nearest_period(hist, ["k"], "p", [18, 30], ["v"]).collect()}
    assert got == {18: (16, 1.0), 30: (20, 2.0)}


def test_calendar_sunday_is_zero(spark):
    df = spark.createDataFrame([("2011-01-02 05:00:00",), ("not a time",)], "datetime string")
    rows = df.select(*[v.alias(k) for k, v in calendar_parts("datetime").items()]).collect()
    assert rows[0]["weekday_code"] == 0 and rows[0]["weekday_name"] == "Sunday" and rows[0]["hour"] == 5
    assert all(rows[1][k] is None for k in rows[1].asDict())


def test_month_blocks(spark):
    df = spark.createDataFrame([(6,), (18,), (30,)], "b int")
    days = [r[0] for r in df.select(block_first_day("b")).orderBy(F.col("b")).collect()]
    assert days == [datetime.date(2013, 7, 1), datetime.date(2014, 7, 1), datetime.date(2015, 7, 1)]


def test_consecutive_folds_sizes(spark):
    df = spark.createDataFrame([(i, "a" if i < 12 else "b") for i in range(19)], "id int, c string")
    folds = consecutive_folds(df, ["id"], 5, ["c"]).groupBy("c", "fold").count().collect()
    sizes = {(r["c"], r["fold"]): r["count"] for r in folds}
    assert [sizes[("a", f)] for f in range(5)] == [3, 3, 2, 2, 2]
    assert [sizes.get(("b", f), 0) for f in range(5)] == [2, 2, 1, 1, 1]


def test_panel_has_no_rows_for_keys_first_seen_after_its_end(spark):
    totals = spark.createDataFrame([(1, 34, 2.0), (2, 32, 1.0)], "k int, m int, u double")
    rows = complete_panel(totals, ["k"], "m", 33, ["u"]).collect()
    assert sorted((r.k, r.m, r.u) for r in rows) == [(2, 32, 1.0), (2, 33, 0.0)]


def test_training_rows_are_dealt_to_all_tasks(spark):
    rows = spark.range(1000).withColumn("x", F.rand(1)).coalesce(1)
    dealt = training_rows(rows, "id")
    assert dealt.rdd.getNumPartitions() == training_rows(rows.repartition(50), "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == 1000


def test_panel_fills_gaps_between_periods(spark):
    totals = spark.createDataFrame([(1, 1, 2.0, 5.0), (1, 4, 1.0, 6.0), (1, 7, 3.0, 1.0)], "k int, m int, u double, p double")
    panel = complete_panel(totals, ["k"], "m", 5, ["u"], ["p"])
    assert "Join" not in panel._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in panel.collect()) == [(1, 1, 2.0, 5.0, True), (1, 2, 0.0, None, False), (1, 3, 0.0, None, False), (1, 4, 1.0, 6.0, True), (1, 5, 0.0, None, False)]


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_rows_join_a_table_per_key(spark, max_rows):
    rows = spark.createDataFrame([("hot", float(i)) for i in range(500)] + [("b", 1.0), ("c", 2.0), (None, 3.0)], "k string, x double")
    table = spark.createDataFrame([("hot", 1), ("b", 2), ("d", 3)], "k string, y int")

    def count(how):
        joined = join_per_key(rows, table, ["k"], how, max_rows)
        return {tuple(r)[:-1]: r.n for r in joined.groupBy(*(c for c in joined.columns if c != "x")).agg(F.count("*").alias("n")).collect()}

    assert count("inner") == {("hot", 1): 500, ("b", 2): 1}
    assert count("left") == {("hot", 1): 500, ("b", 2): 1, ("c", None): 1, (None, None): 1}
    assert count("left_semi") == {("hot",): 500, ("b",): 1}


def test_correlations_equal_pandas(spark):
    # Made-up columns far from zero, with gaps, a constant and values equal but for rounding.
    draw = np.random.default_rng(6)
    x = draw.normal(1e6, 3, (900, 4))
    x[:, 1] += 2 * x[:, 0]
    x[draw.random(x.shape) < 0.2] = np.nan
    x[:, 3] = 0.1
    frame = pd.DataFrame(x, columns=list("abcd"))
    found = {(r.x, r.y): r.r for r in correlation_matrix(spark.createDataFrame(frame).repartition(5), list("abcd")).collect()}
    expected = frame.corr()
    for a in "abcd":
        for b in "abcd":
            assert found[a, b] == (None if "d" in (a, b) else pytest.approx(expected.loc[a, b], abs=1e-9))


def test_crosstab_of_many_levels(spark):
    df = spark.range(12_000).selectExpr("id % 2 as a", "id as b").union(spark.createDataFrame([(None, 1), (5, 3)], "a long, b long"))
    cells = crosstab_margins(df, "a", "b")
    assert cells.count() == 4 * 12_001
    found = {(r.a, r.b): r.n for r in cells.where("b IN ('3', 'All')").collect()}
    assert found == {("0", "3"): 0, ("1", "3"): 1, ("5", "3"): 1, ("All", "3"): 2, ("0", "All"): 6000, ("1", "All"): 6000, ("5", "All"): 1, ("All", "All"): 12_001}
