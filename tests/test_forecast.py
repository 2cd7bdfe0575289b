"""Window vectors and the plan made from forecasts."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tessera.operators.ridge import fit_ridge_with_groups
from tessera.plans import sales


def test_window_vectors_hold_the_entries_of_all_steps(spark, small_root):
    req, windows, codes, st = sales._vector_inputs(spark, small_root)
    width = codes.where("kind != 'month'").count() + 7
    expected = {(r.ID, r.anchor, r.step * width + r.idx): r.value for r in sales.sales_sequence_vectors(spark, small_root).collect() if r.value}
    features = sales.window_features(windows, req, codes, st)
    assert "Python" not in features._jdf.queryExecution().executedPlan().toString()
    found = {(r.ID, r.anchor, int(i)): v for r in features.collect() for i, v in zip(r.features.indices, r.features.values)}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_forecast_beats_repeating_the_last_month(spark, small_root):
    rows = {r.anchor: r for r in sales.sequence_forecast_model(spark, small_root).collect()}
    windows = sales.sales_sequence_windows(spark, small_root).where("step = 3 AND target IS NOT NULL").toPandas()
    assert set(rows) == {6, 18} and rows[18].rmse <= rows[18].baseline_rmse
    for anchor, own in windows.groupby("anchor"):
        assert rows[anchor].n == len(own) and rows[anchor].baseline_rmse == pytest.approx(((own.units - own.target) ** 2).mean() ** 0.5)


def test_plan_adds_up_pairs_once(spark):
    frame = spark.createDataFrame
    req = frame([(1, 5, 10), (2, 5, 10), (3, 5, 11), (4, 6, 99)], "ID long, shop_id long, item_id long")
    forecast = frame([(1, 2.0), (2, 50.0), (3, 0.5), (4, 1.0)], "ID long, item_cnt_month double")
    clean = frame([(33, 5, 10, 3.0), (33, 5, 10, -1.0), (22, 5, 11, 4.0), (33, 6, 10, 9.0), (21, 5, 10, 7.0)], "date_block_num int, shop_id long, item_id long, item_cnt_day double")
    items = frame([(10, "a", 1), (11, "b", 1)], "item_id long, item_name string, item_category_id long")
    groups, shops = frame([(1, "Games")], "item_category_id long, item_category_name string"), frame([(5, "North")], "shop_id long, shop_name string")
    plan = sales.plan_by_category(forecast, req, clean, items, groups, shops).orderBy("shop_id").collect()
    assert [tuple(r) for r in plan] == [(5, "North", 1, "Games", 2, 2.5, 2.0, 4.0), (6, None, None, None, 1, 1.0, 0.0, 0.0)]


def test_plan_covers_every_requested_pair(spark, odd_root):
    plan = sales.next_month_sales_plan(spark, odd_root)
    pairs = spark.read.parquet(f"{odd_root}/forecast_requests.parquet").select("shop_id", "item_id").distinct()
    assert plan.agg(F.sum("pairs")).first()[0] == pairs.count()
    assert plan.where("NOT forecast_units >= 0 OR forecast_units = double('infinity')").isEmpty()


def test_ridge_with_groups_is_the_ridge_regression_of_all_features(spark):
    draw, rows = np.random.default_rng(5), []
    for _ in range(400):
        shop, item, x = int(draw.integers(3)), int(draw.integers(20)), draw.normal(size=4)
        features = {k * 25 + i: v for k in range(2) for i, v in ((shop, 1.0), (3 + item, 1.0), (23, x[2 * k]), (24, x[2 * k + 1]))}
        rows.append((float(item), Vectors.sparse(50, features), float(item % 4 + shop + x @ [1, 2, 0, -1] + draw.normal())))
    data = spark.createDataFrame(rows, ["item", "features", "label"])
    sent = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("ridge", "ridge")
    model = fit_ridge_with_groups(data, "item", 3, 2, 2, reg=0.1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(sent.getJobIdsForGroup("ridge")) < 12  # however many steps an iterative fit would take
    whole = LinearRegression(regParam=0.1, standardization=False, solver="normal").fit(data)
    found = model.transform(whole.transform(data).withColumnRenamed("prediction", "expected")).select("prediction", "expected").toPandas()
    assert len(found) == 400 and np.allclose(found.prediction, found.expected, atol=2e-3)
    unseen = spark.createDataFrame([(99.0, Vectors.sparse(50, {}))], ["item", "features"])
    assert model.transform(unseen).first().prediction == pytest.approx(model.intercept)


def test_forecast_restricts_totals_not_records(spark, small_root, monkeypatch):
    seen, restrict = [], sales.restrict_to_keys
    monkeypatch.setattr(sales, "restrict_to_keys", lambda df, other, keys: seen.append(df) or restrict(df, other, keys))
    clean, req = sales.clean_sales(spark, small_root), spark.read.parquet(f"{small_root}/forecast_requests.parquet")
    assert sales.next_month_forecast(clean, req).count() == req.count()
    key = ["shop_id", "item_id", "date_block_num"]
    assert len(seen) == 1 and seen[0].count() == clean.select(key).distinct().count() < clean.count()
    kept, own = restrict(seen[0], req, key[:2]), sales.monthly_totals(restrict(clean, req, key[:2]))
    both = own.join(kept.select(*key, F.col("item_cnt_month").alias("u"), F.col("price_mean").alias("p")), key, "full")
    assert both.where("not coalesce(abs(u - item_cnt_month) + abs(p - price_mean) < 1e-6, false)").isEmpty()


def test_nearest_prices_total_only_records_of_requested_pairs(spark, small_root, monkeypatch):
    seen, validate = [], sales.validate_daily_sales
    monkeypatch.setattr(sales, "validate_daily_sales", lambda raw: seen.append(raw) or validate(raw))
    sales.nearest_month_price(spark, small_root)
    raw, req = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("daily_sales", "forecast_requests"))
    assert len(seen) == 1 and seen[0].count() == raw.join(req, ["shop_id", "item_id"], "left_semi").count() < raw.count()


def test_windows_take_prices_from_earlier_steps_or_the_nearest_month(spark):
    totals = spark.createDataFrame([(5, 10, 3, 1.0, 30.0), (5, 10, 7, 2.0, 70.0), (5, 10, 10, 4.0, 99.0), (5, 10, 15, 9.0, 15.0), (5, 10, 21, 8.0, 21.0)],
                                   "shop_id long, item_id long, date_block_num int, item_cnt_month double, price_mean double")
    req = spark.createDataFrame([(1, 5, 10), (2, 5, 99)], "ID long, shop_id long, item_id long")
    rows = {(r.ID, r.anchor): ([tuple(s) for s in r.steps], r.target) for r in sales.request_windows(req, sales.sales_histories(totals)).collect()}
    assert rows[1, 6] == ([(0.0, 70.0), (2.0, 70.0), (0.0, 70.0), (0.0, 70.0)], 4.0)
    assert rows[1, 18] == ([(0.0, 15.0), (0.0, 15.0), (0.0, 15.0), (8.0, 21.0)], 0.0)  # months 15 and 21 are equally near
    assert rows[1, 30] == ([(0.0, 21.0)] * 4, None) and rows[2, 6] == ([(0.0, None)] * 4, 0.0) and len(rows) == 6


def test_sales_are_dealt_once_and_requests_meet_their_history_once(spark, small_root):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(sales.monthly_sales(spark, small_root)).count("Exchange hashpartitioning") == 1
    req, histories, *_ = sales._vector_inputs(spark, small_root)
    windows = plan(sales.sequence_windows(req, histories))
    assert "Window" not in windows and windows.count("Join") - plan(histories).count("Join") == 1
