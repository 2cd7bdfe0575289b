"""Queries whose results are estimates, models or samples, against direct computations and the laws they keep."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.plans import diagnoses, passengers, sales


def test_distinct_items_are_close(spark, root):
    exact = sales.clean_sales(spark, root).groupBy("shop_id", "date_block_num").agg(F.count_distinct("item_id").alias("exact"))
    both = sales.approx_distinct_items_per_shop_month(spark, root).join(exact, ["shop_id", "date_block_num"], "full").toPandas()
    assert len(both) and (abs(both["items"] - both.exact) <= 0.05 * both.exact).all()


def test_price_quantiles_have_about_their_rank(spark, root):
    items = spark.read.parquet(f"{root}/catalog_items.parquet")
    prices = sales.clean_sales(spark, root).join(items, "item_id").select("item_category_id", "item_price").toPandas().groupby("item_category_id").item_price
    found = sales.approx_price_quantiles_by_category(spark, root).collect()
    assert len(found) == 5 * prices.ngroups
    for r in found:
        own = np.sort(prices.get_group(r.item_category_id).to_numpy())
        low, high = np.searchsorted(own, r.price, "left") + 1, np.searchsorted(own, r.price, "right")
        assert low <= high and low - 0.01 * len(own) - 1 <= r.q * len(own) <= high + 0.01 * len(own) + 1


@pytest.fixture(scope="module")
def cases(spark, root):
    return spark.read.parquet(f"{root}/diagnoses.parquet").toPandas()


def test_holdout_split_is_fair_and_stable(spark, root, cases):
    split = diagnoses.diagnosis_holdout_split(spark, root).toPandas().merge(cases[["id", "diagnosis"]], on="id")
    assert len(split) == len(cases)
    for own in [split, *(g for _, g in split.groupby("diagnosis"))]:
        assert abs((own.split == "train").mean() - 0.7) <= 3 * np.sqrt(0.21 / len(own))
    again = diagnoses.split_table(diagnoses.diagnoses(spark, root).repartition(7)).toPandas()
    assert set(map(tuple, again[["id", "split"]].to_numpy())) == set(map(tuple, split[["id", "split"]].to_numpy()))


def test_sampled_points_are_records_of_their_class(spark, root, cases):
    found = diagnoses.diagnosis_sample_points(spark, root).collect()
    records = cases.set_index("id")
    assert {c: sum(r.diagnosis == c for r in found) for c in "BM"} == {c: min(200, int((cases.diagnosis == c).sum())) for c in "BM"}
    assert len({r.id for r in found}) == len(found)
    for r in found[::20]:
        assert records.diagnosis[r.id] == r.diagnosis and len(r.features) == 30
        assert all(v == records[name][r.id] or v is None for name, v in r.features.items())


def test_correlated_features_are_dropped_in_order(spark, root, cases):
    r, kept, expected = cases[diagnoses.FEATURES].corr().abs(), [], {}
    for name in diagnoses.FEATURES:
        expected[name] = next((k for k in kept if r.loc[name, k] > 0.9), None)
        kept += [name] if expected[name] is None else []
    found = {x.feature: x.dropped_for for x in diagnoses.diagnosis_prune_correlated(spark, root).collect()}
    assert found == expected and any(expected.values())


def test_component_variances_equal_numpy(spark, root, cases):
    x = cases[diagnoses.FEATURES].dropna()
    values = np.sort(np.linalg.eigvalsh(np.cov(((x - x.mean()) / (x.max() - x.min())).T)))[::-1]
    found = diagnoses.diagnosis_pca_variance(spark, root).orderBy("component").toPandas()
    assert np.allclose(found.ratio, values / values.sum(), atol=1e-9) and np.allclose(found.cumulative, found.ratio.cumsum())


def test_forest_finds_most_cases(spark, root):
    cells = diagnoses.diagnosis_forest_classifier(spark, root).collect()
    n = sum(r.n for r in cells)
    assert len(cells) == 4 and cells[0].accuracy == pytest.approx(sum(r.n for r in cells if r.actual == r.predicted) / n) and cells[0].accuracy >= 0.9
    report = diagnoses.diagnosis_threshold_report(spark, root).orderBy("threshold_percent").toPandas()
    assert report.threshold_percent.tolist() == list(range(0, 101, 5))
    assert (report[["found_m", "missed_m", "false_m", "cleared_b"]].sum(axis=1) == n).all()
    assert report.sensitivity.is_monotonic_decreasing and report.specificity.is_monotonic_increasing
    assert (report[["sensitivity", "specificity"]].min(axis=1) >= 0.85).any()


def test_thresholds_include_equal_scores(spark):
    scores = spark.createDataFrame([("M", 1.0), ("M", 0.05), ("B", 0.0), ("B", 0.3)], "diagnosis string, score double")
    found = {r.threshold_percent: tuple(r)[1:5] for r in diagnoses.threshold_report(scores).collect()}
    assert found[0] == (2, 0, 2, 0) and found[5] == (2, 0, 1, 1) and found[10] == (1, 1, 1, 1) and found[100] == (1, 1, 0, 2)
    empty = diagnoses.threshold_report(scores.limit(0)).collect()
    assert len(empty) == 21 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, None, None)}


def test_tree_scores_every_unlabelled_passenger(spark, root):
    predicted = passengers.survival_decision_tree(spark, root).toPandas()
    rows = spark.read.parquet(f"{root}/passengers.parquet").toPandas()
    assert sorted(predicted.PassengerId) == sorted(rows.PassengerId[rows.Survived.isna()]) and set(predicted.predicted) <= {0, 1}
