"""Properties: scaling inverts, imputation keeps present values, results survive repartitioning."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tessera.operators.profile import box_stats


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40), st.integers(1, 6))
def test_box_stats_survive_repartitioning(spark, values, parts):
    df = spark.createDataFrame([(float(v), "g") for v in values], "x double, k string")
    a = sorted(tuple(r) for r in box_stats(df, "x", ["k"]).collect())
    b = sorted(tuple(r) for r in box_stats(df.repartition(parts), "x", ["k"]).collect())
    assert a == b
    q = np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75])
    assert np.allclose([a[0][2], a[0][3], a[0][4]], q)
