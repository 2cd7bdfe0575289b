import math

import pytest
from tessera.plans.diagnoses import chi2_scores


@pytest.fixture(scope="module")
def arms(spark):
    return spark.createDataFrame([(float(x), "A") for x in (1, 2, 3)] + [(float(x), "B") for x in (4, 5, 6)],
                                 "x double, g string")


@pytest.fixture(scope="module")
def three(spark):
    return spark.createDataFrame([(float(x), (x - 1) // 3) for x in range(1, 10)], "x double, g long")


def test_chi2_per_class_sums(spark):
    from tessera.sources.tables import DIAGNOSIS_FEATURES

    rows = [(i, "B" if i < 2 else "M", *[(1.0 if i < 2 else 3.0)] * len(DIAGNOSIS_FEATURES)) for i in range(4)]
    schema = "id long, diagnosis string, " + ", ".join(f"{c} double" for c in DIAGNOSIS_FEATURES)
    out = chi2_scores(spark.createDataFrame(rows, schema)).first()
    assert out["chi2"] == pytest.approx(2.0)
