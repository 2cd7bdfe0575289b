import numpy as np
import pandas as pd

from tessera.operators import ranks


def test_midranks_example(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "x double")
    got = {r["x"]: (r["midrank"], r["ties"]) for r in ranks.midranks(df, "x").collect()}
    assert got == {10.0: (1.0, 1), 20.0: (2.5, 2), 30.0: (4.0, 1)}


def test_quantiles_match_pandas_and_survive_repartition(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"x": rng.integers(0, 500, 4000).astype(float), "g": rng.integers(0, 4, 4000)})
    pdf.loc[::97, "x"] = np.nan  # missing values are skipped
    sdf = spark.createDataFrame(pdf).repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = ranks.exact_quantiles(sdf, "x", probs, ["g"]).toPandas().sort_values(["g", "q"])
    want = pdf.dropna().groupby("g")["x"].quantile(probs).values
    assert np.allclose(got["x"].values, want)


def test_string_ranks_follow_byte_order(spark):
    # made-up words; the short and accented ones test the order proxy's padding
    words = ["ab", "ab ", "a", "", "é", "Äb", "b", "ab", "a\\", "zz", "a b"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["start"] for r in ranks.midranks(df, "w").collect()}
    ordered = sorted(set(words), key=lambda s: s.encode("utf-8"))
    pos, want = 0, {}
    for w in ordered:
        want[w] = pos
        pos += words.count(w)
    assert got == want


def test_positions_cover_every_row(spark):
    df = spark.createDataFrame([(v, "a") for v in [3.0, 1.0, 3.0, 2.0, 3.0]], "x double, g string")
    rows = sorted((r["i"], r["x"]) for r in ranks.positions(df, "x", ["g"]).collect())
    assert rows == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 3.0), (5, 3.0)]


def test_ranks_do_not_depend_on_buckets(spark):
    # Texts with a common start, so that only their ends tell them apart.
    rows = [("a" if i % 3 else "b", f"the same long beginning {i * 37 % 101:03d}") for i in range(400)] + [(None, "x"), ("a", None)]
    df = spark.createDataFrame(rows, "g string, w string")
    few, many = (ranks.rank_values(df, "w", ["g"], bucket_values=n) for n in (10**6, 9))
    found = lambda r: sorted((x.g, x.w, x.start, x.ties, x.n) for x in r.values.collect())
    assert found(few) == found(many)
    sizes = [r["count"] for r in many.values.groupBy("_bucket").count().collect()]
    assert len(sizes) >= 15 and max(sizes) < 40
