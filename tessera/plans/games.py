"""Two-arm game experiment: does moving the first gate change play and retention?

Players are deduplicated (a repeated user id carries an identical row), the
single extreme value of rounds played is removed, and the arms gate_30 and
gate_40 are compared on rounds played and retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import bool_text
from tessera.functions.distributions import normal_two_sided_p
from tessera.operators.aggregate import group_summary
from tessera.operators.profile import describe_numeric, histogram, key_uniqueness
from tessera.operators.ranks import midranks
from tessera.operators.relational import drop_extreme
from tessera.operators.stats import ab_verdict, shapiro_wilk, two_sample_tests
from tessera.sources.tables import read_table

ARM_A, ARM_B = "gate_30", "gate_40"


def players(spark: SparkSession, root: str) -> DataFrame:
    """Player rows with exact repeats kept once."""
    return read_table(spark, root, "player_tests").distinct()


def trimmed_players(spark: SparkSession, root: str) -> DataFrame:
    return drop_extreme(players(spark, root), "sum_gamerounds")


def player_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return key_uniqueness(read_table(spark, root, "player_tests"), "userid")


PLAYER_KEY_UNIQUENESS_SQL = """
SELECT count(*) AS rows, count(DISTINCT userid) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_tests)) AS repeated_rows,
       count(*) = count(DISTINCT userid) AS "unique"
FROM player_tests
"""


def describe_gamerounds(spark: SparkSession, root: str) -> DataFrame:
    """describe() of rounds played before ('raw') and after ('trimmed') removing the extreme value."""
    p = players(spark, root)
    raw = describe_numeric(p, "sum_gamerounds").select(F.lit("raw").alias("stage"), "statistic", "value")
    trimmed = describe_numeric(drop_extreme(p, "sum_gamerounds"), "sum_gamerounds").select(
        F.lit("trimmed").alias("stage"), "statistic", "value")
    return raw.unionByName(trimmed)


_DESCRIBE_STAGE = """
  SELECT '{stage}' AS stage, unnest(['count','mean','std','min','p01','p05','p10','p20','p50','p80','p90','p95','p99','max']) AS statistic,
         unnest([count(*)::DOUBLE, avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.01), quantile_cont(x, 0.05),
                 quantile_cont(x, 0.10), quantile_cont(x, 0.20), quantile_cont(x, 0.50), quantile_cont(x, 0.80),
                 quantile_cont(x, 0.90), quantile_cont(x, 0.95), quantile_cont(x, 0.99), max(x)]) AS value
  FROM {src}"""

DESCRIBE_GAMEROUNDS_SQL = (
    "WITH p AS (SELECT DISTINCT * FROM player_tests), "
    "r AS (SELECT sum_gamerounds::DOUBLE AS x FROM p), "
    "t AS (SELECT sum_gamerounds::DOUBLE AS x FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)) "
    + _DESCRIBE_STAGE.format(stage="raw", src="r") + " UNION ALL " + _DESCRIBE_STAGE.format(stage="trimmed", src="t")
)


def drop_extreme_gamerounds(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_players(spark, root)


DROP_EXTREME_GAMEROUNDS_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests)
SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)
"""


def gamerounds_by_arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """n, median, mean, std and max per arm, for all players and per retention segment ('True-False')."""
    t = trimmed_players(spark, root)
    seg = F.concat(bool_text("retention_1"), F.lit("-"), bool_text("retention_7"))
    stacked = t.select("version", "sum_gamerounds", F.explode(F.array(F.lit("All"), seg)).alias("segment"))
    s = group_summary(stacked, ["version", "segment"], "sum_gamerounds")
    return s.select("version", "segment", "n", "median", "mean", "std", F.col("max").cast("long").alias("max"))


GAMEROUNDS_BY_ARM_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests),
t AS (SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)),
s AS (SELECT version, 'All' AS segment, sum_gamerounds FROM t
      UNION ALL
      SELECT version, (CASE WHEN retention_1 THEN 'True' ELSE 'False' END) || '-' ||
                      (CASE WHEN retention_7 THEN 'True' ELSE 'False' END), sum_gamerounds FROM t)
SELECT version, segment, count(*) AS n, quantile_cont(sum_gamerounds::DOUBLE, 0.5) AS median,
       avg(sum_gamerounds::DOUBLE) AS mean, stddev_samp(sum_gamerounds::DOUBLE) AS std, max(sum_gamerounds) AS max
FROM s GROUP BY version, segment
"""


def retention_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of true/false for day-1 and day-7 retention, side by side."""
    t = trimmed_players(spark, root)
    agg = t.agg(F.count(F.lit(1)).alias("_n"),
                *[F.count(F.when(F.col(c) == v, 1)).alias(f"{c}_{v}")
                  for c in ("retention_1", "retention_7") for v in (True, False)])
    rows = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(v).alias("value"), F.col(f"retention_1_{v}").alias("ret1_count"),
                 F.col(f"retention_7_{v}").alias("ret7_count")) for v in (True, False)])).alias("_v"))
    return rows.select("_v.value", "_v.ret1_count", "_v.ret7_count",
                       F.try_divide(F.col("_v.ret1_count").cast("double"), F.col("_n")).alias("ret1_ratio"),
                       F.try_divide(F.col("_v.ret7_count").cast("double"), F.col("_n")).alias("ret7_ratio"))


RETENTION_VALUE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests),
t AS (SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)),
v AS (SELECT unnest([true, false]) AS value)
SELECT value, (SELECT count(*) FROM t WHERE retention_1 = v.value) AS ret1_count,
       (SELECT count(*) FROM t WHERE retention_7 = v.value) AS ret7_count,
       (SELECT count(*) FROM t WHERE retention_1 = v.value) / (SELECT count(*) FROM t) AS ret1_ratio,
       (SELECT count(*) FROM t WHERE retention_7 = v.value) / (SELECT count(*) FROM t) AS ret7_ratio
FROM v
"""


def retention_rates(df: DataFrame) -> DataFrame:
    r1, r7 = F.col("retention_1").cast("double"), F.col("retention_7").cast("double")
    return df.groupBy("version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r1).alias("ret1"), F.avg(r7).alias("ret7"),
        F.avg((F.col("retention_1") & F.col("retention_7")).cast("double")).alias("both"))


def gate_retention_rates(spark: SparkSession, root: str) -> DataFrame:
    return retention_rates(trimmed_players(spark, root))


GATE_RETENTION_RATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests),
t AS (SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p))
SELECT version, count(*) AS n, avg(retention_1::INT) AS ret1, avg(retention_7::INT) AS ret7,
       avg((retention_1 AND retention_7)::INT) AS both
FROM t GROUP BY version
"""


def gamerounds_midranks(spark: SparkSession, root: str) -> DataFrame:
    """Midrank and tie size of every distinct rounds value over both arms, with the arm counts."""
    t = trimmed_players(spark, root)
    mr = midranks(t, "sum_gamerounds")
    arms = t.groupBy("sum_gamerounds").agg(F.count(F.when(F.col("version") == ARM_A, 1)).alias("n_gate_30"),
                                           F.count(F.when(F.col("version") == ARM_B, 1)).alias("n_gate_40"))
    return mr.join(arms, "sum_gamerounds").select("sum_gamerounds", "ties", "midrank", "n_gate_30", "n_gate_40")


GAMEROUNDS_MIDRANKS_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests),
t AS (SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)),
c AS (SELECT sum_gamerounds, count(*) AS ties, count(*) FILTER (WHERE version = 'gate_30') AS n_gate_30,
             count(*) FILTER (WHERE version = 'gate_40') AS n_gate_40 FROM t GROUP BY sum_gamerounds)
SELECT sum_gamerounds, ties,
       coalesce(sum(ties) OVER (ORDER BY sum_gamerounds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         + (ties + 1) / 2.0 AS midrank, n_gate_30, n_gate_40
FROM c
"""


def gate_normality(spark: SparkSession, root: str) -> DataFrame:
    return shapiro_wilk(trimmed_players(spark, root), "sum_gamerounds", "version")


def gate_two_sample_tests(spark: SparkSession, root: str) -> DataFrame:
    return two_sample_tests(trimmed_players(spark, root), "sum_gamerounds", "version", ARM_A, ARM_B)


def gate_ab_verdict(spark: SparkSession, root: str) -> DataFrame:
    """End to end: uniqueness check, extreme value removed, both arms named, verdict on rounds played."""
    raw = read_table(spark, root, "player_tests")
    report = key_uniqueness(raw, "userid").first()
    if report is not None and not report["unique"]:
        print(f"player ids repeat: {report['rows']} rows, {report['distinct_ids']} distinct ids, "
              f"{report['repeated_rows']} exact repeats removed")
    arms = trimmed_players(spark, root).filter(F.col("version").isin(ARM_A, ARM_B))
    return ab_verdict(arms, "sum_gamerounds", "version", ARM_A, ARM_B)


def gamerounds_histogram_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return histogram(trimmed_players(spark, root), "sum_gamerounds", 10, ["version"])


GAMEROUNDS_HISTOGRAM_BY_ARM_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests),
t AS (SELECT * FROM p WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM p)),
r AS (SELECT version, min(sum_gamerounds)::DOUBLE AS lo, max(sum_gamerounds)::DOUBLE AS hi FROM t GROUP BY version),
b AS (SELECT t.version, CASE WHEN r.hi > r.lo THEN least(floor((t.sum_gamerounds - r.lo) * 10 / (r.hi - r.lo)), 9) ELSE 0 END AS bin
      FROM t JOIN r USING (version)),
c AS (SELECT version, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT version, lo, hi, unnest(range(0, 10)) AS bin FROM r)
SELECT g.version, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 AS hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.version = c.version AND g.bin = c.bin
"""


def retention_tests(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-proportion z-test of day-1, day-7 and joint retention between two arms, with a 95% interval of the difference."""
    kept = {"ret1": F.col("retention_1"), "ret7": F.col("retention_7"), "both": F.col("retention_1") & F.col("retention_7")}
    count = lambda arm, c: F.count(F.when((F.col("version") == arm) & c, 1)).cast("double")
    totals = df.agg(*(count(arm, F.lit(True)).alias(n) for arm, n in ((a, "n_a"), (b, "n_b"))),
                    *(count(arm, c).alias(f"{m}_{side}") for m, c in kept.items() for arm, side in ((a, "a"), (b, "b"))))
    rows = totals.select("n_a", "n_b", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_a").alias("k_a"), F.col(f"{m}_b").alias("k_b")) for m in kept))))
    rows = rows.withColumns({"rate_a": F.try_divide("k_a", "n_a"), "rate_b": F.try_divide("k_b", "n_b")})
    share, diff = F.try_divide(F.col("k_a") + F.col("k_b"), F.col("n_a") + F.col("n_b")), F.col("rate_b") - F.col("rate_a")
    spread = lambda p, n: F.try_divide(p * (1 - p), F.col(n))
    z = F.try_divide(diff, F.sqrt(spread(share, "n_a") + spread(share, "n_b")))
    reach = 1.959964 * F.sqrt(spread(F.col("rate_a"), "n_a") + spread(F.col("rate_b"), "n_b"))
    tested = rows.select("measure", "rate_a", "rate_b", diff.alias("diff"), z.alias("z"), (diff - reach).alias("lower"), (diff + reach).alias("upper"))
    tested = tested.withColumn("p_value", normal_two_sided_p("z"))
    verdict = F.when(F.col("p_value") < 0.05, "Reject H0").otherwise("Fail to Reject H0")
    return tested.select("measure", "rate_a", "rate_b", "diff", "z", "p_value", "lower", "upper", verdict.alias("hypothesis"))


def gate_retention_tests(spark: SparkSession, root: str) -> DataFrame:
    """Whether retention differs between the arms, the question on which the place of the gate rests."""
    return retention_tests(trimmed_players(spark, root), ARM_A, ARM_B)
