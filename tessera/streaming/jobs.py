"""Streaming jobs over the domain tables: sales per shop and month, game retention, station days.

Each job reads its table as an unbounded file stream with the declared
schema, runs until the available input is consumed and returns the current
result table.  All files that have arrived since the last run make one
micro-batch, so the time of a run follows their rows, not their number.  Re-running a job with the same ``path`` resumes from its
checkpoint and ends in the same table as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.sales import CLEAN_SALES_SQL, validate_daily_sales
from tessera.session import new_run_dir
from tessera.sources.monthly_store import MonthlySalesStore
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.changelog import latest, run_batches, run_changelog


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one table: its folder of part files, or its single file within ``root``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)


def stream_monthly_shop_units(spark: SparkSession, root: str, path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Units and counted records per shop and month, kept current from a stream of daily sales.

    Each micro-batch is validated (invalid rows go to a per-batch quarantine
    partition and are counted by reason in ``invalid_counts``), and its clean records are merged into the idempotent monthly
    store, which counts a record once across the whole stream however late it
    arrives and rewrites only the parts that the batch touches.  A replayed batch
    rewrites its own partitions and adds no record twice.  ``files_per_batch``
    bounds a micro-batch; each further batch reads the stored records of its months again.
    """
    path = path or new_run_dir(spark, "stream_monthly_shop_units")
    store = MonthlySalesStore(spark, f"{path}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean, quarantined = validate_daily_sales(batch)
        quarantined = quarantined.persist()
        counts = quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
        for name, side in (("quarantine", quarantined), ("invalid_counts", counts)):
            (side.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{path}/{name}"))
        quarantined.unpersist()
        store.merge(clean)

    run_batches(_stream(spark, root, "daily_sales", files_per_batch), handle, f"{path}/checkpoint")
    return store.totals().groupBy("shop_id", "date_block_num").agg(
        F.sum("item_cnt_month").alias("units"), F.sum("n_records").alias("records"))


def stream_gate_retention(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Retention rates per gate version over all players seen so far, each player counted once."""
    path = path or new_run_dir(spark, "stream_gate_retention")
    players = _stream(spark, root, "player_tests").dropDuplicates(["userid"])
    rates = players.groupBy("version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("retention_1").cast("double")).alias("ret1"),
        F.avg(F.col("retention_7").cast("double")).alias("ret7"),
        F.avg((F.col("retention_1") & F.col("retention_7")).cast("double")).alias("both"))
    run_changelog(rates, f"{path}/rates", f"{path}/checkpoint")
    return latest(spark, f"{path}/rates", ["version"], ["n", "ret1", "ret7", "both"])


def stream_station_daily_rentals(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Daily rental totals per station from a stream of hourly records, each station-hour counted once."""
    path = path or new_run_dir(spark, "stream_station_daily_rentals")
    ts = F.try_to_timestamp(F.col("datetime"), F.lit("yyyy-MM-dd HH:mm:ss"))
    hours = (_stream(spark, root, "hourly_rentals")
             .filter(F.col("count").isNotNull() & ts.isNotNull())
             .dropDuplicates(["station_id", "datetime"])
             .withColumn("day", F.to_date(ts)))
    daily = hours.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("casual").cast("long").alias("casual"),
        F.sum("registered").cast("long").alias("registered"), F.sum("count").cast("long").alias("rentals"))
    run_changelog(daily, f"{path}/daily", f"{path}/checkpoint")
    return latest(spark, f"{path}/daily", ["station_id", "day"], ["hours", "casual", "registered", "rentals"])


STREAM_GATE_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_tests)
SELECT version, count(*) AS n, avg(retention_1::INT) AS ret1, avg(retention_7::INT) AS ret7,
       avg((retention_1 AND retention_7)::INT) AS both
FROM p GROUP BY version
"""

STREAM_STATION_DAILY_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, datetime) * FROM hourly_rentals
           WHERE count IS NOT NULL AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT station_id, strptime(datetime, '%Y-%m-%d %H:%M:%S')::DATE AS day, count(*) AS hours,
       sum(casual)::BIGINT AS casual, sum(registered)::BIGINT AS registered, sum(count)::BIGINT AS rentals
FROM r GROUP BY ALL
"""

STREAM_MONTHLY_SHOP_UNITS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT shop_id, date_block_num, sum(item_cnt_day) AS units, count(*) AS records FROM clean GROUP BY ALL
"""
