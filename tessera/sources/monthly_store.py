"""A persistent, idempotent store of monthly shop-item sale totals.

Clean daily records are merged batch by batch.  The store keeps two Parquet
tables under one folder, both split by month (``date_block_num``) and by a
bucket of the shop-item pair:

* ``records``: every distinct clean record merged so far;
* ``totals``: one row per (shop_id, item_id, date_block_num) with the
  summed units, the mean price and the number of records.

A merge reads and writes only the parts (month and bucket) that its records
fall in.  It appends the records not yet stored, then recomputes the totals of
every part whose totals don't count all of its records.  So a batch loaded
twice writes nothing, batches may come in any order, late records update the
month they belong to however old it is, and a merge interrupted between the
two steps is healed by loading the batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "sale_date date, date_block_num int, shop_id bigint, item_id bigint, item_price double, item_cnt_day double"
TOTALS = "shop_id bigint, item_id bigint, date_block_num int, item_cnt_month double, price_mean double, n_records bigint"
RECORD_COLUMNS = [c.split(" ")[0] for c in RECORDS.split(", ")]
TOTAL_COLUMNS = [c.split(" ")[0] for c in TOTALS.split(", ")]
KEY = ["shop_id", "item_id", "date_block_num"]
PART = ["date_block_num", "bucket"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def monthly_totals(records: DataFrame, *by: str) -> DataFrame:
    """Aggregate clean records to one row per shop, item and month; ``by`` are columns to keep that these determine."""
    return records.groupBy(*KEY, *by).agg(
        F.sum("item_cnt_day").alias("item_cnt_month"),
        F.avg("item_price").alias("price_mean"),
        F.count(F.lit(1)).alias("n_records"),
    )


def _folders(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """The folder of each part (month, bucket) that a table has."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{PART[0]}=*/{PART[1]}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = [str(f.getPath().toString()) for f in found]
    return {tuple(int(part.split("=")[1]) for part in name.split("/")[-2:]): name for name in names}


class MonthlySalesStore:
    """Monthly totals kept current by idempotent merges of clean records.

    ``buckets`` is the number of buckets in each month.  It is fixed when the
    store is first written; an existing store keeps its own.  Without it, the
    first batch's busiest month gets a bucket for each million records, so name
    it for a store that starts small and will grow.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.records_path = f"{self.path}/records"
        self.totals_path = f"{self.path}/totals"
        self.layout_path = f"{self.path}/layout"
        self.buckets = self.spark.read.parquet(self.layout_path).first().buckets if _exists(spark, f"{self.layout_path}/_SUCCESS") else buckets

    def _read(self, path: str, schema: str, parts: list[tuple[int, int]] | None = None) -> DataFrame:
        """The stored rows of the table at ``path``, or only those of some parts: other folders are not even listed."""
        folders = _folders(self.spark, path)
        chosen = [path] if parts is None and folders else [folders[p] for p in parts or () if p in folders]
        schema = f"{schema}, bucket int"
        return self.spark.read.schema(schema).option("basePath", path).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def records(self) -> DataFrame:
        return self._read(self.records_path, RECORDS).select(*RECORD_COLUMNS)

    def totals(self) -> DataFrame:
        return self._read(self.totals_path, TOTALS).select(*TOTAL_COLUMNS)

    def merge(self, batch: DataFrame) -> list[tuple[int, int]]:
        """Merge one batch of clean records (repeats within the batch count once).

        Returns the parts, as (month, bucket), whose totals were written.
        """
        # The batch is read several times.  It is a deterministic function of its input,
        # so a cached copy lost with an executor is recomputed to the same rows.
        loaded = batch.select(*RECORD_COLUMNS).persist()
        if not _exists(self.spark, f"{self.layout_path}/_SUCCESS"):
            if self.buckets is None:
                busiest = loaded.groupBy("date_block_num").count().agg(F.max("count")).first()[0]
                self.buckets = 1 + (busiest or 0) // 1_000_000
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).coalesce(1).write.mode("overwrite").parquet(self.layout_path)
        batch = loaded.withColumn("bucket", F.pmod(F.xxhash64("shop_id", "item_id"), F.lit(self.buckets)).cast("int"))
        parts = [tuple(r) for r in batch.select(*PART).distinct().collect()]
        stored = self._read(self.records_path, RECORDS, parts)
        # Grouped with the stored records, repeats in the batch and records already stored are found in one shuffle, without sorting.
        both = batch.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
        new = both.groupBy(*RECORD_COLUMNS, "bucket").agg(F.bool_and("_new").alias("_new")).filter("_new").drop("_new")
        self._write(new, self.records_path, "append")
        loaded.unpersist()
        return self._refresh(parts)

    def _refresh(self, parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Recompute the totals of those parts that don't count all of their records."""
        records, totals = self._read(self.records_path, RECORDS, parts), self._read(self.totals_path, TOTALS, parts)
        missing = records.select(*PART, F.lit(1).alias("n")).unionByName(totals.select(*PART, (-F.col("n_records")).alias("n")))
        parts = [tuple(r) for r in missing.groupBy(*PART).agg(F.sum("n").alias("n")).where("n != 0").select(*PART).collect()]
        if parts:
            self._write(monthly_totals(self._read(self.records_path, RECORDS, parts), "bucket"), self.totals_path, "overwrite")
        return parts

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        """Write rows to their parts; ``overwrite`` replaces only parts that have rows.

        Adaptive execution sizes the tasks, so a hot part is written by several
        tasks and small parts share one.
        """
        rows.hint("rebalance", *PART).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*PART).parquet(path)
