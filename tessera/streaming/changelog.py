"""Stream sinks that survive restarts.

``run_changelog`` writes each micro-batch of an update-mode aggregation to
its own ``batch_id`` partition, overwriting that partition if the batch is
replayed after a failure, so a restart from the checkpoint never duplicates
rows.  ``latest`` reads the newest row per key, the table's current state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_changelog(updates: DataFrame, path: str, checkpoint: str) -> None:
    """Run an update-mode streaming aggregation until the available input is consumed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    _available_now(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream whose micro-batches are handled by an idempotent function."""
    _available_now(stream.writeStream.foreachBatch(handle), checkpoint)


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row of each key in a changelog table."""
    log = spark.read.parquet(path)
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
