"""Session helpers: shared working folders and the defaults the jobs expect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and persistent tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a folder of its own, since a machine-local folder is
    not shared between executors of a real cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path (not yet created) for one run of a job."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result twice and the two
    reads must agree exactly (sketch-based bucket edges, fitted statistics).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def training_rows(df: DataFrame, *key: str) -> DataFrame:
    """Materialise rows that many models learn from, dealt by ``key`` to as many tasks as run at once.

    Growing a forest, each task sends statistics of every node.  With more
    partitions that traffic grows, and with fewer some cores stay idle.  ``key``
    identifies rows; their order is fixed, so the same rows give the same forest.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return checkpoint(df.repartition(tasks, *key).sortWithinPartitions(*key))


def stored_result(spark: SparkSession, name: str, fingerprint: str, compute):
    """Read a result table written earlier for the same inputs, or compute and write it.

    Tuning results are expensive and depend only on their input files, so a
    job that needs them (a refit, a submission) reads the table the tuning
    job wrote instead of tuning again.  ``compute`` returns a DataFrame.
    """
    path = f"{shared_dir(spark)}/tessera/results/{name}-{fingerprint}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.read.parquet(path)
    df = compute()
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
