"""Where jobs keep intermediate and output files.

Jobs that cut lineage or write side outputs use the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage (HDFS, object
store); a job never falls back to a machine-local folder there. Only a ``local[...]`` session with
no checkpoint folder set gets a fresh temporary one, which is how tests and single-machine runs
work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder (HDFS or object storage) "
            "so that jobs can cut lineage and survive the loss of executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starmart/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so nothing upstream runs twice and a lost executor costs no more
    than rereading its part.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
