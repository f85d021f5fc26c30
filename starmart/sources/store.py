"""Storing the model as Parquet, one complete set of tables per run.

``write_model`` writes all tables of a run into a folder of their own, ``<root>/runs/<run_id>/<table>``.
Only when every table is there does it publish the run, by creating one empty file in
``<root>/current/`` whose name holds a growing number and the run's id. ``read_model`` lists that folder
and reads the run with the highest number. So a reader always gets six tables of one run, whatever a
writer is doing, and never changes anything itself; a run that stops early is never seen. Nothing is
moved or overwritten, which on object stores would mean copying. Earlier runs stay for readers that
still use them and for going back; delete old folders under ``runs`` as your retention requires.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RUNS = "runs"
CURRENT = "current"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path`` of any Hadoop file system, sorted; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _publish(spark: SparkSession, root: str, run_id: str) -> None:
    published = folder_names(spark, f"{root}/{CURRENT}")
    number = int(published[-1].split("_")[0]) + 1 if published else 1
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{CURRENT}/{number:012d}_{run_id}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, False).close()


def write_counted(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the number of rows written.

    The count reads the written files without their columns (Parquet row-group metadata), so
    the plan of ``df`` runs once.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_model(model: dict[str, DataFrame], root: str, run_id: str | None = None) -> dict[str, int]:
    """Write every table of ``model`` under ``root`` as one set and publish it; returns rows written.

    The tables' writes are independent Spark jobs and are submitted concurrently.
    """
    if not model:
        return {}
    spark = next(iter(model.values())).sparkSession
    root = root.rstrip("/")
    run_id = run_id or uuid.uuid4().hex
    with ThreadPoolExecutor(max_workers=len(model)) as pool:
        futures = {name: pool.submit(write_counted, df, f"{root}/{RUNS}/{run_id}/{name}") for name, df in model.items()}
        written = {name: f.result() for name, f in futures.items()}
    _publish(spark, root, run_id)
    return written


def read_model(spark: SparkSession, root: str, names: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
    """Tables of the run published last."""
    root = root.rstrip("/")
    published = folder_names(spark, f"{root}/{CURRENT}")
    if not published:
        raise FileNotFoundError(f"no model has been published under {root}")
    run_id = published[-1].split("_", 1)[1]
    return {name: spark.read.parquet(f"{root}/{RUNS}/{run_id}/{name}") for name in names}


def register_views(model: dict[str, DataFrame]) -> None:
    """Expose each model table to Spark SQL under its lower-case name."""
    for name, df in model.items():
        df.createOrReplaceTempView(name.lower())


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Compute ``df`` once and keep it for several consumers; call ``unpersist()`` when done.

    Cached blocks lost with an executor are recomputed from lineage, so use this only for
    deterministic plans; plans whose output must not change between computations (sampled
    layouts, generated keys) are written to the checkpoint folder instead.
    """
    cached = df.persist(level)
    cached.count()
    return cached
