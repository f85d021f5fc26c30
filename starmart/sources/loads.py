"""Tables that grow by loads, each of which is added once.

A load writes its rows of every table into folders of its own, ``<root>/<table>/<load>__<attempt>``, and is
published by one empty file ``<root>/published/<load>__<attempt>`` when all of them are complete. Readers see
published loads only. So a load that stops half way leaves nothing behind that counts, and can simply run
again; one that was published is never repeated. Nothing stored is moved or changed. One writer at a time
adds loads to a root.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import folder_names

PUBLISHED = "published"


def published_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder name of every published load, by its name, in order."""
    return {name.rsplit("__", 1)[0]: name for name in folder_names(spark, f"{root.rstrip('/')}/{PUBLISHED}")}


def add_load(spark: SparkSession, root: str, load: str, tables: dict[str, DataFrame]) -> None:
    """Add the rows in ``tables`` as ``load``; does nothing if a load of that name was published before."""
    root = root.rstrip("/")
    if load in published_loads(spark, root):
        return
    folder = f"{load}__{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{root}/{item[0]}/{folder}"), tables.items()))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{PUBLISHED}/{folder}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def read_loaded(spark: SparkSession, root: str, table: str, schema: str, load_column: str | None = None) -> DataFrame:
    """All published rows of ``table``; empty before the first load that has it.

    ``load_column`` adds the name of the load that each row came with.
    """
    root = root.rstrip("/")
    folders = set(published_loads(spark, root).values()) & set(folder_names(spark, f"{root}/{table}"))
    if not folders:
        rows = spark.createDataFrame([], schema)
        return rows.withColumn(load_column, F.lit(None).cast("string")) if load_column else rows
    rows = spark.read.schema(schema).parquet(*[f"{root}/{table}/{folder}" for folder in sorted(folders)])
    load = F.regexp_extract("_metadata.file_path", r"/([^/]+)__[0-9a-f]{32}/[^/]+$", 1)
    return rows.select("*", load.alias(load_column)) if load_column else rows
