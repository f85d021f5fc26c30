"""Jobs that find out how the source tables hang together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.discovery import minimal_keys, references
from starmart.sources.tables import SOURCE_TABLES

TABLES = (*SOURCE_TABLES, "order_tracking")


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables with all columns that they have, declared or not."""
    return {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in TABLES}


def key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies the rows of a source table."""
    tables = _tables(spark, source_dir)
    with ThreadPoolExecutor(max_workers=4) as pool:
        keys = dict(zip(tables, pool.map(minimal_keys, tables.values())))
    rows = [(name, ",".join(key), len(key)) for name, found in keys.items() for key in found]
    return spark.createDataFrame(rows, "table_name string, column_names string, column_count int")


def reference_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the source tables that refer to other columns."""
    return references(_tables(spark, source_dir))
