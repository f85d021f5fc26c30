"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

AVAILABLE_NOW = {"availableNow": True}


def read_arrivals(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 2) -> DataFrame:
    """Parquet files landing in ``path`` read as a stream, a few files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def finish(queries: list[StreamingQuery], trigger: dict) -> None:
    """Wait for bounded (available-now) runs to drain; leave continuous runs running."""
    if trigger.get("availableNow") or trigger.get("once"):
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it makes a retried batch idempotent."""
    return f"{root}/batch_id={batch_id:012d}"
