"""Heaviest sellers of the order-line stream with bounded memory.

A Misra-Gries summary keeps at most ``capacity`` counters. Each micro-batch is first counted
exactly per seller (a distributed aggregation) and all its counts are merged with the stored summary.
Then the summary is pruned back once: the (capacity + 1)-th largest merged count is subtracted from
every counter and non-positive counters are dropped. The
subtracted amounts add up to ``slack``, which bounds how much any seller is undercounted, and
never exceeds (rows seen) / (capacity + 1). Reporting ``count + slack`` therefore never
undercounts and overcounts by at most that bound; any seller with more than rows / (capacity + 1)
lines is guaranteed to be in the summary.

Only the summary (at most ``capacity`` rows, and one without a seller that holds ``slack`` and the rows
seen, so that both outlive a batch in which all counters cancel out) is stored between batches, under
``summary/batch_id=N``; a retried batch rewrites its own folder from the previous batch's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import folder_names
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.common import AVAILABLE_NOW, batch_path, finish, read_arrivals

DEFAULT_CAPACITY = 2000
SUMMARY = "seller_id string, n bigint, slack bigint, total bigint"


def _previous_summary(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The summary of the last batch before ``batch_id``; only its folder is read."""
    folders = folder_names(spark, f"{root}/summary")
    earlier = [name for name in folders if name.startswith("batch_id=") and int(name.split("=")[1]) < batch_id]
    return spark.read.schema(SUMMARY).parquet(f"{root}/summary/{earlier[-1]}") if earlier else None


def fold_counts(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, capacity: int) -> None:
    merged = batch.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    slack = earlier = 0
    previous = _previous_summary(spark, root, batch_id)
    if previous is not None:
        state = previous.where(F.col("seller_id").isNull()).first()
        slack, earlier = state["slack"], state["total"]
        kept = previous.where(F.col("seller_id").isNotNull()).select("seller_id", "n")
        merged = merged.unionByName(kept).groupBy("seller_id").agg(F.sum("n").alias("n"))
    rows = batch.where(F.col("seller_id").isNotNull()).count()
    largest = merged.orderBy(F.desc("n"), F.asc("seller_id")).limit(capacity + 1).collect()
    cut = largest[capacity]["n"] if len(largest) > capacity else 0
    summary = [(r["seller_id"], r["n"] - cut, None, None) for r in largest if r["n"] > cut]
    summary.append((None, None, slack + cut, earlier + rows))
    spark.createDataFrame(summary, SUMMARY).coalesce(1).write.mode("overwrite").parquet(
        batch_path(f"{root}/summary", batch_id)
    )


def run_heavy_sellers(
    spark: SparkSession, items_arrivals: str, output_root: str, capacity: int = DEFAULT_CAPACITY,
    trigger: dict = AVAILABLE_NOW, files_per_batch: int = 2,
) -> None:
    """Start (or resume) the seller summary over the order-line stream."""
    items = read_arrivals(spark, items_arrivals, SOURCE_SCHEMAS["order_items"], files_per_batch)
    query = (
        items.select("seller_id")
        .writeStream.foreachBatch(lambda b, i: fold_counts(spark, b, i, output_root, capacity))
        .option("checkpointLocation", f"{output_root}/_checkpoints/heavy_sellers")
        .trigger(**trigger)
        .start()
    )
    finish([query], trigger)


def read_heavy_sellers(spark: SparkSession, output_root: str, k: int = 20) -> DataFrame:
    """The k sellers with the largest upper-bound estimates from the latest summary."""
    summary = _previous_summary(spark, output_root, 1 << 62)
    if summary is None:
        return spark.createDataFrame([], "seller_id string, est_lines bigint")
    slack = summary.where(F.col("seller_id").isNull()).first()["slack"]
    return (
        summary.where(F.col("seller_id").isNotNull())
        .select("seller_id", (F.col("n") + F.lit(slack)).cast("bigint").alias("est_lines"))
        .orderBy(F.desc("est_lines"), F.asc("seller_id"))
        .limit(k)
    )
