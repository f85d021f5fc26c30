"""Orders per purchase day from the order export read as a stream.

Rows whose purchase time does not parse go to a quarantine sink. An order counts once per day
even when its row arrives again; a row stamped earlier than rows already seen still counts for
its own day. The per-day totals are kept in Spark state and the whole (calendar-sized) result is
rewritten after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.common import AVAILABLE_NOW, finish, read_arrivals


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and cancelled orders per purchase day (streaming or batch input)."""
    dated = orders.select(
        "order_id", "order_status", F.to_date(parse_wallclock(F.col("order_purchase_timestamp"))).alias("calendar_date")
    ).where(F.col("calendar_date").isNotNull())
    once = dated.dropDuplicates(["order_id", "calendar_date"])
    return once.groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.lower(F.trim("order_status")) == "canceled").alias("canceled"),
    )


def unparseable_orders(orders: DataFrame) -> DataFrame:
    return orders.where(parse_wallclock(F.col("order_purchase_timestamp")).isNull())


def run_daily_orders(
    spark: SparkSession, arrivals: str, output_root: str, trigger: dict = AVAILABLE_NOW, files_per_batch: int = 2
) -> None:
    """Start (or resume) the daily counts and the quarantine of unparseable rows."""
    orders = read_arrivals(spark, arrivals, SOURCE_SCHEMAS["purchase_orders"], files_per_batch)
    totals_path = f"{output_root}/daily_orders"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    counts = (
        daily_order_counts(orders)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{output_root}/_checkpoints/daily_orders")
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        unparseable_orders(orders)
        .writeStream.format("parquet")
        .option("path", f"{output_root}/quarantine")
        .option("checkpointLocation", f"{output_root}/_checkpoints/quarantine")
        .trigger(**trigger)
        .start()
    )
    finish([counts, quarantine], trigger)


def read_daily_orders(spark: SparkSession, output_root: str) -> DataFrame:
    return spark.read.parquet(f"{output_root}/daily_orders").select("calendar_date", "orders", "canceled")
