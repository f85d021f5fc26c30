"""Append order lines to the stored fact also when they arrive before their order.

Lines and orders are two streams whose rows carry the time of their arrival. A line waits in the state of a
stream-stream join until its order comes. When the watermark says that the order can no longer come in time, the
line leaves the join without one. Every batch then looks up keys, appends the good lines to the fact and puts the
others into a quarantine with their reason.

The watermark follows the slower stream. Rows may reach the streams up to ``disorder`` behind the newest ones. The
waiting lines are part of the checkpoint, and a batch that is repeated after a stop overwrites its own output, so
each line ends in exactly one place, once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from starmart.functions.timestamps import parse_wallclock
from starmart.operators.facts import FACT_COLUMNS, customer_keys, measure_ok, seller_keys
from starmart.operators.joins import broadcast_if_small
from starmart.sources.store import materialize, read_model
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.common import AVAILABLE_NOW, batch_path, finish, read_arrivals
from starmart.workspace import path_exists

ARRIVED = StructField("arrived_at", TimestampType())
LINE = SOURCE_SCHEMAS["order_items"].fieldNames()


def line_lookups(sources: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys by what lines and orders carry: customer, day, product and seller."""
    return {
        "customer_id": customer_keys(sources["customers"], dims["dim_geo"], dims["dim_customer"]).select("customer_id", "customer_key"),
        "purchase_date": dims["dim_date"].select(F.col("calendar_date").alias("purchase_date"), "date_key"),
        "product_id": dims["dim_product"].groupBy("product_id").agg(F.min("product_key").alias("product_key")),
        "seller_id": seller_keys(sources["sellers"], dims["dim_geo"], dims["dim_seller"]),
    }


def ready_lookups(spark: SparkSession, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``stored`` lookups laid out for many batches.

    Customers grow with the orders. They are dealt out by id once and kept that way on disk, so that a batch moves
    only its own lines to them. The other lookups go to every task if they are small.
    """
    ready = {column: broadcast_if_small(keys) for column, keys in stored.items() if column != "customer_id"}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    customers = materialize(stored["customer_id"].repartition(tasks, "customer_id"), StorageLevel.DISK_ONLY)
    return {"customer_id": customers, **ready}


def with_keys(lines: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """``lines`` that left the join, with their four keys and the first ``reason`` against them, if any."""
    found = lines.withColumn("purchase_date", F.to_date(parse_wallclock(F.col("order_purchase_timestamp"))))
    for column, keys in lookups.items():
        found = found.join(keys, column, "left")
    reason = (
        F.when(~F.col("has_order"), "expired")
        .when(F.col("customer_key").isNull(), "no_customer")
        .when(F.col("date_key").isNull(), "bad_timestamp")
        .when(F.col("product_key").isNull(), "no_product")
        .when(F.col("seller_key").isNull(), "no_seller")
        .when(~measure_ok(F.col("price")), "no_price")
        .when(~measure_ok(F.col("freight_value")), "no_freight")
    )
    return found.withColumn("reason", reason)


def run_waiting_lines(
    spark: SparkSession, line_arrivals: str, order_arrivals: str, sources: dict[str, DataFrame], model_root: str, out: str,
    wait: str = "72 hours", disorder: str = "0 seconds", trigger: dict = AVAILABLE_NOW, files_per_batch: int = 2,
) -> None:
    """Start or resume appending lines to ``<out>/fact_sales`` and ``<out>/quarantine``.

    Both folders of arrivals hold Parquet files with the columns of the source table and ``arrived_at``. A row
    without ``order_id`` only tells the time, which every row must have; send one to each stream when nothing else comes, so that waiting
    lines expire. ``model_root`` has the stored dimensions.
    """
    dims = read_model(spark, model_root, ("dim_geo", "dim_customer", "dim_product", "dim_seller", "dim_date"))
    stored = {}
    for column, keys in line_lookups(sources, dims).items():
        path = f"{out}/lookups/{column}"
        if not path_exists(spark, path):
            keys.write.parquet(path)
        stored[column] = spark.read.schema(keys.schema).parquet(path)
    lookups = ready_lookups(spark, stored)

    def arrivals(path: str, table: str) -> DataFrame:
        schema = StructType([*SOURCE_SCHEMAS[table].fields, ARRIVED])
        rows = read_arrivals(spark, path, schema, files_per_batch).withWatermark("arrived_at", disorder)
        # Rows without an order must reach the watermark. Spark would filter them in the scan, were the condition
        # not to name the time, or the key that is joined on able to be NULL.
        return rows.withColumn("order_id", F.coalesce("order_id", F.lit(""))).where("order_id <> '' or arrived_at is null")

    lines = arrivals(line_arrivals, "order_items").alias("l")
    # An order that is sent again is a copy.
    orders = arrivals(order_arrivals, "purchase_orders").dropDuplicates(["order_id"]).alias("o")
    joined = lines.join(orders, F.expr(f"l.order_id = o.order_id and o.arrived_at <= l.arrived_at + interval {wait}"), "left")
    joined = joined.select(
        *[f"l.{c}" for c in LINE], F.col("o.order_id").isNotNull().alias("has_order"), "o.customer_id", "o.order_purchase_timestamp"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        found = with_keys(batch, lookups).persist()
        accepted = found.where("reason is null").withColumn("freight", F.col("freight_value"))
        accepted.select(*FACT_COLUMNS, "order_item_id").write.mode("overwrite").parquet(batch_path(f"{out}/fact_sales", batch_id))
        found.where("reason is not null").select(*LINE, "reason").write.mode("overwrite").parquet(batch_path(f"{out}/quarantine", batch_id))
        found.unpersist()

    query = joined.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint").trigger(**trigger).start()
    try:
        finish([query], trigger)
    finally:
        if not query.isActive:
            lookups["customer_id"].unpersist()


def read_lines(spark: SparkSession, model_root: str, out: str) -> DataFrame:
    """All lines that left the join, as given, with the ``reason`` of those in quarantine."""
    dims = read_model(spark, model_root, ("dim_product", "dim_seller"))
    fact = spark.read.parquet(f"{out}/fact_sales")
    fact = fact.join(dims["dim_product"].select("product_key", "product_id"), "product_key")
    fact = fact.join(dims["dim_seller"].select("seller_key", "seller_id"), "seller_key").withColumnRenamed("freight", "freight_value")
    accepted = fact.select(*LINE, F.lit(None).cast("string").alias("reason"))
    return accepted.unionByName(spark.read.parquet(f"{out}/quarantine").select(*LINE, "reason"))
