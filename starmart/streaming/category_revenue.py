"""Revenue per category label and year kept current as order lines and orders stream in.

A line counts once both it and its order have arrived, whichever comes first, with no time limit:
the two streams meet in a stream-stream join that keeps both sides in state. Repeated order rows
are dropped before the join; repeated lines each count. Products, sellers and customers are
fixed lookups joined to the streams.

Two kinds of rows go through that one join: every line, and - through a stateful deduplication on
(order, label) - the first line of each order in each label, flagged and without its revenue.
Each micro-batch is folded by ``foreachBatch`` into ``totals/batch_id=N``: the totals of batch
N-1 plus the batch's lines, revenue and newly seen orders per (year, label). A batch therefore
costs its own size plus the (small) totals, never the length of the stream, and a retried batch
rewrites its own folder from the same previous totals, so the result stays exact across failures
and restarts. The deduplication keeps one entry per (order, label), and orders are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import revenue_cents
from starmart.operators.facts import measure_ok, parsed_orders, product_label_min
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.common import AVAILABLE_NOW, batch_path, finish, read_arrivals
from starmart.workspace import path_exists


def order_years(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(o_order_id, year) of orders that can carry fact lines."""
    return (
        parsed_orders(orders)
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .select(F.col("order_id").alias("o_order_id"), F.year("purchase_ts").alias("year"))
    )


def labelled_lines(items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """(order_id, category, line_revenue) of lines that count once their order is there."""
    return (
        items.where(measure_ok(F.col("price")) & measure_ok(F.col("freight_value")))
        .join(product_label_min(products, translation), "product_id", "inner")
        .join(sellers.select("seller_id"), "seller_id", "left_semi")
        .select("order_id", "category", revenue_cents(F.col("price"), F.col("freight_value")).alias("line_revenue"))
    )


# Stored layout of the totals, declared so that folders of empty batches read back.
_TOTALS_SCHEMA = "year int, category string, lines long, orders long, revenue decimal(38,2), batch_id long"


def _latest_totals(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """The totals written by the latest batch before ``before`` (one small table per batch)."""
    path = f"{root}/totals"
    if not path_exists(spark, path):
        return None
    stored = spark.read.schema(_TOTALS_SCHEMA).parquet(path).where(F.col("batch_id") < before)
    last = stored.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch to the running totals (idempotent per batch id).

    Rows flagged ``first_of_pair`` mark a (year, label, order) seen for the first time and add
    one order; the other rows are lines and add to lines and revenue.
    """
    first = F.col("first_of_pair")
    delta = batch.groupBy("year", "category").agg(
        F.count_if(~first).alias("lines"),
        F.count_if(first).alias("orders"),
        F.coalesce(F.sum(F.when(~first, F.col("line_revenue"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    # batch N's totals are batch N-1's totals plus its own additions; a retried batch rewrites
    # its own folder from the same previous totals
    previous = _latest_totals(spark, root, before=batch_id)
    combined = delta if previous is None else previous.unionByName(delta)
    totals = combined.groupBy("year", "category").agg(
        F.sum("lines").alias("lines"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    totals.write.mode("overwrite").parquet(batch_path(f"{root}/totals", batch_id))


def run_category_revenue(
    spark: SparkSession, items_arrivals: str, orders_arrivals: str, lookups: dict[str, DataFrame],
    output_root: str, trigger: dict = AVAILABLE_NOW, files_per_batch: int = 2,
) -> None:
    """Start (or resume) the streaming revenue totals."""

    def labelled() -> DataFrame:
        items = read_arrivals(spark, items_arrivals, SOURCE_SCHEMAS["order_items"], files_per_batch)
        return labelled_lines(items, lookups["products"], lookups["category_translation"], lookups["sellers"])

    lines = labelled().withColumn("first_of_pair", F.lit(False))
    firsts = (
        labelled()
        .dropDuplicates(["order_id", "category"])
        .withColumns({"line_revenue": F.lit(None).cast(lines.schema["line_revenue"].dataType), "first_of_pair": F.lit(True)})
    )
    orders = read_arrivals(spark, orders_arrivals, SOURCE_SCHEMAS["purchase_orders"], files_per_batch)
    query = (
        lines.unionByName(firsts)
        .join(order_years(orders, lookups["customers"]), F.col("order_id") == F.col("o_order_id"), "inner")
        .select("year", "category", "line_revenue", "first_of_pair")
        .writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: fold_batch(spark, batch, batch_id, output_root))
        .option("checkpointLocation", f"{output_root}/_checkpoints/category_revenue")
        .trigger(**trigger)
        .start()
    )
    finish([query], trigger)


def read_category_revenue(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest totals: one row per (year, label) with lines, orders and revenue."""
    totals = _latest_totals(spark, output_root, before=1 << 62)
    if totals is None:
        return spark.createDataFrame([], "year int, category string, lines bigint, orders bigint, revenue double")
    return totals.select(
        F.col("year").cast("int").alias("year"),
        "category",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("double").alias("revenue"),
    )
