"""Incremental appends to the stored sales fact.

The dimensions are built and stored first. At each start the three key lookups (order, product,
seller) are derived from them and the sources and stored once. Order lines then arrive as a
stream; each line that passes the fact's tests is resolved to its four keys against the stored
lookups and appended to the stored fact through Spark's file sink. The sink logs which
micro-batches it committed and the checkpoint logs which input files each batch read, so a job
stopped after any batch and started again appends every line exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import FACT_COLUMNS, order_keys, seller_keys, valid_items
from starmart.sources.store import read_model, write_model
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.common import AVAILABLE_NOW, finish, read_arrivals

DIMENSIONS = ("dim_geo", "dim_customer", "dim_product", "dim_seller", "dim_date")


def store_dimensions(sources: dict[str, DataFrame], root: str) -> None:
    """Build the five dimensions and store them as one set under ``root``."""
    from starmart.plans.model import build_dimensions

    write_model(build_dimensions(sources), root)


def key_lookups(sources: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three lookups an order line needs: order -> (customer, date) keys, product -> key,
    seller -> key."""
    return {
        "orders": order_keys(sources, dims).drop("customer_unique_id"),
        "products": dims["dim_product"].groupBy("product_id").agg(F.min("product_key").alias("product_key")),
        "sellers": seller_keys(sources["sellers"], dims["dim_geo"], dims["dim_seller"]),
    }


def store_lookups(spark: SparkSession, lookups: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the lookups once so that micro-batches join stored tables instead of re-deriving
    them from the sources every trigger."""
    for name, df in lookups.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in lookups}


def fact_lines(items: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Fact rows for a (streaming or batch) frame of order lines."""
    orders, products, sellers = lookups["orders"], lookups["products"], lookups["sellers"]
    return (
        valid_items(items)
        .withColumnRenamed("freight_value", "freight")
        .join(orders, "order_id", "inner")
        .join(products, "product_id", "inner")
        .join(sellers, "seller_id", "inner")
        .select(*FACT_COLUMNS)
    )


def run_fact_append(
    spark: SparkSession, items_arrivals: str, sources: dict[str, DataFrame], model_root: str,
    trigger: dict = AVAILABLE_NOW, files_per_batch: int = 2,
) -> None:
    """Start (or resume) appending arriving order lines to ``<model_root>/fact_sales``."""
    dims = read_model(spark, model_root, DIMENSIONS)
    lookups = store_lookups(spark, key_lookups(sources, dims), f"{model_root}/_lookups/{uuid.uuid4().hex}")
    items = read_arrivals(spark, items_arrivals, SOURCE_SCHEMAS["order_items"], files_per_batch)
    query = (
        fact_lines(items, lookups)
        .writeStream.format("parquet")
        .option("path", f"{model_root}/fact_sales")
        .option("checkpointLocation", f"{model_root}/_checkpoints/fact_sales")
        .trigger(**trigger)
        .start()
    )
    finish([query], trigger)


def read_fact(spark: SparkSession, model_root: str) -> DataFrame:
    """The stored fact as committed by the file sink (uncommitted files are ignored)."""
    return spark.read.parquet(f"{model_root}/fact_sales").select(*FACT_COLUMNS)
