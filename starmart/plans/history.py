"""Jobs on the addresses that people had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.history import address_versions, deliveries_with_addresses, version_periods
from starmart.sources.tables import load_sources


def _versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = load_sources(spark, source_dir, ["purchase_orders", "customers"])
    return address_versions(sources["purchase_orders"], sources["customers"])


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's addresses as dated versions."""
    return version_periods(_versioned(spark, source_dir))


def delivery_address_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders whose buyer may have moved between sale and delivery."""
    tracking = spark.read.parquet(f"{source_dir.rstrip('/')}/order_tracking.parquet")
    return deliveries_with_addresses(_versioned(spark, source_dir), tracking)
