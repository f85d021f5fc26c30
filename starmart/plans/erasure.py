"""Erase inactive customers from a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.erasure import customer_sales, erase_inactive
from starmart.plans.model import MODEL_TABLES
from starmart.sources.store import read_model, write_model


def erase_inactive_customers(spark: SparkSession, model_root: str, days: int = 365) -> DataFrame:
    """Store the model in ``model_root`` again without inactive people; returns its customers with their sales.

    All six tables are published as one set, so no reader meets the new customers with the old fact. The folders
    of earlier runs still hold the erased data; delete them once their readers are done.
    """
    write_model(erase_inactive(read_model(spark, model_root, MODEL_TABLES), days), model_root)
    return customer_sales(read_model(spark, model_root, MODEL_TABLES))
