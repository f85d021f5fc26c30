"""The seven raw marketplace sources and their declared column types.

Sources are stored one folder (or file) per table, ``<root>/<name>.parquet``. Columns are always
selected by name with their declared types, so a reordered or widened export still binds
correctly, and a missing column fails fast instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, FL = StringType(), IntegerType(), DoubleType(), FloatType()

# Declared types of every source column, in export order. The purchase time stays text: it is
# parsed strictly by starmart.functions.timestamps so that bad values can be reported.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "purchase_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S)
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("price", D), ("freight_value", D),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", FL), ("geolocation_lng", FL),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name, cast to the declared types; fail on a missing one."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: declared columns missing from input: {missing}")
    return df.select(
        *[
            F.col(f.name) if df.schema[f.name].dataType == f.dataType
            else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw source table read from ``<source_dir>/<name>.parquet`` with its declared types."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform(df, SOURCE_SCHEMAS[name], name)


def load_sources(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] | list[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Lazily declare a scan for each named source; nothing is read until an action runs."""
    return {name: read_source(spark, source_dir, name) for name in names}
