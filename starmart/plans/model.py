"""Build, store and query the star model.

The model is five dimensions and one fact:

* ``dim_geo``      - zip prefix, mean coordinates
* ``dim_customer`` - person, city, state, geo key
* ``dim_product``  - product, category label
* ``dim_seller``   - seller, city, state, geo key
* ``dim_date``     - every purchase day with its parts
* ``fact_sales``   - one row per valid order line with four keys, order id, price and freight
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.labels import MISSING_LABEL
from starmart.operators import dimensions as dims
from starmart.operators.facts import sales_fact
from starmart.sources.csv import load_csv_sources
from starmart.sources.store import read_model, register_views, write_model
from starmart.sources.tables import SOURCE_SCHEMAS, load_sources
from starmart.workspace import work_dir

MODEL_TABLES = ("dim_geo", "dim_customer", "dim_product", "dim_seller", "dim_date", "fact_sales")

# The report the model exists for: the ten best-earning category labels of one year.
TOP_CATEGORIES_SQL = (Path(__file__).with_name("top_categories.sql")).read_text()


def build_dimensions(sources: dict[str, DataFrame], only: set[str] | None = None) -> dict[str, DataFrame]:
    """The five dimensions, or ``dim_geo`` and those named in ``only``. Each is materialized once in the checkpoint folder by key generation
    and reused by the fact build, the writes and the reports without recomputation.

    Geography comes first (customers and sellers hang off it); the other four do not depend on
    each other, so their Spark jobs are submitted concurrently and share the cluster's slots.
    """
    dim_geo = dims.geo_dimension(sources["geolocation"])
    builders = {
        "dim_customer": lambda: dims.customer_dimension(sources["customers"], dim_geo),
        "dim_product": lambda: dims.product_dimension(sources["products"], sources["category_translation"]),
        "dim_seller": lambda: dims.seller_dimension(sources["sellers"], dim_geo),
        "dim_date": lambda: dims.date_dimension(sources["purchase_orders"]),
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items() if only is None or name in only}
        built = {name: f.result() for name, f in futures.items()}
    return {"dim_geo": dim_geo, **built}


def build_model(sources: dict[str, DataFrame], match: str = "grain") -> dict[str, DataFrame]:
    """Five dimensions and the sales fact, in build order."""
    model = build_dimensions(sources)
    model["fact_sales"] = sales_fact(sources, model, match=match)
    return model


def top_categories(spark: SparkSession, year: int = 2018, k: int = 10) -> DataFrame:
    """Top ``k`` labels by revenue in ``year`` through SQL over the registered model views."""
    return spark.sql(TOP_CATEGORIES_SQL, args={"year": year, "k": k, "missing": MISSING_LABEL})


# ---------------------------------------------------------------------------------------------
# Jobs


def dim_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography dimension: one row per zip prefix with mean coordinates."""
    return dims.geo_dimension(load_sources(spark, source_dir, ["geolocation"])["geolocation"])


def dim_geo_robust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography dimension from the median of each prefix's distinct in-range points."""
    return dims.robust_geo_dimension(load_sources(spark, source_dir, ["geolocation"])["geolocation"])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: distinct person, city, state and geo key."""
    s = load_sources(spark, source_dir, ["customers", "geolocation"])
    return dims.customer_dimension(s["customers"], dims.geo_dimension(s["geolocation"]))


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension: distinct seller, city, state and geo key."""
    s = load_sources(spark, source_dir, ["sellers", "geolocation"])
    return dims.seller_dimension(s["sellers"], dims.geo_dimension(s["geolocation"]))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: product with the display label of each English name of its category."""
    s = load_sources(spark, source_dir, ["products", "category_translation"])
    return dims.product_dimension(s["products"], s["category_translation"])


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of purchase days with year, month, day and quarter."""
    return dims.date_dimension(load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"])


def dim_date_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of purchase days extended with weekday number, weekday name and year-month."""
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    return dims.date_dimension(orders, weekday=True)


def dim_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-status dimension built by the generic dimension operator."""
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    return dims.order_status_dimension(orders)


def category_label_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of every (category, English name) pair of the translation table."""
    translation = load_sources(spark, source_dir, ["category_translation"])["category_translation"]
    return dims.category_labels(translation)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact at order-line grain, keyed on the dimensions' surrogate keys."""
    return build_model(load_sources(spark, source_dir))["fact_sales"]


def fact_sales_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact joined on business keys alone (fans out over repeated person/product rows)."""
    sources = load_sources(spark, source_dir)
    return sales_fact(sources, build_dimensions(sources), match="business_key")


def model_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each model table plus customers without geo key and products labelled N/A."""
    model = build_model(load_sources(spark, source_dir))
    counts = None
    for name in MODEL_TABLES:
        one = model[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    without_geo = model["dim_customer"].where(F.col("geo_key").isNull()).count()
    products_na = model["dim_product"].where(F.col("category") == MISSING_LABEL).count()
    return counts.select(
        "table_name",
        "row_count",
        F.lit(without_geo).cast("bigint").alias("customers_without_geo"),
        F.lit(products_na).cast("bigint").alias("products_na"),
    )


def star_schema_build(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Build the model from the seven sources, store it, register it for SQL, report rows written."""
    root = output_root or work_dir(spark, "star_schema_build")
    model = build_model(load_sources(spark, source_dir))
    written = write_model(model, root)
    register_views(read_model(spark, root, MODEL_TABLES))
    return spark.createDataFrame(
        [(name, written[name]) for name in MODEL_TABLES], "table_name string, row_count bigint"
    )


def top_categories_2018(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: the ten category labels with the highest 2018 revenue, through SQL."""
    model = build_model(load_sources(spark, source_dir))
    register_views(model)
    return top_categories(spark, 2018, 10)


def stored_model_report(spark: SparkSession, model_root: str) -> DataFrame:
    """The flagship report answered from a stored model only (no rebuild from the sources)."""
    register_views(read_model(spark, model_root, MODEL_TABLES))
    return top_categories(spark, 2018, 10)


def lines_with_attributes(model: dict[str, DataFrame]) -> DataFrame:
    """Each row of the sales fact with what its keys point to; NULL zip where a customer has no geo key."""
    customers = model["dim_customer"].join(model["dim_geo"].select("geo_key", "zip_prefix"), "geo_key", "left")
    return (
        model["fact_sales"]
        .join(customers.select("customer_key", "customer_unique_id", "city", "state", "zip_prefix"), "customer_key", "left")
        .join(model["dim_product"].select("product_key", "product_id", "category"), "product_key", "left")
        .join(model["dim_seller"].select("seller_key", "seller_id"), "seller_key", "left")
        .join(model["dim_date"].select("date_key", "calendar_date"), "date_key", "left")
        .select(
            "product_key", "customer_key", "seller_key", "date_key", "order_id", "price", "freight",
            "customer_unique_id", "city", "state", "zip_prefix", "product_id", "category", "seller_id", "calendar_date",
        )
    )


def star_model_from_csv(spark: SparkSession, csv_root: str, output_root: str | None = None) -> DataFrame:
    """Build and store the model from ``<csv_root>/<table>/`` folders of CSV files; returns its sales lines.

    The typed sources are stored as Parquet first, since the build reads them several times. The top
    categories of 2018 are answered from the stored model and kept under ``<output_root>/reports``.
    """
    root = output_root or work_dir(spark, "star_model_from_csv")
    typed = load_csv_sources(spark, {name: f"{csv_root.rstrip('/')}/{name}" for name in SOURCE_SCHEMAS}, multiline=True)
    write_model(typed, f"{root}/sources")
    write_model(build_model(read_model(spark, f"{root}/sources", list(typed))), root)
    stored = read_model(spark, root, MODEL_TABLES)
    register_views(stored)
    top_categories(spark, 2018, 10).write.mode("overwrite").parquet(f"{root}/reports/top_categories_2018")
    return lines_with_attributes(stored)
