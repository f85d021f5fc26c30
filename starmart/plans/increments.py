"""Grow a stored star model by the orders of each new export, without rebuilding it.

Geography, products and sellers are stored once. Every load then adds the customer and date members that its
orders bring for the first time and the fact rows of their lines. New members get the next free keys and
stored ones keep theirs, so nothing stored has to change, however late an order comes.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock
from starmart.operators import dimensions as dims
from starmart.operators.facts import sales_fact
from starmart.operators.joins import possible_matches
from starmart.operators.keys import add_surrogate_key, remember_rows
from starmart.sources.loads import add_load, published_loads, read_loaded
from starmart.sources.tables import load_sources
from starmart.workspace import work_dir

LOOKUPS = "lookups"  # the load that brings the tables which later ones only read
SCHEMAS = {
    "dim_geo": "zip_prefix int, latitude double, longitude double, geo_key long",
    "dim_product": "product_id string, category string, product_key long",
    "dim_seller": "seller_id string, city string, state string, geo_key long, seller_key long",
    "dim_customer": "customer_unique_id string, city string, state string, geo_key long, customer_key long",
    "dim_date": "calendar_date date, year int, month int, day int, quarter int, date_key long",
    "fact_sales": "product_key long, customer_key long, seller_key long, date_key long, order_id string, price double, freight double",
}
GROWING = ("dim_customer", "dim_date", "fact_sales")


def loaded_model(spark: SparkSession, root: str, names: Sequence[str] = tuple(SCHEMAS)) -> dict[str, DataFrame]:
    """The stored model with all loads published so far."""
    return {name: read_loaded(spark, root, name, SCHEMAS[name]) for name in names}


def store_lookups(spark: SparkSession, root: str, sources: dict[str, DataFrame]) -> None:
    """Store geography, products and sellers, unless ``root`` has them."""
    if LOOKUPS not in published_loads(spark, root):
        geo = dims.geo_dimension(sources["geolocation"])
        products = dims.product_dimension(sources["products"], sources["category_translation"])
        tables = {"dim_geo": geo, "dim_product": products, "dim_seller": dims.seller_dimension(sources["sellers"], geo)}
        add_load(spark, root, LOOKUPS, tables)


def continued(stored: DataFrame, rows: DataFrame, grain: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """The members that ``rows`` refer to, with their keys, and those among them that ``stored`` lacks.

    A stored member keeps its key. New ones are numbered after the greatest stored key, in the order of
    ``grain``, where NULL equals NULL.
    """
    spark = rows.sparkSession
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in grain])
    known = possible_matches(stored, rows, grain)
    found = rows.select(*grain).distinct().alias("r").join(known.alias("s"), same, "left").select("r.*", f"s.{key}")
    path = work_dir(spark, f"members_{key}")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    last = stored.agg(F.max(key)).first()[0] or 0
    new = add_surrogate_key(found.where(F.col(key).isNull()).drop(key), key, list(grain))
    new = new.withColumn(key, F.col(key) + last)
    return found.where(F.col(key).isNotNull()).unionByName(new), new


def load_orders(spark: SparkSession, root: str, load: str, export: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> None:
    """Add the orders of ``export`` to the model in ``root`` as ``load``, once.

    ``export`` has all seven sources: orders, their customers and their lines as newly exported, the other
    tables as stored by ``store_lookups``, whose result ``lookups`` has.
    """
    if load in published_loads(spark, root):
        return
    stored = loaded_model(spark, root, ("dim_customer", "dim_date"))
    addresses = dims.customer_geo(export["customers"], dims.geo_lookup(lookups["dim_geo"]))
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(
            continued, stored["dim_customer"], addresses, ["customer_unique_id", "city", "state", "geo_key"], "customer_key"
        )
        dates = pool.submit(continued, stored["dim_date"], dims.purchase_days(export["purchase_orders"]), ["calendar_date"], "date_key")
        (members, new_members), (days, new_days) = customers.result(), dates.result()
    fact = sales_fact(export, {**lookups, "dim_customer": members, "dim_date": days})
    day = F.col("calendar_date")
    new_days = new_days.select(day, *dims.date_parts(day), "date_key")
    add_load(spark, root, load, {"dim_customer": new_members, "dim_date": new_days, "fact_sales": fact})


def monthly_exports(spark: SparkSession, source_dir: str) -> tuple[list[str], dict[str, DataFrame]]:
    """Part the orders, with their customers and lines, by the month in which each reached the export.

    Returns the months in order, and the three tables stored with one partition for each ``load_month``.
    Orders without a readable export time are in none.
    """
    sources = load_sources(spark, source_dir, ["purchase_orders", "order_items", "customers"])
    tracking = spark.read.parquet(f"{source_dir.rstrip('/')}/order_tracking.parquet")
    month = F.date_format(parse_wallclock(F.col("exported_at")), "yyyy-MM").alias("load_month")
    months = tracking.select("order_id", month).where("load_month is not null")
    root = work_dir(spark, "monthly_exports")

    def write(name: str, rows: DataFrame) -> DataFrame:
        # Each task puts the rows of its months apart as the join leaves them, so they are not moved again.
        rows = rows.select(*sources[name].columns, "load_month")
        rows.write.partitionBy("load_month").parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    orders = write("purchase_orders", sources["purchase_orders"].join(months, "order_id"))

    def write_with_orders(name: str, key: str) -> DataFrame:
        in_months = orders.groupBy(key).agg(F.collect_set("load_month").alias("months"))
        return write(name, sources[name].join(in_months.select(key, F.explode("months").alias("load_month")), key))

    with ThreadPoolExecutor(max_workers=2) as pool:
        items = pool.submit(write_with_orders, "order_items", "order_id")
        customers = pool.submit(write_with_orders, "customers", "customer_id")
        exports = {"purchase_orders": orders, "order_items": items.result(), "customers": customers.result()}
    return sorted(r[0] for r in exports["purchase_orders"].select("load_month").distinct().collect()), exports


def incremental_model_load(spark: SparkSession, source_dir: str, model_root: str | None = None) -> DataFrame:
    """Load each month's newly exported orders into the stored model, and report the rows that each load added.

    Months that the model in ``model_root`` has already are left alone.
    """
    root = model_root or work_dir(spark, "incremental_model")
    sources = load_sources(spark, source_dir)
    store_lookups(spark, root, sources)
    lookups = {name: remember_rows(df, df.count()) for name, df in loaded_model(spark, root, ("dim_geo", "dim_product", "dim_seller")).items()}
    months, exports = monthly_exports(spark, source_dir)
    for month in months:
        new = {name: exported.where(F.col("load_month") == month).drop("load_month") for name, exported in exports.items()}
        load_orders(spark, root, month, {**sources, **new}, lookups)
    return load_report(spark, root)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each load added to the growing tables, and rows stored after it."""
    counts = None
    for name in GROWING:
        rows = read_loaded(spark, root, name, SCHEMAS[name], "load_month").select("load_month", F.lit(name).alias("table_name"))
        counts = rows if counts is None else counts.unionByName(rows)
    counts = counts.groupBy("load_month", "table_name").agg(F.count("*").alias("rows_added"))
    loads = [(load, name) for load in published_loads(spark, root) if load != LOOKUPS for name in GROWING]
    every = spark.createDataFrame(loads, "load_month string, table_name string")
    # One row per load and table.
    so_far = Window.partitionBy("table_name").orderBy("load_month")
    every = every.join(counts, ["load_month", "table_name"], "left").fillna(0, ["rows_added"])
    return every.withColumn("rows_total", F.sum("rows_added").over(so_far))
