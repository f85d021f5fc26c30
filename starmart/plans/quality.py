"""Data-quality jobs over the raw sources."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starmart.functions.timestamps import parse_wallclock, wallclock_failure_kind
from starmart.operators import quality as q
from starmart.operators.dimensions import LAT_RANGE, LNG_RANGE
from starmart.operators.facts import distinct_orders
from starmart.plans.model import MODEL_TABLES
from starmart.sources.store import read_model, write_counted
from starmart.sources.tables import load_sources
from starmart.workspace import work_dir

# Key columns of each source checked for uniqueness and presence.
KEY_SETS = {
    "purchase_orders": ("order_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "order_items": ("order_id", "order_item_id"),
}

# Child columns and the parent table and column they must point to.
REFERENCES = (
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("purchase_orders", "customer_id", "customers", "customer_id"),
)

SUMMARY_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_name", StringType()),
    StructField("column_names", StringType()),
    StructField("violations", LongType()),
    StructField("passed", BooleanType()),
])


def quality_checks(sources: dict[str, DataFrame]) -> list[q.Check]:
    """Unique and not-null keys, referential integrity and accepted statuses."""
    checks: list[q.Check] = []
    for table, cols in KEY_SETS.items():
        checks.append(q.Check(table, "unique", cols, q.duplicate_keys(sources[table], cols)))
        checks.append(q.Check(table, "not_null", cols, q.null_keys(sources[table], cols)))
    for child, ccol, parent, pcol in REFERENCES:
        checks.append(
            q.Check(child, "referential", (ccol,), q.orphans(sources[child], sources[parent], [ccol], [pcol]))
        )
    checks.append(
        q.Check(
            "purchase_orders",
            "accepted_values",
            ("order_status",),
            q.unaccepted(sources["purchase_orders"], "order_status", q.ACCEPTED_ORDER_STATUSES),
        )
    )
    return checks


def model_checks(model: dict[str, DataFrame]) -> list[q.Check]:
    """Unique and filled keys of the star model, and references between its tables."""
    keys = {f"dim_{x}": f"{x}_key" for x in ("geo", "customer", "product", "seller", "date")}
    fact_keys = [key for name, key in keys.items() if name != "dim_geo"]
    checks = [q.Check(t, "unique", (k,), q.duplicate_keys(model[t], [k])) for t, k in keys.items()]
    filled = [*keys.items(), *(("fact_sales", k) for k in fact_keys)]
    checks += [q.Check(t, "not_null", (k,), q.null_keys(model[t], [k])) for t, k in filled]
    parents = {key: name for name, key in keys.items()}
    references = [("fact_sales", k) for k in fact_keys] + [("dim_customer", "geo_key"), ("dim_seller", "geo_key")]
    return checks + [q.Check(t, "referential", (k,), q.orphans(model[t], model[parents[k]], [k])) for t, k in references]


def model_quality_checks(spark: SparkSession, model_root: str, side_output_root: str | None = None) -> DataFrame:
    """Check the stored star model; each check's violating rows are kept as a side output."""
    checks = model_checks(read_model(spark, model_root, MODEL_TABLES))
    found = run_checks(spark, checks, side_output_root or work_dir(spark, "model_quality"))
    return found.withColumnRenamed("column_names", "column_name")


def run_quality_suite(spark: SparkSession, sources: dict[str, DataFrame], side_output_root: str) -> DataFrame:
    """The checks of the raw sources, with side outputs under ``side_output_root``."""
    return run_checks(spark, quality_checks(sources), side_output_root)


def run_checks(spark: SparkSession, checks: list[q.Check], side_output_root: str) -> DataFrame:
    """Write each check's violating rows under ``side_output_root`` and summarize the counts.

    Each check's violations are counted while they are written, so each check's plan runs
    once; the checks are independent jobs and are submitted concurrently. The summary holds one
    small row per check.
    """

    def run(check: q.Check) -> int:
        name = f"{check.table_name}__{check.check_name}__{check.column_names.replace(',', '_')}"
        return write_counted(check.violations, f"{side_output_root}/{name}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(run, checks))
    rows = [(c.table_name, c.check_name, c.column_names, n, n == 0) for c, n in zip(checks, counts)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def data_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seventeen checks on the raw sources, violating rows kept as side outputs."""
    return run_quality_suite(spark, load_sources(spark, source_dir), work_dir(spark, "data_quality"))


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values found on more than one row of orders, translations and order lines."""
    s = load_sources(spark, source_dir, ["purchase_orders", "order_items", "category_translation"])
    parts = []
    for table, cols in (
        ("purchase_orders", ("order_id",)),
        ("category_translation", ("product_category_name",)),
        ("order_items", ("order_id", "order_item_id")),
    ):
        dup = q.duplicate_keys(s[table], cols)
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_text"),
                "occurrences",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Key columns checked for NULLs, per source.
NULL_KEY_COLUMNS = {
    "purchase_orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
    "sellers": ("seller_id", "seller_zip_code_prefix"),
    "products": ("product_id", "product_category_name"),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def dq_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of each key column, one aggregate pass per table."""
    s = load_sources(spark, source_dir, list(NULL_KEY_COLUMNS))
    out = None
    for table, cols in NULL_KEY_COLUMNS.items():
        counts = s[table].agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        long = counts.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("x"),
            "rows",
        ).select("table_name", "x.column_name", "x.null_rows", "rows")
        out = long if out is None else out.unionByName(long)
    return out


def dq_orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines pointing to a missing order, product or seller, one row per broken reference."""
    s = load_sources(spark, source_dir, ["order_items", "purchase_orders", "products", "sellers"])
    items = s["order_items"]
    parts = []
    for reference, col, parent in (("order", "order_id", "purchase_orders"), ("product", "product_id", "products"), ("seller", "seller_id", "sellers")):
        parts.append(
            q.orphans(items, s[parent], [col]).select(
                F.lit(reference).alias("reference"), "order_id", "order_item_id", F.col(col).alias("missing_id")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dq_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders whose customer row is missing, with their number of order lines."""
    s = load_sources(spark, source_dir, ["purchase_orders", "customers", "order_items"])
    missing = q.orphans(distinct_orders(s["purchase_orders"]), s["customers"], ["customer_id"])
    lines = s["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return missing.join(lines, "order_id", "left").select(
        "order_id", "customer_id", "order_status", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )


def dq_orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and empty orders per status as typed (NULL is its own group)."""
    s = load_sources(spark, source_dir, ["purchase_orders", "order_items"])
    orders = distinct_orders(s["purchase_orders"]).select("order_id", "order_status")
    with_lines = s["order_items"].select("order_id").distinct().withColumn("has_lines", F.lit(True))
    return (
        orders.join(with_lines, "order_id", "left")
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("has_lines").isNull()).alias("empty_orders"))
    )


def dq_order_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values outside the accepted list, with their row counts."""
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    return (
        q.unaccepted(orders, "order_status", q.ACCEPTED_ORDER_STATUSES)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose purchase text is not a real yyyy-MM-dd HH:mm:ss time, with the kind of failure."""
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    kind = wallclock_failure_kind(F.col("order_purchase_timestamp"))
    return (
        distinct_orders(orders)
        .select("order_id", F.col("order_purchase_timestamp").alias("raw_text"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def translation_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories with two or more distinct English names, and how many products use them."""
    s = load_sources(spark, source_dir, ["category_translation", "products"])
    conflicts = (
        s["category_translation"]
        .groupBy("product_category_name")
        .agg(F.array_sort(F.collect_set("product_category_name_english")).alias("english_names"))
        .where(F.size("english_names") >= 2)
    )
    products = s["products"].groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    return conflicts.join(products, "product_category_name", "left").select(
        "product_category_name", "english_names", F.coalesce("products", F.lit(0)).cast("bigint").alias("products")
    )


def multi_address_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with more than one distinct (zip, city, state) address."""
    customers = load_sources(spark, source_dir, ["customers"])["customers"]
    per_address = customers.groupBy(
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_address.groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("addresses"), F.sum("n").cast("bigint").alias("customer_rows"))
        .where(F.col("addresses") >= 2)
    )


def zips_without_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes used by customers or sellers that no geolocation point with coordinates has."""
    s = load_sources(spark, source_dir, ["customers", "sellers", "geolocation"])
    used = (
        s["customers"].select(F.col("customer_zip_code_prefix").alias("zip_prefix"), F.lit(1).alias("c"), F.lit(0).alias("s"))
        .unionByName(s["sellers"].select(F.col("seller_zip_code_prefix").alias("zip_prefix"), F.lit(0).alias("c"), F.lit(1).alias("s")))
        .where(F.col("zip_prefix").isNotNull())
        .groupBy("zip_prefix")
        .agg(F.sum("c").cast("bigint").alias("customer_rows"), F.sum("s").cast("bigint").alias("seller_rows"))
    )
    located = (
        s["geolocation"]
        .where(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
        .select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
    )
    return used.join(located, "zip_prefix", "left_anti")


def geo_outlier_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip prefix with bad points: all rows, rows missing a coordinate, rows outside the country."""
    geo = load_sources(spark, source_dir, ["geolocation"])["geolocation"]
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    missing = lat.isNull() | lng.isNull()
    inside = lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    return (
        geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing"),
            F.count_if(~missing & ~inside).alias("outside"),
        )
        .where((F.col("missing") + F.col("outside")) > 0)
    )


def items_per_order_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... order lines (repeated lines counted)."""
    s = load_sources(spark, source_dir, ["purchase_orders", "order_items"])
    orders = s["purchase_orders"].select("order_id").distinct()
    lines = s["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        orders.join(lines, "order_id", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and normalized status, with the status's share of the month."""
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    ts = parse_wallclock(F.col("order_purchase_timestamp"))
    parsed = (
        distinct_orders(orders)
        .select(
            F.date_format(ts, "yyyy-MM").alias("year_month"),
            F.coalesce(F.lower(F.trim("order_status")), F.lit("unknown")).alias("status"),
        )
        .where(F.col("year_month").isNotNull())
    )
    counts = parsed.groupBy("year_month", "status").agg(F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("year_month")
    return counts.withColumn("month_share", F.col("orders") / F.sum("orders").over(month))


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between the first and last purchase day with no purchase, with the length of their gap.

    The window runs over the distinct purchase days only - a calendar-sized set - not over orders.
    """
    orders = load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"]
    days = (
        orders.select(F.to_date(parse_wallclock(F.col("order_purchase_timestamp"))).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    nxt = days.select("d", F.lead("d").over(Window.orderBy("d")).alias("next_d"))
    gaps = nxt.where(F.datediff("next_d", "d") > 1).select(
        F.explode(F.sequence(F.date_add("d", 1), F.date_sub("next_d", 1))).alias("missing_date"),
        (F.datediff("next_d", "d") - 1).cast("int").alias("gap_length"),
    )
    return gaps


def product_catalog_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category label: products, missing descriptions, mean photos and description, order lines."""
    from starmart.operators.dimensions import product_labels

    s = load_sources(spark, source_dir, ["products", "category_translation", "order_items"])
    labels = product_labels(s["products"], s["category_translation"])
    products = s["products"].join(labels, "product_id", "inner")
    lines = s["order_items"].groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        products.join(lines, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_if(F.col("product_description_lenght").isNull()).alias("missing_description"),
            F.avg("product_photos_qty").alias("mean_photos"),
            F.avg("product_description_lenght").alias("mean_description"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
