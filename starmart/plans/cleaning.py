"""Cleaning jobs: validated orders with a quarantine, exact deduplication, rejected fact lines,
city spelling variants and late arrivals in the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import city_normal_form
from starmart.functions.timestamps import parse_wallclock
from starmart.operators.facts import distinct_orders, rejected_items
from starmart.operators.quality import ACCEPTED_ORDER_STATUSES
from starmart.plans.model import build_model
from starmart.sources.store import read_model, write_counted, write_model
from starmart.sources.tables import SOURCE_SCHEMAS, conform, load_sources
from starmart.workspace import work_dir


def validate_orders(orders: DataFrame) -> DataFrame:
    """One row per order with its parsed purchase time and the first failing test, if any."""
    ts = parse_wallclock(F.col("order_purchase_timestamp"))
    status_ok = F.col("order_status").isNotNull() & F.col("order_status").isin(list(ACCEPTED_ORDER_STATUSES))
    return distinct_orders(orders).select(
        "order_id",
        "customer_id",
        "order_status",
        ts.alias("purchase_ts"),
        F.when(ts.isNull(), F.lit("bad_timestamp")).when(~status_ok, F.lit("bad_status")).alias("reason"),
    )


def orders_clean_quarantine(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store clean and quarantined orders (with reason) in folders of their own; return both sets together."""
    root = output_root or work_dir(spark, "orders_clean")
    checked = validate_orders(load_sources(spark, source_dir, ["purchase_orders"])["purchase_orders"])
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("outcome")
    checked = checked.select("*", outcome)
    checked.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/orders")
    return spark.read.schema(checked.schema).parquet(f"{root}/orders").drop("outcome")


def dedupe_source_rows(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write each export with exact repeated rows removed; report rows in, out and removed.

    Deduplication is an aggregate over all columns with partial aggregation before the shuffle,
    so a row repeated many times shrinks on each task before it moves.
    """
    root = output_root or work_dir(spark, "dedupe")
    s = load_sources(spark, source_dir, ["purchase_orders", "order_items"])
    out = None
    for name in ("purchase_orders", "order_items"):
        rows_in = s[name].count()
        rows_out = write_counted(s[name].distinct(), f"{root}/{name}")
        one = spark.createDataFrame(
            [(name, rows_in, rows_out, rows_in - rows_out)],
            "table_name string, rows_in bigint, rows_out bigint, removed bigint",
        )
        out = one if out is None else out.unionByName(one)
    return out


def fact_rejected_items(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the fact and, beside it, the order lines that it leaves out with the first test they fail; return these."""
    root = output_root or work_dir(spark, "fact_rejected")
    sources = load_sources(spark, source_dir)
    write_model({"fact_sales": build_model(sources)["fact_sales"], "fact_rejected_items": rejected_items(sources)}, root)
    return read_model(spark, root, ["fact_rejected_items"])["fact_rejected_items"]


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities typed in several spellings that differ only in case, accents or spacing.

    Rows are first reduced to distinct (state, raw spelling) with their counts, so the
    normalization runs once per spelling, not once per row.
    """
    s = load_sources(spark, source_dir, ["customers", "sellers", "geolocation"])
    typed = (
        s["customers"].select(F.col("customer_state").alias("st"), F.col("customer_city").alias("city"))
        .unionByName(s["sellers"].select(F.col("seller_state").alias("st"), F.col("seller_city").alias("city")))
        .unionByName(s["geolocation"].select(F.col("geolocation_state").alias("st"), F.col("geolocation_city").alias("city")))
    )
    spellings = typed.groupBy(F.upper(F.trim("st")).alias("state"), "city").agg(F.count(F.lit(1)).alias("n"))
    normal = spellings.withColumn("city_normal", city_normal_form(F.col("city")))
    return (
        normal.groupBy("state", "city_normal")
        .agg(
            F.array_sort(F.collect_list("city")).alias("spellings"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def late_order_arrivals(
    spark: SparkSession, source_dir: str, min_delay_hours: float = 1.0, block_rows: int = 100_000
) -> DataFrame:
    """Orders whose row reached the export after rows stamped later than them.

    The export position of a row is its file and row index. For each order's first row, the
    latest purchase time among all earlier rows is found with a blocked running maximum: a
    running maximum inside blocks of ``block_rows`` consecutive rows, plus the maximum of all
    earlier blocks (one small row per block), so no step needs the whole export in one task.
    Returns order_id, file_name, row_index, purchase_ts, latest_earlier_ts and delay_hours for
    orders delayed by more than ``min_delay_hours``.
    """
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/purchase_orders.parquet").select(
        "*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index")
    )
    # fail fast when a declared column is missing; the rows are read with their file positions
    conform(raw, SOURCE_SCHEMAS["purchase_orders"], "purchase_orders")
    rows = raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        "file_name",
        "row_index",
        parse_wallclock(F.col("order_purchase_timestamp").cast("string")).alias("ts"),
    )
    rows = rows.withColumn("block", F.floor(F.col("row_index") / block_rows))
    in_block = Window.partitionBy("file_name", "block").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("prior_in_block", F.max("ts").over(in_block))
    blocks = rows.groupBy("file_name", "block").agg(F.max("ts").alias("block_max"))
    earlier_blocks = blocks.select(
        "file_name",
        "block",
        F.max("block_max").over(
            Window.orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("prior_blocks"),
    )
    first_rows = rows.groupBy("order_id").agg(F.min(F.struct("file_name", "row_index")).alias("first"))
    latest = (
        local.join(earlier_blocks, ["file_name", "block"], "inner")
        .withColumn("latest_earlier_ts", F.greatest("prior_in_block", "prior_blocks"))
        .join(
            first_rows.select("order_id", F.col("first.file_name").alias("file_name"), F.col("first.row_index").alias("row_index")),
            ["order_id", "file_name", "row_index"],
            "inner",
        )
    )
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("latest_earlier_ts")) / 3600.0
    return (
        latest.select(
            "order_id", "file_name", "row_index", F.col("ts").alias("purchase_ts"), "latest_earlier_ts",
            delay.alias("delay_hours"),
        )
        .where(F.col("delay_hours") > min_delay_hours)
    )
