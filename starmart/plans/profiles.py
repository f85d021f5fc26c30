"""Profiling jobs: stored JSON profiles of the sources, drift between two slices, fast profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import parsed_orders
from starmart.operators.profiling import (
    APPROX_PROFILE_COLUMNS,
    NUMERIC,
    drift,
    profile,
    profile_tables,
    read_profile,
    write_profile,
)
from starmart.operators.slice_profiles import add_profiles, drift_history, merged_profiles
from starmart.sources.tables import SOURCE_TABLES, load_sources
from starmart.workspace import stored, work_dir


def profile_json_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Exact profile of every column of the seven sources, stored as JSON and read back."""
    root = output_root or work_dir(spark, "profile")
    write_profile(profile_tables(load_sources(spark, source_dir, SOURCE_TABLES)), f"{root}/sources_profile")
    return read_profile(spark, f"{root}/sources_profile")


def year_slices(items: DataFrame, orders: DataFrame, years: Sequence[int]) -> DataFrame:
    """Order lines whose order (counted once) was purchased in one of ``years``, with that ``year``."""
    in_years = parsed_orders(orders).select("order_id", F.year("purchase_ts").alias("year")).where(F.col("year").isin(*years))
    return items.join(in_years.distinct(), "order_id").select(*items.columns, "year")


def profile_drift_check(
    spark: SparkSession, source_dir: str, baseline_year: int = 2017, current_year: int = 2018,
    output_root: str | None = None,
) -> DataFrame:
    """Flag order-line columns whose row count, NULL rate or mean drifted from 2017 to 2018.

    The current profile is stored as JSON to serve as the next run's baseline.
    """
    root = output_root or work_dir(spark, "profile_drift")
    s = load_sources(spark, source_dir, ["order_items", "purchase_orders"])
    items = s["order_items"]
    # A profile reads its rows several times.
    slices = stored(year_slices(items, s["purchase_orders"], (baseline_year, current_year)), "profile_slices")
    in_year = lambda year: slices.where(F.col("year") == year).drop("year")
    base = profile(in_year(baseline_year), "order_items")
    cur_path = f"{root}/order_items_{current_year}"
    write_profile(profile(in_year(current_year), "order_items"), cur_path)
    current = read_profile(spark, cur_path)
    numeric = [f.name for f in items.schema.fields if isinstance(f.dataType, NUMERIC)]
    return drift(base, current, numeric)


def profile_table_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fast profile of the two largest sources: sketches for distinct counts and quartiles."""
    s = load_sources(spark, source_dir, ["order_items", "purchase_orders"])
    out = profile_tables({"order_items": s["order_items"], "purchase_orders": s["purchase_orders"]}, exact=False)
    return out.select(*APPROX_PROFILE_COLUMNS)


def monthly_slices(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Order rows and order lines with the ``year_month`` of purchase; rows without a purchase time are left out."""
    s = load_sources(spark, source_dir, ["order_items", "purchase_orders"])
    month = F.date_format("purchase_ts", "yyyy-MM").alias("year_month")
    months = parsed_orders(s["purchase_orders"]).select("order_id", month)
    return {name: s[name].join(months, "order_id").select(*s[name].columns, "year_month") for name in s}


def profile_history_drift(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Profile each month's orders and lines, store the profiles, and flag drift against the month stored before.

    With an ``output_root`` of earlier runs only new months are profiled; the comparison reads the stored files.
    """
    root = output_root or work_dir(spark, "monthly_profiles")
    found = drift_history(add_profiles(spark, root, monthly_slices(spark, source_dir), "year_month"))
    return found.withColumnRenamed("slice", "year_month")


def profile_from_months(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Profiles of the order lines of each year and of all time, from stored profiles of the months alone."""
    root = output_root or work_dir(spark, "monthly_line_profiles")
    months = add_profiles(spark, root, {"order_items": monthly_slices(spark, source_dir)["order_items"]}, "year_month")
    return merged_profiles(months, F.array(F.substring("slice", 1, 4), F.lit("all"))).drop("table_name")
