"""Sales report jobs: each reads the raw sources, forms the fact lines and runs one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators import sales
from concurrent.futures import ThreadPoolExecutor

from starmart.operators.facts import sales_lines
from starmart.sources.store import write_counted
from starmart.sources.tables import load_sources
from starmart.workspace import work_dir


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_lines(load_sources(spark, source_dir))


def revenue_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and orders per category label and purchase year."""
    return sales.revenue_by_category_year(_lines(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, price and freight totals, lines and orders."""
    return sales.revenue_by_month(_lines(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value and lines per order per month."""
    return sales.average_order_value_by_month(_lines(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue change per category label."""
    return sales.monthly_revenue_growth(_lines(spark, source_dir))


def revenue_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, buyers, orders and revenue share per customer state."""
    return sales.revenue_by_customer_state(_lines(spark, source_dir))


def top_sellers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten sellers with the highest revenue in each year."""
    return sales.top_sellers_by_year(_lines(spark, source_dir))


def seller_rank_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller ranked by revenue within its state."""
    return sales.seller_rank_by_state(_lines(spark, source_dir))


def category_rank_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling category labels per customer state."""
    return sales.category_rank_by_state(_lines(spark, source_dir))


def top_categories_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-earning category labels of every purchase year."""
    return sales.top_categories_by_year(_lines(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best-selling products per category label."""
    return sales.top_products_by_category(_lines(spark, source_dir))


def revenue_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at month, quarter, year and total level in one result."""
    return sales.revenue_rollup_calendar(_lines(spark, source_dir))


def revenue_pivot_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """2017 revenue per category label spread over four quarter columns."""
    return sales.revenue_pivot_category_quarter(_lines(spark, source_dir), 2017)


def cumulative_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with a year-to-date running total."""
    return sales.cumulative_revenue_by_year(_lines(spark, source_dir))


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by weekday and year."""
    return sales.revenue_by_weekday(_lines(spark, source_dir))


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per category label."""
    return sales.freight_ratio_by_category(_lines(spark, source_dir))


def canceled_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lost to cancelled or unavailable orders per category label."""
    return sales.canceled_revenue_by_category(_lines(spark, source_dir))


def price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact price quartiles and 90th percentile per category label."""
    return sales.price_quantiles_by_category(_lines(spark, source_dir))


def price_quantiles_by_category_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per category label."""
    return sales.price_quantiles_by_category_approx(_lines(spark, source_dir))


def distinct_buyers_by_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return sales.distinct_buyers_by_month_approx(_lines(spark, source_dir))


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean seller-to-buyer distance and freight per pair of states."""
    sources = load_sources(spark, source_dir)
    return sales.seller_customer_distance(sales_lines(sources), dims.geo_dimension(sources["geolocation"]))


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of category labels bought together in one order."""
    return sales.category_pair_cooccurrence(_lines(spark, source_dir))


def seller_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue share of the top seller, top ten and top one percent of sellers."""
    return sales.seller_revenue_concentration(_lines(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: orders, lines, revenue, first and last purchase, average order value."""
    return sales.customer_lifetime_value(_lines(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers with a second order, by year of first purchase."""
    return sales.repeat_purchase_rate(_lines(spark, source_dir))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention counts."""
    return sales.first_purchase_cohorts(_lines(spark, source_dir))


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of first-day purchases against returning purchases."""
    return sales.new_vs_returning_revenue(_lines(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per buying person."""
    return sales.rfm_scores(_lines(spark, source_dir))


# Reports computed from the fact lines alone, by name.
LINE_REPORTS = {
    "revenue_by_category_year": sales.revenue_by_category_year,
    "revenue_by_month": sales.revenue_by_month,
    "average_order_value_by_month": sales.average_order_value_by_month,
    "monthly_revenue_growth": sales.monthly_revenue_growth,
    "revenue_by_customer_state": sales.revenue_by_customer_state,
    "top_sellers_by_year": sales.top_sellers_by_year,
    "seller_rank_by_state": sales.seller_rank_by_state,
    "category_rank_by_state": sales.category_rank_by_state,
    "top_categories_by_year": sales.top_categories_by_year,
    "top_products_by_category": sales.top_products_by_category,
    "revenue_rollup_calendar": sales.revenue_rollup_calendar,
    "revenue_pivot_category_quarter": sales.revenue_pivot_category_quarter,
    "cumulative_revenue_by_year": sales.cumulative_revenue_by_year,
    "revenue_by_weekday": sales.revenue_by_weekday,
    "freight_ratio_by_category": sales.freight_ratio_by_category,
    "canceled_revenue_by_category": sales.canceled_revenue_by_category,
    "price_quantiles_by_category": sales.price_quantiles_by_category,
    "price_quantiles_by_category_approx": sales.price_quantiles_by_category_approx,
    "distinct_buyers_by_month_approx": sales.distinct_buyers_by_month_approx,
    "category_pair_cooccurrence": sales.category_pair_cooccurrence,
    "seller_revenue_concentration": sales.seller_revenue_concentration,
    "customer_lifetime_value": sales.customer_lifetime_value,
    "repeat_purchase_rate": sales.repeat_purchase_rate,
    "first_purchase_cohorts": sales.first_purchase_cohorts,
    "new_vs_returning_revenue": sales.new_vs_returning_revenue,
    "rfm_scores": sales.rfm_scores,
}


def run_sales_reports(
    spark: SparkSession, source_dir: str, output_root: str, names: list[str] | None = None, parallelism: int = 4
) -> DataFrame:
    """Form the fact lines once, store them, and write each named report under ``output_root``.

    The lines are written to the shared checkpoint folder and read back, so every report reads
    the same stored columns instead of re-joining the sources, and a lost executor re-reads
    files. Reports are independent Spark jobs and are submitted ``parallelism`` at a time.
    Returns one row per report: report_name and rows_written.
    """
    chosen = list(names or LINE_REPORTS) + ([] if names else ["seller_customer_distance"])
    sources = load_sources(spark, source_dir)
    lines_path = f"{work_dir(spark, 'sales_lines')}/lines"
    sales_lines(sources).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    geo = dims.geo_dimension(sources["geolocation"]) if "seller_customer_distance" in chosen else None

    def build(name: str) -> int:
        if name == "seller_customer_distance":
            report = sales.seller_customer_distance(lines, geo)
        else:
            report = LINE_REPORTS[name](lines)
        return write_counted(report, f"{output_root.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(build, chosen))
    return spark.createDataFrame(list(zip(chosen, written)), "report_name string, rows_written bigint")


def sales_reports_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales report written from one stored copy of the fact lines; rows per report."""
    return run_sales_reports(spark, source_dir, work_dir(spark, "sales_reports"))
