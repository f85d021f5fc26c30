import pytest

from starmart.plans import model
from starmart.plans.reference import reference_sql
from tests.oracle import assert_matches_sql

MODEL_JOBS = [
    "dim_geo", "dim_geo_robust", "dim_customer", "dim_product", "dim_seller", "dim_date",
    "dim_date_weekday", "dim_order_status", "category_label_map", "fact_sales",
    "fact_sales_business_key", "model_row_counts", "top_categories_2018", "star_schema_build",
]


# The small copy of the tables with NULLs, repeated rows and repeated keys in places the clean
# tables do not have them.
ODD_JOBS = ["dim_customer", "dim_product", "dim_date", "fact_sales", "fact_sales_business_key", "top_categories_2018"]


@pytest.mark.parametrize("job", ODD_JOBS)
def test_model_job_on_odd_rows(spark, odd, job):
    assert_matches_sql(getattr(model, job)(spark, odd), reference_sql(job), odd)


def test_rebuild_writes_identical_rows_and_keys(spark, sf0001, scratch):
    import glob

    from starmart.sources.csv import same_multiset
    from starmart.sources.store import RUNS

    root = f"{scratch}/model"
    first = {r.table_name: r.row_count for r in model.star_schema_build(spark, sf0001, output_root=root).collect()}
    second = {r.table_name: r.row_count for r in model.star_schema_build(spark, sf0001, output_root=root).collect()}
    assert first == second and set(first) == set(model.MODEL_TABLES)
    one, other = glob.glob(f"{root}/{RUNS}/*")
    for name in model.MODEL_TABLES:
        assert same_multiset(spark.read.parquet(f"{one}/{name}"), spark.read.parquet(f"{other}/{name}"))


def test_reports_from_the_stored_model_equal_reports_from_sources(spark, sf0001, scratch):
    from starmart.operators import sales as reports
    from starmart.operators.facts import lines_from_model, sales_lines
    from starmart.sources.csv import same_multiset
    from starmart.sources.store import read_model
    from starmart.sources.tables import load_sources

    root = f"{scratch}/model"
    model.star_schema_build(spark, sf0001, output_root=root).collect()
    stored_lines = lines_from_model(read_model(spark, root, model.MODEL_TABLES))
    direct_lines = sales_lines(load_sources(spark, sf0001))
    for report in (reports.revenue_by_category_year, reports.customer_lifetime_value, reports.revenue_by_customer_state):
        assert same_multiset(report(stored_lines), report(direct_lines))
