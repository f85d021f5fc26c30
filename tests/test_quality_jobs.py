import pytest

from starmart.plans import cleaning, quality
from starmart.plans.reference import reference_sql
from tests.oracle import assert_matches_sql

JOBS = [
    (quality, "data_quality_suite"), (quality, "dq_duplicate_keys"), (quality, "dq_null_keys"),
    (quality, "dq_orphan_items"), (quality, "dq_orphan_orders"), (quality, "dq_orders_without_items"),
    (quality, "dq_order_status_values"), (quality, "timestamp_parse_failures"),
    (quality, "translation_conflicts"), (quality, "multi_address_persons"),
    (quality, "zips_without_coordinates"), (quality, "geo_outlier_points"),
    (quality, "items_per_order_histogram"), (quality, "order_status_by_month"),
    (quality, "calendar_gaps"), (quality, "product_catalog_completeness"),
    (cleaning, "orders_clean_quarantine"), (cleaning, "dedupe_source_rows"),
    (cleaning, "fact_rejected_items"), (cleaning, "city_spelling_variants"),
]


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_reference(spark, sf001, module, job):
    assert_matches_sql(getattr(module, job)(spark, sf001), reference_sql(job), sf001)


ODD = [(quality, "data_quality_suite"), (cleaning, "fact_rejected_items"), (cleaning, "orders_clean_quarantine"),
       (quality, "dq_orphan_items"), (cleaning, "city_spelling_variants"), (quality, "zips_without_coordinates"),
       (quality, "geo_outlier_points"), (quality, "translation_conflicts"), (quality, "multi_address_persons"),
       (quality, "timestamp_parse_failures"), (cleaning, "dedupe_source_rows")]


@pytest.mark.parametrize("module,job", ODD, ids=[j for _, j in ODD])
def test_job_on_odd_rows(spark, odd, module, job):
    assert_matches_sql(getattr(module, job)(spark, odd), reference_sql(job), odd)


def test_empty_order_export_has_no_orders(spark, scratch):
    from starmart.sources.tables import SOURCE_SCHEMAS

    spark.createDataFrame([], SOURCE_SCHEMAS["purchase_orders"]).write.parquet(f"{scratch}/purchase_orders.parquet")
    assert cleaning.orders_clean_quarantine(spark, scratch).count() == 0
