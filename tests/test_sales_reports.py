import pytest

from starmart.plans import sales
from starmart.plans.reference import reference_sql
from tests.oracle import assert_matches_sql, duck

EXACT_REPORTS = [
    "revenue_by_category_year", "revenue_by_month", "average_order_value_by_month",
    "monthly_revenue_growth", "revenue_by_customer_state", "top_sellers_by_year",
    "seller_rank_by_state", "category_rank_by_state", "top_products_by_category", "top_categories_by_year",
    "revenue_rollup_calendar", "revenue_pivot_category_quarter", "cumulative_revenue_by_year",
    "revenue_by_weekday", "freight_ratio_by_category", "canceled_revenue_by_category",
    "price_quantiles_by_category", "seller_customer_distance", "category_pair_cooccurrence",
    "seller_revenue_concentration", "customer_lifetime_value", "repeat_purchase_rate",
    "first_purchase_cohorts", "new_vs_returning_revenue", "rfm_scores",
]


@pytest.mark.parametrize("job", EXACT_REPORTS)
def test_report_matches_reference(spark, sf001, job):
    assert_matches_sql(getattr(sales, job)(spark, sf001), reference_sql(job), sf001)


def test_distinct_buyers_estimate_within_five_percent(spark, sf001):
    got = {r.year_month: (r.buyers, r.lines) for r in sales.distinct_buyers_by_month_approx(spark, sf001).collect()}
    from starmart.plans.reference import SQL_DIR

    _, exact = duck(
        (SQL_DIR / "_model.sql").read_text()
        + "SELECT strftime(purchase_date, '%Y-%m'), count(DISTINCT customer_unique_id), count(*) "
          "FROM sales_lines GROUP BY 1",
        sf001,
    )
    assert set(got) == {r[0] for r in exact}
    for ym, buyers, lines in exact:
        est, got_lines = got[ym]
        assert got_lines == lines
        assert abs(est - buyers) <= 0.05 * buyers


def test_price_quantiles_approx_within_rank_tolerance(spark, sf001):
    from starmart.plans.reference import SQL_DIR
    got = {r.category: r for r in sales.price_quantiles_by_category_approx(spark, sf001).collect()}
    _, rows = duck(
        (SQL_DIR / "_model.sql").read_text()
        + "SELECT category, list_sort(list(price)) FROM sales_lines GROUP BY 1",
        sf001,
    )
    assert set(got) == {r[0] for r in rows}
    for category, prices in rows:
        n = len(prices)
        r = got[category]
        assert r.lines == n
        for p, value in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = p * (n - 1)
            ranks = [i for i, x in enumerate(prices) if x == value]
            assert ranks, f"{value} is not a price of {category}"
            assert min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * n)


def test_batch_of_reports_equals_single_jobs(spark, sf0001, scratch):
    from starmart.sources.csv import same_multiset

    names = ["revenue_by_month", "top_sellers_by_year", "rfm_scores", "category_pair_cooccurrence"]
    summary = {r.report_name: r.rows_written for r in sales.run_sales_reports(spark, sf0001, scratch, names).collect()}
    assert set(summary) == set(names)
    for name in names:
        stored = spark.read.parquet(f"{scratch}/{name}")
        single = getattr(sales, name)(spark, sf0001)
        assert stored.count() == summary[name]
        assert same_multiset(stored, single.select(*stored.columns))


# The small copy of the tables with NULLs, repeated rows and repeated keys.
ODD_REPORTS = [
    "revenue_by_category_year", "monthly_revenue_growth", "seller_rank_by_state",
    "category_pair_cooccurrence", "rfm_scores", "price_quantiles_by_category",
    "seller_customer_distance", "new_vs_returning_revenue",
]


@pytest.mark.parametrize("job", ODD_REPORTS)
def test_report_on_odd_rows(spark, odd, job):
    assert_matches_sql(getattr(sales, job)(spark, odd), reference_sql(job), odd)
