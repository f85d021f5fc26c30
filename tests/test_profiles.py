import math

from starmart.plans import profiles
from starmart.plans.reference import reference_sql
from tests.oracle import assert_matches_sql, duck


def test_profile_json_report_matches_reference(spark, sf001, scratch):
    assert_matches_sql(profiles.profile_json_report(spark, sf001, scratch), reference_sql("profile_json_report"), sf001)


def test_profile_json_round_trip_is_lossless(spark, sf001, scratch):
    from starmart.operators.profiling import profile_tables, read_profile, write_profile
    from starmart.sources.tables import load_sources

    direct = profile_tables(load_sources(spark, sf001, ["order_items", "geolocation"]))
    write_profile(direct, f"{scratch}/p")
    back = read_profile(spark, f"{scratch}/p")
    assert direct.exceptAll(back).count() == 0 and back.exceptAll(direct).count() == 0


def test_profile_drift_check_matches_reference(spark, sf001, scratch):
    assert_matches_sql(profiles.profile_drift_check(spark, sf001, output_root=scratch), reference_sql("profile_drift_check"), sf001)


def test_profile_table_approx_within_bounds(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in profiles.profile_table_approx(spark, sf001).collect()}
    _, exact = duck(reference_sql("profile_json_report"), sf001)
    exact = {(r[0], r[1]): r for r in exact if r[0] in ("order_items", "purchase_orders")}
    assert set(got) == set(exact)
    for key, e in exact.items():
        g = got[key]
        assert (g.rows, g.nulls) == (e[2], e[3])
        assert abs(g.distinct_values - e[5]) <= 0.05 * e[5]
        if e[10] is None:
            assert g.mean is None and g.median is None
        else:
            assert math.isclose(g.mean, e[10], rel_tol=1e-9)
            assert e[6] <= g.q1 <= g.median <= g.q3 <= e[7]


def test_profile_json_report_on_odd_rows(spark, odd, scratch):
    # the small copy of the tables with NULLs, repeated rows and repeated keys
    assert_matches_sql(profiles.profile_json_report(spark, odd, scratch), reference_sql("profile_json_report"), odd)


def test_profile_drift_check_on_odd_rows(spark, odd, scratch):
    assert_matches_sql(profiles.profile_drift_check(spark, odd, output_root=scratch), reference_sql("profile_drift_check"), odd)


def test_statistics_do_not_sort_the_cells(spark, sf001):
    from starmart.operators.profiling import profile_tables
    from starmart.sources.tables import load_sources

    found = profile_tables(load_sources(spark, sf001, ["order_items", "purchase_orders"]), exact=False)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate(key=[table_name" not in plan and "ObjectHashAggregate(keys=[table_name" not in plan
