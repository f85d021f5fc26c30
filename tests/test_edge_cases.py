"""Small hand-built inputs for the rules of the model, the checks and the profiles.

All ids, names and values below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import quality as q
from starmart.operators.facts import rejected_items, sales_fact, sales_lines
from starmart.operators.keys import add_surrogate_key
from starmart.operators.profiling import drift, profile
from starmart.operators.sales import revenue_by_category_year
from starmart.plans.model import build_model, register_views, top_categories
from starmart.sources.tables import SOURCE_SCHEMAS


def sources(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SOURCE_SCHEMAS.items()}


def base_rows(**overrides):
    rows = {
        "purchase_orders": [("o1", "c1", "delivered", "2018-03-04 10:11:12")],
        "order_items": [("o1", 1, "p1", "s1", 10.0, 2.0)],
        "customers": [("c1", "u1", 1000, "city", "ST")],
        "sellers": [("s1", 1000, "town", "ST")],
        "products": [("p1", "cat_a", 10, 100, 1)],
        "category_translation": [("cat_a", "garden_tools")],
        "geolocation": [(1000, -20.0, -45.0, "city", "ST")],
    }
    rows.update(overrides)
    return rows


def test_keys_do_not_depend_on_partitioning(spark):
    data = [(f"k{i % 7}", i % 3 if i % 5 else None) for i in range(40)]
    df = spark.createDataFrame(data, "a string, b int").distinct()
    results = []
    for parts in (1, 3, 7):
        keyed = add_surrogate_key(df.repartition(parts), "key", ["a", "b"])
        results.append(sorted((r.key, r.a, r.b) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert [k for k, _, _ in results[0]] == list(range(1, len(results[0]) + 1))
    grain = [(a, b) for _, a, b in results[0]]
    assert grain == sorted(grain, key=lambda r: (r[0], r[1] is not None, r[1] or 0))


def test_person_with_two_addresses_counts_once_by_grain_twice_by_business_key(spark):
    s = sources(spark, **base_rows(customers=[("c1", "u1", 1000, "city", "ST"), ("c2", "u1", 2000, "other", "ST")]))
    model = build_model(s)
    fact = model["fact_sales"].collect()
    assert len(fact) == 1 and fact[0].price + fact[0].freight == 12.0
    bk = sales_fact(s, model, match="business_key").collect()
    assert len(bk) == 2 and sum(r.price + r.freight for r in bk) == 24.0


def test_category_with_two_translations(spark):
    s = sources(spark, **base_rows(category_translation=[("cat_a", "garden_tools"), ("cat_a", "yard_tools"), ("cat_a", "yard_tools")]))
    model = build_model(s)
    labels = sorted(r.category for r in model["dim_product"].collect())
    assert labels == ["Garden Tools", "Yard Tools"]
    fact = model["fact_sales"].collect()
    product = {r.product_key: r.category for r in model["dim_product"].collect()}
    assert len(fact) == 1 and product[fact[0].product_key] == "Garden Tools"
    assert len(sales_fact(s, model, match="business_key").collect()) == 2


def test_bad_lines_leave_the_fact_with_their_first_reason(spark):
    items = [
        ("o1", 1, "p1", "s1", 10.0, 2.0),
        ("zz", 2, "p1", "s1", 10.0, 2.0),
        ("o1", 3, "px", "s1", 10.0, 2.0),
        ("o1", 4, "p1", "sx", 10.0, 2.0),
        ("o1", 5, "p1", "s1", None, 2.0),
        ("o1", 6, "p1", "s1", 10.0, float("nan")),
        ("o2", 7, "p1", "s1", 10.0, 2.0),
        ("o3", 8, "px", "sx", None, None),
    ]
    orders = [("o1", "c1", "delivered", "2018-03-04 10:11:12"), ("o2", "c9", "shipped", "2018-03-04 10:11:12"),
              ("o3", "c1", "shipped", "2018-02-30 10:00:00")]
    s = sources(spark, **base_rows(order_items=items, purchase_orders=orders))
    assert len(build_model(s)["fact_sales"].collect()) == 1
    reasons = {r.order_item_id: r.reason for r in rejected_items(s).collect()}
    assert reasons == {2: "no_order", 3: "no_product", 4: "no_seller", 5: "no_price", 6: "no_freight",
                       7: "no_customer", 8: "bad_timestamp"}


def test_customer_without_coordinates_keeps_the_sale(spark):
    s = sources(spark, **base_rows(customers=[("c1", "u1", 5555, "city", "ST")]))
    model = build_model(s)
    assert [r.geo_key for r in model["dim_customer"].collect()] == [None]
    assert len(model["fact_sales"].collect()) == 1


def test_money_is_exact_to_the_cent(spark):
    items = [("o1", 1, "p1", "s1", 0.10, 0.0), ("o1", 2, "p1", "s1", 0.20, 0.0)]
    s = sources(spark, **base_rows(order_items=items))
    (row,) = revenue_by_category_year(sales_lines(s)).collect()
    assert row.revenue == 0.3 and row.lines == 2 and row.orders == 1


def test_ties_at_the_tenth_place_go_to_the_smaller_label(spark):
    cats = [f"cat_{c}" for c in "abcdefghijk"]
    products = [(f"p{i}", c, 1, 1, 1) for i, c in enumerate(cats)]
    translation = [(c, f"label_{c[-1]}") for c in cats]
    items = [("o1", i, f"p{i}", "s1", 5.0, 1.0) for i in range(len(cats))]
    s = sources(spark, **base_rows(products=products, category_translation=translation, order_items=items))
    register_views(build_model(s))
    got = [r.category for r in top_categories(spark, 2018, 10).collect()]
    assert got == [f"Label {c}".title() for c in "abcdefghij"]


def test_calendar_keeps_only_parseable_purchase_days(spark):
    orders = [("o1", "c1", "delivered", "2017-12-31 23:59:59"), ("o2", "c1", "delivered", "2018-01-01 00:00:00"),
              ("o3", "c1", "delivered", "not a date"), ("o4", "c1", "delivered", "2018-01-03 08:00:00")]
    items = [("o1", 1, "p1", "s1", 1.0, 0.0), ("o2", 1, "p1", "s1", 1.0, 0.0), ("o3", 1, "p1", "s1", 1.0, 0.0)]
    s = sources(spark, **base_rows(purchase_orders=orders, order_items=items))
    model = build_model(s)
    days = sorted(str(r.calendar_date) for r in model["dim_date"].collect())
    assert days == ["2017-12-31", "2018-01-01", "2018-01-03"]
    assert len(model["fact_sales"].collect()) == 2


def test_mean_coordinates_skip_nulls_and_keep_repeats(spark):
    points = [(1000, 1.0, 1.0, "c", "S"), (1000, 1.0, 1.0, "c", "S"), (1000, 4.0, 4.0, "c", "S"), (1000, None, None, "c", "S")]
    (row,) = dims.geo_dimension(sources(spark, geolocation=points)["geolocation"]).collect()
    assert row.latitude == 2.0 and row.longitude == 2.0 and row.geo_key == 1


def test_cancelled_order_with_identical_lines_counts_both(spark):
    items = [("o1", 1, "p1", "s1", 10.0, 2.0), ("o1", 1, "p1", "s1", 10.0, 2.0)]
    orders = [("o1", "c1", "canceled", "2018-03-04 10:11:12")]
    s = sources(spark, **base_rows(order_items=items, purchase_orders=orders))
    assert len(build_model(s)["fact_sales"].collect()) == 2


def test_duplicate_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert [tuple(r) for r in q.duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    assert q.null_keys(df, ["k"]).count() == 2


def test_accepted_values_are_exact_and_ignore_null(spark):
    df = spark.createDataFrame([("delivered",), ("Delivered",), ("lost",), (None,)], "order_status string")
    assert sorted(r.order_status for r in q.unaccepted(df, "order_status", q.ACCEPTED_ORDER_STATUSES).collect()) == ["Delivered", "lost"]


def test_profile_of_empty_table_and_all_null_column(spark):
    empty = spark.createDataFrame([], "x double, s string")
    rows = {r.column_name: r for r in profile(empty, "t").collect()}
    assert rows["x"].rows == 0 and rows["x"].distinct_values == 0 and rows["x"].mean is None
    nulls = spark.createDataFrame([(None, "a"), (None, "b")], "x double, s string")
    rows = {r.column_name: r for r in profile(nulls, "t").collect()}
    assert rows["x"].nulls == 2 and rows["x"].stddev is None and rows["x"].q1 is None
    assert rows["s"].min_text == "a" and rows["s"].max_text == "b" and rows["s"].mean is None


def test_profile_counts_nan_apart_from_values(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,), (3.0,)], "x double")
    (row,) = profile(df, "t").collect()
    assert (row.rows, row.nulls, row.nans, row.distinct_values) == (5, 1, 2, 3)
    assert row.mean == 2.0 and row.median == 2.0 and math.isclose(row.stddev, math.sqrt(2))


def test_drift_flags_null_rate_and_added_column(spark):
    before = spark.createDataFrame([(1.0,), (2.0,)], "a double")
    after = spark.createDataFrame([(1.0, 5), (None, 6)], "a double, b int")
    flags = {(r.column_name, r.metric): r.flagged for r in drift(profile(before, "t"), profile(after, "t"), ["a"]).collect()}
    assert flags[("a", "null_rate")] is True
    assert flags[("b", "presence")] is True
    assert flags[("a", "row_count")] is False


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_build_plan_stays_in_the_jvm(spark, sf0001):
    from starmart.sources.tables import load_sources

    fact = build_model(load_sources(spark, sf0001))["fact_sales"]
    plan = _plan(fact)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "BroadcastExchange" in plan
    parsed = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in parsed


@pytest.mark.parametrize("text,label", [
    ("bed_bath_table", "Bed Bath Table"), ("3d_print", "3D Print"), ("men's_wear", "Men'S Wear"),
    ("ação_útil", "Ação Útil"), (None, "N/A"), ("", "N/A"), ("n/a", "N/A"), ("_", " "),
    ("ärger_ßtraße", "Ärger Sstraße"), ("  padded_ ", "  Padded  "), ("ALL_CAPS", "All Caps"),
])
def test_category_label(spark, text, label):
    from starmart.functions.labels import category_label

    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(category_label(F.col("s"))).first()[0] == label


@pytest.mark.parametrize("window_rows", [3, 10_000])
def test_exact_percentiles_equal_numpy(spark, monkeypatch, window_rows):
    """Short windows make the running counts cross many blocks and areas."""
    import numpy as np

    from starmart.operators import ranking

    monkeypatch.setattr(ranking, "WINDOW_ROWS", window_rows)
    rows = [("a", float(x)) for x in (5, 1, 3, 3, 9, 7)] + [("b", 2.0), ("b", None), ("b", float("nan"))]
    rows += [("c", float(x % 13)) for x in range(200)] + [(None, x / 7) for x in range(50)]
    rows += [("mostly one value", 4.0)] * 700 + [("mostly one value", x / 10) for x in range(300)]
    rows += [("no values", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p0, r.p1, r.p2) for r in ranking.exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.9]).collect()}
    assert set(got) == {"a", "b", "c", None, "mostly one value"}
    for g in got:
        vals = [v for k, v in rows if k == g and v is not None and not math.isnan(v)]
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 0.9]))


def test_exact_label_path_equals_python_title(spark):
    from starmart.functions.labels import category_label

    names = ["bed_bath_table", "3d_print", "ǆemal_set", "ärger_ßtraße", "", None, "_"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(category_label(F.col("s"), exact=True)).collect()]
    assert got == ["N/A" if not n else n.replace("_", " ").title() for n in names]


def test_generic_status_dimension_puts_null_first_and_counts_orders_once(spark):
    orders = [("o1", "c", "delivered", "x"), ("o1", "c", "delivered", "x"), ("o2", "c", None, "x"),
              ("o3", "c", "Delivered", "x"), ("o4", "c", "delivered ", "x"), ("o5", "c", "delivered", "x")]
    df = spark.createDataFrame(orders, SOURCE_SCHEMAS["purchase_orders"])
    rows = [tuple(r) for r in dims.order_status_dimension(df).orderBy("status_key").collect()]
    assert rows == [(None, 1, 1), ("Delivered", 2, 1), ("delivered", 3, 2), ("delivered ", 4, 1)]


def test_haversine_matches_a_python_computation(spark):
    from starmart.functions.geo import haversine_km

    points = [(-23.55, -46.63, -22.91, -43.17), (0.0, 0.0, 0.0, 0.0), (-10.0, -50.0, 5.0, -35.0)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (lat1, lng1, lat2, lng2), km in zip(points, got):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
        assert math.isclose(km, 2 * 6371 * math.asin(math.sqrt(h)), rel_tol=1e-12, abs_tol=1e-9)
    assert 350 < got[0] < 365
