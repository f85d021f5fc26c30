"""Changes to a stored model: corrected totals, erased customers, lines that wait for their order.

All ids, names and amounts are made up for the tests.
"""

import glob
import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from starmart.operators.erasure import customer_sales, erase_inactive
from starmart.plans.revenue_totals import apply_changes, current_totals, stored_totals
from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming.fact_append import store_dimensions
from starmart.streaming.waiting_lines import read_lines, ready_lookups, run_waiting_lines, with_keys


def test_totals_follow_changes_and_ignore_repeated_loads(spark, scratch):
    def load(name, *changes):
        rows = [(y, c, n, Decimal(r)) for y, c, n, r in changes]
        apply_changes(spark, scratch, name, spark.createDataFrame(rows, "year int, category string, lines long, revenue decimal(19,2)"))

    load("2017-01", (2017, "a", 1, "1.10"), (2017, "a", 1, "2.20"), (2017, None, 1, "5.00"))
    load("2017-02", (2017, "a", -1, "-1.10"), (2018, "a", 1, "9.99"), (2017, None, -1, "-5.00"))
    load("2017-02", (2017, "a", 100, "100.00"))
    load("2017-03")
    want = {(2017, "a", 1, Decimal("2.20")), (2018, "a", 1, Decimal("9.99")), (2017, None, 0, Decimal("0.00"))}
    assert {tuple(r) for r in current_totals(spark, scratch).collect()} == want
    assert stored_totals(spark, scratch).count() == 5


def erasable(spark, sales):
    days = sorted({day for _, day in sales})
    customers = [("old", "x", "A", 1, 1), ("old", "y", "B", None, 2), ("new", "x", "A", 1, 3), ("none", "z", "A", 2, 4), ("lone", "z", None, 2, 5)]
    fact = [(k, days.index(day) + 1, 1.1, 0.2) for k, day in sales]
    return {
        "dim_customer": spark.createDataFrame(customers, "customer_unique_id string, city string, state string, geo_key long, customer_key long"),
        "dim_date": spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "calendar_date date, date_key long"),
        "fact_sales": spark.createDataFrame(fact, "customer_key long, date_key long, price double, freight double"),
    }


def test_inactive_people_are_erased_and_totals_stay(spark):
    last = date(2018, 6, 1)
    model = erasable(spark, [(1, last - timedelta(365)), (2, last - timedelta(400)), (2, last - timedelta(900)), (3, last), (3, last - timedelta(800))])
    once = erase_inactive(model)
    assert {tuple(r) for r in customer_sales(once).collect()} == {
        ("new", "x", "A", 1, 2, 2.6), (None, None, "A", None, 1, 1.3), (None, None, "B", None, 2, 2.6), (None, None, None, None, 0, 0.0),
    }
    assert once["dim_customer"].select("customer_key").distinct().count() == 4
    twice = erase_inactive(once)
    for name in ("dim_customer", "fact_sales"):
        assert sorted(map(str, twice[name].collect())) == sorted(map(str, once[name].collect()))


def test_people_active_within_the_year_stay(spark):
    last = date(2018, 6, 1)
    model = erasable(spark, [(1, last - timedelta(364)), (3, last)])
    kept = {r["customer_unique_id"] for r in erase_inactive(model)["dim_customer"].collect()}
    assert kept == {"old", "new", None}


def land(spark, rows, table, folder, name):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS[table]) + ", arrived_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}_{name}")
    os.makedirs(folder, exist_ok=True)
    for path in glob.glob(f"{folder}_{name}/*.parquet"):
        os.rename(path, f"{folder}/{name}.parquet")


def test_lines_wait_for_their_order_across_a_restart(spark, scratch):
    at = lambda hours: datetime(2018, 1, 1) + timedelta(hours=hours)
    order = lambda name, hours, text="2018-01-01 00:00:00", customer="c": (name, customer, "delivered", text, at(hours))
    line = lambda name, hours, product="p", price=1.0: (name, 1, product, "s", price, 2.0, at(hours))
    frame = lambda table, *rows: spark.createDataFrame(rows, SOURCE_SCHEMAS[table])
    sources = {
        "purchase_orders": frame("purchase_orders", order("any", 0)[:4]), "customers": frame("customers", ("c", "u", 1, "x", "A")),
        "products": frame("products", ("p", None, 1, 1, 1)), "sellers": frame("sellers", ("s", 1, "x", "A")),
        "category_translation": frame("category_translation", ("a", "b")), "geolocation": frame("geolocation", (1, 1.0, 1.0, "x", "A")),
    }
    store_dimensions(sources, f"{scratch}/model")
    run = lambda: run_waiting_lines(spark, f"{scratch}/lines", f"{scratch}/orders", sources, f"{scratch}/model", f"{scratch}/out", files_per_batch=1)

    land(spark, [line("in time", 1), line("in time", 1), line("too late", 2), line("never", 3), line("no product", 4, "q")], "order_items", f"{scratch}/lines", "a")
    land(spark, [order("early", 5), order("no product", 5)], "purchase_orders", f"{scratch}/orders", "a")
    run()
    land(spark, [line("early", 70), line("bad time", 70), line("no price", 70, price=None)], "order_items", f"{scratch}/lines", "b")
    late = [order("in time", 73), order("in time", 73), order("bad time", 73, "soon"), order("no price", 73), order("too late", 75)]
    land(spark, late, "purchase_orders", f"{scratch}/orders", "b")
    run()
    for table, folder in (("order_items", "lines"), ("purchase_orders", "orders")):
        land(spark, [(*[None] * len(SOURCE_SCHEMAS[table]), at(9999))], table, f"{scratch}/{folder}", "end")
    run()
    found = sorted((r["order_id"], r["reason"]) for r in read_lines(spark, f"{scratch}/model", f"{scratch}/out").collect() if r["reason"])
    assert found == [("bad time", "bad_timestamp"), ("never", "expired"), ("no price", "no_price"), ("no product", "no_product"), ("too late", "expired")]
    assert sorted(r["order_id"] for r in spark.read.parquet(f"{scratch}/out/fact_sales").collect()) == ["early", "in time", "in time"]


def test_a_batch_moves_its_lines_to_the_customers_and_nothing_else(spark):
    keys = {"customer_id": "customer_key", "purchase_date": "date_key", "product_id": "product_key", "seller_id": "seller_key"}
    stored = {c: spark.createDataFrame([], f"{c} {'date' if c == 'purchase_date' else 'string'}, {key} long") for c, key in keys.items()}
    lookups = ready_lookups(spark, stored)
    batch = spark.createDataFrame(
        [("o", "c", "2018-01-01 00:00:00", "p", "s", 1.0, 2.0, True)],
        "order_id string, customer_id string, order_purchase_timestamp string, product_id string, seller_id string, price double, freight_value double, has_order boolean",
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = with_keys(batch, lookups)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        lookups["customer_id"].unpersist()
    assert plan.count("ENSURE_REQUIREMENTS") == 1
