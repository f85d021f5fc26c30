"""Streaming jobs on hand-built arrivals, with a stop and a restart between landings.

Ids and values are made up for the tests.
"""

import glob
import os
import random

from starmart.sources.tables import SOURCE_SCHEMAS
from starmart.streaming import daily_orders, heavy_hitters


def land(spark, rows, table, folder, tag):
    staging = f"{folder}_staging/{tag}"
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{staging}/*.parquet"))):
        os.rename(f, f"{folder}/{tag}_{i}.parquet")


def test_heavy_sellers_stay_within_the_summary_bound(spark, scratch):
    rng = random.Random(7)
    weights = {"hot": 300, "warm": 120, **{f"s{i}": rng.randint(1, 12) for i in range(60)}}
    stream = [s for s, n in weights.items() for _ in range(n)] + [None] * 25
    rng.shuffle(stream)
    rows = [("o", i, "p", s, 1.0, 1.0) for i, s in enumerate(stream)]
    folder, out = f"{scratch}/items", f"{scratch}/out"
    cut = len(rows) // 3
    land(spark, rows[:cut], "order_items", folder, "a")
    land(spark, rows[cut:2 * cut], "order_items", folder, "b")
    heavy_hitters.run_heavy_sellers(spark, folder, out, capacity=5, files_per_batch=1)
    land(spark, rows[2 * cut:], "order_items", folder, "c")
    heavy_hitters.run_heavy_sellers(spark, folder, out, capacity=5, files_per_batch=1)
    got = {r.seller_id: r.est_lines for r in heavy_hitters.read_heavy_sellers(spark, out, k=20).collect()}
    total = sum(weights.values())
    assert "hot" in got and "warm" in got
    for seller, est in got.items():
        assert weights[seller] <= est <= weights[seller] + total / 6


def test_daily_orders_count_late_and_repeated_rows_once(spark, scratch):
    first = [
        ("a", "c", "delivered", "2018-01-02 10:00:00"),
        ("b", "c", "canceled ", "2018-01-02 11:00:00"),
        ("x", "c", "delivered", "2018-13-01 00:00:00"),
    ]
    second = [
        ("a", "c", "delivered", "2018-01-02 10:00:00"),
        ("c", "c", "CANCELED", "2018-01-01 09:00:00"),
        ("y", "c", None, None),
    ]
    folder, out = f"{scratch}/orders", f"{scratch}/out"
    land(spark, first, "purchase_orders", folder, "a")
    daily_orders.run_daily_orders(spark, folder, out)
    land(spark, second, "purchase_orders", folder, "b")
    daily_orders.run_daily_orders(spark, folder, out)
    got = {str(r.calendar_date): (r.orders, r.canceled) for r in daily_orders.read_daily_orders(spark, out).collect()}
    assert got == {"2018-01-02": (2, 1), "2018-01-01": (1, 1)}
    quarantined = sorted(r.order_id for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantined == ["x", "y"]


def test_category_revenue_waits_for_orders_and_survives_restarts(spark, scratch):
    from starmart.streaming import category_revenue

    lookups = {
        "customers": spark.createDataFrame([("c1", "u1", 1000, "city", "ST")], SOURCE_SCHEMAS["customers"]),
        "products": spark.createDataFrame(
            [("p1", "cat_a", 1, 1, 1), ("p2", "cat_b", 1, 1, 1)], SOURCE_SCHEMAS["products"]
        ),
        "category_translation": spark.createDataFrame(
            [("cat_a", "garden_tools"), ("cat_b", "yard_tools")], SOURCE_SCHEMAS["category_translation"]
        ),
        "sellers": spark.createDataFrame([("s1", 1000, "town", "ST")], SOURCE_SCHEMAS["sellers"]),
    }
    items = [
        ("o1", 1, "p1", "s1", 10.10, 1.00), ("o1", 2, "p1", "s1", 5.05, 0.0),
        ("o2", 1, "p2", "s1", 3.30, 0.70), ("o2", 1, "p2", "s1", 3.30, 0.70),
        ("o3", 1, "p1", "s1", 99.0, 1.0),
    ]
    items_dir, orders_dir, out = f"{scratch}/items", f"{scratch}/orders", f"{scratch}/out"
    land(spark, items, "order_items", items_dir, "a")
    land(spark, [("o9", "c1", "shipped", "2018-05-05 05:05:05")], "purchase_orders", orders_dir, "a")
    category_revenue.run_category_revenue(spark, items_dir, orders_dir, lookups, out)
    land(spark, [("o1", "c1", "delivered", "2017-03-04 10:00:00")], "purchase_orders", orders_dir, "b")
    category_revenue.run_category_revenue(spark, items_dir, orders_dir, lookups, out)
    land(spark, [("o2", "c1", "delivered", "2018-01-01 00:00:00"), ("o1", "c1", "delivered", "2017-03-04 10:00:00")],
         "purchase_orders", orders_dir, "c")
    category_revenue.run_category_revenue(spark, items_dir, orders_dir, lookups, out)
    got = {(r.year, r.category): (r.lines, r.orders, r.revenue)
           for r in category_revenue.read_category_revenue(spark, out).collect()}
    assert got == {(2017, "Garden Tools"): (2, 1, 16.15), (2018, "Yard Tools"): (2, 1, 8.0)}
    # Orders once, first lines and one join: nothing else is kept in state.
    assert len(os.listdir(f"{out}/_checkpoints/category_revenue/state")) == 3


def test_fact_appends_across_a_restart_equal_the_batch_fact(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from starmart.plans.model import build_model
    from starmart.sources.csv import same_multiset
    from starmart.sources.tables import load_sources
    from starmart.streaming import fact_append

    sources = load_sources(spark, sf0001)
    model_root, folder = f"{scratch}/model", f"{scratch}/items"
    fact_append.store_dimensions(sources, model_root)
    items = sources["order_items"].withColumn("half", F.when(F.rand(seed=3) < 0.5, 0).otherwise(1))
    for half in (0, 1):
        staging = f"{folder}_staging/{half}"
        items.where(F.col("half") == half).drop("half").coalesce(1).write.parquet(staging)
        os.makedirs(folder, exist_ok=True)
        for i, f in enumerate(sorted(glob.glob(f"{staging}/*.parquet"))):
            os.rename(f, f"{folder}/part{half}_{i}.parquet")
        fact_append.run_fact_append(spark, folder, sources, model_root)
    stored = fact_append.read_fact(spark, model_root)
    assert same_multiset(stored, build_model(sources)["fact_sales"])


def test_heavy_seller_estimates_never_fall_below_the_true_count(spark, scratch):
    # More sellers than counters in every batch; the second batch cancels all counters.
    batches = [["a"] * 5 + ["b"] * 4 + ["c"] * 4 + ["d"], ["a", "b", "b", "c", "c", "d"] + ["e"] * 6, ["b"] * 4 + ["f"] * 3 + ["g"], ["h", "i", "j"], ["b"]]
    seen = []
    for i, batch in enumerate(batches):
        seen += batch
        heavy_hitters.fold_counts(spark, spark.createDataFrame([(s,) for s in batch], "seller_id string"), i, scratch, 2)
        for row in heavy_hitters.read_heavy_sellers(spark, scratch).collect():
            assert seen.count(row["seller_id"]) <= row["est_lines"] <= seen.count(row["seller_id"]) + len(seen) / 3
