"""Address versions and loads that grow the stored model."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock
from starmart.operators.facts import lines_from_model
from starmart.operators.history import address_versions, valid_at, version_periods
from starmart.operators.joins import possible_matches
from starmart.plans.history import customer_address_history, delivery_address_check
from starmart.plans.increments import incremental_model_load, loaded_model
from starmart.plans.model import build_model
from starmart.plans.reference import reference_sql
from starmart.sources.csv import same_multiset
from starmart.sources.loads import add_load, read_loaded
from starmart.sources.tables import SOURCE_SCHEMAS, load_sources
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job", [customer_address_history, delivery_address_check])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_jobs_match_reference(spark, request, job, data):
    source_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, source_dir), reference_sql(job.__name__), source_dir)


def test_return_to_an_old_address_is_a_new_version(spark):
    # Made-up orders of one person who moves away and back; two purchases fall on one moment.
    places = [(1, "a", "X"), (1, "a", "X"), (None, "b", "X"), (None, "b", "X"), (1, "a", "X"), (1, "A", "X")]
    days = ["01", "02", "03", "03", "04", "05"]
    orders = [(f"o{i}", f"c{i}", None, f"2018-01-{d} 00:00:00") for i, d in enumerate(days)] + [("o9", "c9", None, "2018-01-09")]
    customers = [(f"c{i}", "p", *place) for i, place in enumerate(places)]
    found = version_periods(
        address_versions(
            spark.createDataFrame(orders, SOURCE_SCHEMAS["purchase_orders"]), spark.createDataFrame(customers, SOURCE_SCHEMAS["customers"])
        )
    )
    day = lambda n: datetime(2018, 1, n)
    assert [tuple(r)[1:] for r in found.orderBy("version").collect()] == [
        (1, 1, "a", "X", day(1), day(3), False, 2), (2, None, "b", "X", day(3), day(4), False, 2),
        (3, 1, "a", "X", day(4), day(5), False, 1), (4, 1, "A", "X", day(5), None, True, 1),
    ]


def test_valid_at_equals_a_search_through_all_versions(spark):
    events = [(i, i % 3, (7 * i) % 20) for i in range(40)] + [(99, None, 5)]
    versions = [(k, v, 4 * v + k) for k in range(2) for v in range(4)] + [(0, 9, 8)]
    found = valid_at(
        spark.createDataFrame(events, "id int, k int, t int"), spark.createDataFrame(versions, "k int, v int, since int"), "k", "t", "since", ["v"], "then"
    )
    want = {(i, max(((s, v) for k2, v, s in versions if k2 == k and s <= t), default=(0, None))[1]) for i, k, t in events}
    assert {(r["id"], r["then"] and r["then"]["v"]) for r in found.collect()} == want


def test_loads_count_once(spark, scratch):
    rows = spark.range(3)
    assert read_loaded(spark, scratch, "t", "id long").count() == 0
    add_load(spark, scratch, "2017-01", {"t": rows})
    rows.write.parquet(f"{scratch}/t/2017-02__stopped")  # what a load leaves that stopped before it was published
    add_load(spark, scratch, "2017-01", {"t": spark.range(100)})
    assert read_loaded(spark, scratch, "t", "id long").count() == 3


def test_possible_matches_keep_every_match_and_few_others(spark):
    large = spark.range(20_000).selectExpr("if(id = 7, null, cast(id as string)) as a", "id % 3 as b", "id")
    small = large.where("id % 100 = 7").select("a", "b")
    found = {r["id"] for r in possible_matches(large, small, ["a", "b"]).collect()}
    assert {i for i in range(20_000) if i % 100 == 7} <= found
    assert len(found) < 2_000
    assert possible_matches(large, small.limit(0), ["a", "b"]).count() == 0


def test_monthly_loads_keep_keys_and_add_up_to_a_full_build(spark, sf001, scratch):
    first = incremental_model_load(spark, sf001, scratch)
    assert_matches_sql(first, reference_sql("incremental_model_load"), sf001)
    model = loaded_model(spark, scratch)
    before = {name: table.collect() for name, table in model.items()}
    again = incremental_model_load(spark, sf001, scratch)
    assert sorted(again.collect()) == sorted(first.collect())
    assert {name: sorted(map(str, t.collect())) for name, t in loaded_model(spark, scratch).items()} == {n: sorted(map(str, r)) for n, r in before.items()}
    for name in ("customer", "date"):
        keys = [r[f"{name}_key"] for r in before[f"dim_{name}"]]
        assert sorted(keys) == list(range(1, len(keys) + 1))

    sources = load_sources(spark, sf001)
    exported = spark.read.parquet(f"{sf001}/order_tracking.parquet").where(parse_wallclock(F.col("exported_at")).isNotNull()).select("order_id")
    full = lines_from_model(build_model(sources)).join(exported, "order_id", "left_semi")
    assert same_multiset(lines_from_model(model), full.select(*lines_from_model(model).columns))
