"""Keys and references found in tables, against a search through all column sets and pairs."""

import math
from collections import Counter
from itertools import combinations

import pytest

from starmart.operators.discovery import minimal_keys, repeating_sets
from starmart.plans.discovery import TABLES, key_discovery, reference_discovery


def plain(value):
    """The value, with one NaN and one zero."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def expected_keys(columns, rows):
    rows = {tuple(map(plain, r)) for r in rows}
    keys = []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return {tuple(columns[i] for i in k) for k in keys}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_all_minimal_keys_are_found(spark, request, data):
    source_dir = request.getfixturevalue(data)
    want = set()
    for name in TABLES:
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        want |= {(name, ",".join(k), len(k)) for k in expected_keys(df.columns, df.collect())}
    assert {tuple(r) for r in key_discovery(spark, source_dir).collect()} == want


@pytest.mark.parametrize("rows", [
    [], [(1, None, 1.0)] * 3, [(1, None, float("nan")), (1, None, float("nan")), (1, 2, 0.0)], [(1, 1, 0.0), (1, 2, -0.0), (2, 1, 0.0), (2, 2, 1.0)],
])
def test_keys_of_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "`a.b` int, b int, c double")
    assert set(minimal_keys(df)) == expected_keys(df.columns, rows)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_all_references_are_found(spark, request, data):
    source_dir = request.getfixturevalue(data)
    columns = {}
    for name in TABLES:
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        rows = [tuple(map(plain, r)) for r in df.collect()]
        for i, (column, kind) in enumerate(df.dtypes):
            if kind in ("string", "int"):
                unique = max(Counter(r[i] for r in set(rows) if r[i] is not None).values(), default=0) <= 1
                columns[name, column] = kind, Counter(r[i] for r in rows if r[i] is not None), unique
    want = set()
    for child, (kind, values, _) in columns.items():
        for parent, (other, held, unique) in columns.items():
            matched = sum(n for v, n in values.items() if v in held)
            if child != parent and kind == other and values and matched / values.total() >= 0.8:
                want.add((*child, *parent, values.total(), matched, matched / values.total(), unique))
    found = {tuple(r) for r in reference_discovery(spark, source_dir).collect()}
    assert found == want
    assert ("order_items", "product_id", "products", "product_id") in {r[:4] for r in found if r[7]}


def test_a_single_repeat_among_many_rows_is_found(spark):
    rows = spark.range(5000).selectExpr("if(id = 4999, 17, id) as nearly", "id % 7 as few", "id div 7 as block", "id % 2 = 0 as even")
    sets = [("nearly",), ("few",), ("few", "block")]
    assert repeating_sets(rows, sets) == {("nearly",), ("few",)}
    assert repeating_sets(rows, sets, every=64) <= {("nearly",), ("few",)}
    assert set(minimal_keys(rows)) == expected_keys(rows.columns, rows.collect())
