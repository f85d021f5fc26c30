"""Monthly profiles: stored as JSON, compared with each other and merged into longer periods."""

import glob
import math
from collections import defaultdict
from datetime import datetime

import pytest

from starmart.plans.profiles import profile_from_months, profile_history_drift


def sliced(spark, source_dir):
    """Rows of both tables by month of purchase."""
    orders, items = ([r.asDict() for r in spark.read.parquet(f"{source_dir}/{t}.parquet").collect()] for t in ("purchase_orders", "order_items"))
    months = {}
    for row in orders:
        text = row["order_purchase_timestamp"] or ""
        try:
            months[row["order_id"]] = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").strftime("%Y-%m") if len(text) == 19 else None
        except ValueError:
            months[row["order_id"]] = None
    out = defaultdict(lambda: {"purchase_orders": [], "order_items": []})
    for name, rows in (("purchase_orders", orders), ("order_items", items)):
        for row in rows:
            if months.get(row["order_id"]):
                out[months[row["order_id"]]][name].append(row)
    return out


def numbers(rows, column):
    return [r[column] for r in rows if r[column] is not None and not math.isnan(r[column])]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_drift_between_months(spark, request, scratch, data):
    source_dir = request.getfixturevalue(data)
    months = sliced(spark, source_dir)
    numeric = {"order_item_id", "price", "freight_value"}

    def metrics(table, column, rows):
        values = numbers(rows, column) if column in numeric else []
        out = {"row_count": len(rows), "null_rate": sum(r[column] is None for r in rows) / len(rows) if rows else None}
        return out | ({"mean": math.fsum(values) / len(values) if values else None} if column in numeric else {})

    def flagged(metric, a, b):
        if a is None or b is None:
            return (a is None) != (b is None)
        if metric == "null_rate":
            return abs(b - a) > 0.01
        return b != 0 if a == 0 else abs(b - a) / abs(a) > {"row_count": 0.5, "mean": 0.1}[metric]

    columns = {t: spark.read.parquet(f"{source_dir}/{t}.parquet").columns for t in ("purchase_orders", "order_items")}
    want, names = {}, sorted(months)
    for before, month in zip(names, names[1:]):
        for table, cs in columns.items():
            for c in cs:
                old, new = metrics(table, c, months[before][table]), metrics(table, c, months[month][table])
                want.update({(month, table, c, m): (old[m], new[m], flagged(m, old[m], new[m])) for m in new})
    got = {tuple(r)[:4]: tuple(r)[4:] for r in profile_history_drift(spark, source_dir, scratch).collect()}
    assert set(got) == set(want)
    for key, (old, new, flag) in want.items():
        assert got[key][2] == flag and got[key][:2] == pytest.approx((old, new)), key


def test_baseline_is_the_stored_profile(spark, sf0001, scratch):
    first = {tuple(r)[:4]: r for r in profile_history_drift(spark, sf0001, scratch).collect()}
    month, following = sorted({k[0] for k in first})[:2]
    path, = glob.glob(f"{scratch}/slice={month}/*.json")
    with open(path) as file:
        lines = file.read().replace('"rows":', '"rows":9')
    # Spark keeps a checksum of the file it wrote; the changed profile goes into a new one.
    with open(path, "w") as file:
        file.write("")
    with open(path.replace("part-", "changed-"), "w") as file:
        file.write(lines)
    for crc in glob.glob(f"{scratch}/slice={month}/.*.crc"):
        with open(crc, "wb"):
            pass
    again = {tuple(r)[:4]: r for r in profile_history_drift(spark, sf0001, scratch).collect()}
    key = (following, "purchase_orders", "order_id", "row_count")
    assert again[key]["baseline"] > first[key]["baseline"] and again[key]["current"] == first[key]["current"]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_years_from_stored_months(spark, request, data):
    source_dir = request.getfixturevalue(data)
    periods = defaultdict(list)
    for month, tables in sliced(spark, source_dir).items():
        for period in (month[:4], "all"):
            periods[period] += tables["order_items"]
    rows = {(r["period"], r["column_name"]): r for r in profile_from_months(spark, source_dir).collect()}
    columns = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    assert set(rows) == {(p, c) for p, lines in periods.items() if lines for c in columns}
    for (period, column), row in rows.items():
        lines = periods[period]
        different = {str(r[column]) for r in lines if r[column] is not None}
        assert (row["rows"], row["nulls"]) == (len(lines), sum(r[column] is None for r in lines))
        assert abs(row["distinct_values"] - len(different)) <= 0.05 * len(different)
        if column in ("order_item_id", "price", "freight_value"):
            values = sorted(numbers(lines, column))
            assert row["mean"] == pytest.approx(math.fsum(values) / len(values))
            for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                ranks = [i for i, v in enumerate(values) if v == row[name]]
                exact = q * (len(values) - 1)
                assert ranks and max(ranks[0] - exact, exact - ranks[-1], 0) <= 1 + 0.01 * len(values)
        else:
            assert row["mean"] is None and row["median"] is None
