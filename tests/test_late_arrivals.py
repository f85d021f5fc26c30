"""Late arrivals in the order export against a brute-force scan in export order."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from starmart.plans.cleaning import late_order_arrivals

SHAPE = re.compile(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")


def parse(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_force(path, min_delay_hours):
    table = pq.read_table(path, columns=["order_id", "order_purchase_timestamp"]).to_pylist()
    latest, seen, out = None, set(), {}
    for row in table:
        ts = parse(row["order_purchase_timestamp"])
        first = row["order_id"] not in seen
        seen.add(row["order_id"])
        if first and ts is not None and latest is not None:
            delay = (latest - ts).total_seconds() / 3600
            if delay > min_delay_hours:
                out[row["order_id"]] = delay
        if ts is not None and (latest is None or ts > latest):
            latest = ts
    return out


@pytest.mark.parametrize("block_rows", [500, 100_000])
def test_late_arrivals_match_a_scan_in_export_order(spark, sf001, block_rows):
    got = {r.order_id: r.delay_hours for r in late_order_arrivals(spark, sf001, 1.0, block_rows).collect()}
    expected = brute_force(os.path.join(sf001, "purchase_orders.parquet"), 1.0)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
