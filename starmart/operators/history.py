"""Dated versions of what changes over time, and which of them was valid at a given moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_wallclock
from starmart.operators.facts import parsed_orders

ADDRESS = ("zip_prefix", "city", "state")


def orders_with_address(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with a purchase time and a customer row, with its person and their address as typed."""
    rows = customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )
    return parsed_orders(orders).select("order_id", "customer_id", "purchase_ts").join(rows, "customer_id").drop("customer_id")


def numbered_versions(rows: DataFrame, key: str, order: Sequence[str], attributes: Sequence[str], name: str = "version") -> DataFrame:
    """Number the runs of equal neighbours: a key's rows in ``order`` share a ``name`` while ``attributes`` stay the same.

    NULL equals NULL. Coming back to earlier attributes starts a new version.
    """
    ordered = Window.partitionBy(key).orderBy(*order)
    now = F.struct(*attributes)
    changed = F.lag(now).over(ordered).isNull() | ~now.eqNullSafe(F.lag(now).over(ordered))
    marked = rows.withColumn("__changed", changed.cast("int"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn(name, F.sum("__changed").over(so_far).cast("int")).drop("__changed")


def address_versions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order of ``orders_with_address`` with the ``version`` of its person's address, by purchase time."""
    return numbered_versions(orders_with_address(orders, customers), "customer_unique_id", ["purchase_ts", "order_id"], ADDRESS)


def version_periods(versioned: DataFrame) -> DataFrame:
    """One row per person and version: the address, from when to when it was valid, and its orders.

    A version ends when the next one begins; the last is open and current.
    """
    versions = versioned.groupBy("customer_unique_id", "version", *ADDRESS).agg(
        F.min("purchase_ts").alias("valid_from"), F.count("*").alias("orders")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "customer_unique_id", "version", *ADDRESS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "orders"
    )


def valid_at(events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, version: Sequence[str], name: str) -> DataFrame:
    """``events`` with ``name``, the struct of the last ``version`` columns that began at or before ``at``.

    NULL if none had begun. Of versions that begin at one moment the greatest counts. Events and versions of a
    key are merged in the order of time and each event takes what it meets last, so the work grows with the
    number of rows and not with that of pairs.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    state = F.struct(*version)
    merged = events.select(F.col(key).alias("__key"), F.col(at).alias("__at"), kept.alias("__event"), F.lit(None).cast(versions.select(state.alias("s")).schema["s"].dataType).alias("__version"))
    merged = merged.unionByName(
        versions.select(F.col(key).alias("__key"), F.col(valid_from).alias("__at"), F.lit(None).cast(merged.schema["__event"].dataType).alias("__event"), state.alias("__version"))
    )
    so_far = (
        Window.partitionBy("__key")
        .orderBy("__at", F.col("__version").isNull(), "__version")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    met = merged.withColumn(name, F.last("__version", ignorenulls=True).over(so_far))
    return met.where(F.col("__event").isNotNull()).select("__event.*", name)


def deliveries_with_addresses(versioned: DataFrame, tracking: DataFrame) -> DataFrame:
    """Delivered orders with the address versions valid at sale and at delivery, and whether these differ."""
    delivered = tracking.select("order_id", parse_wallclock(F.col("delivered_at")).alias("delivered_at"))
    delivered = versioned.join(delivered.where("delivered_at is not null"), "order_id")
    found = valid_at(
        delivered, version_periods(versioned), "customer_unique_id", "delivered_at", "valid_from", ["version", *ADDRESS], "then"
    )

    def address(prefix: str = "") -> Column:
        return F.struct(*[F.col(prefix + c) for c in ADDRESS])

    moved = F.when(F.col("then").isNotNull(), ~address().eqNullSafe(address("then.")))
    return found.select(
        "order_id", "customer_unique_id", "delivered_at",
        F.col("version").alias("sale_version"), F.col("then.version").alias("delivery_version"), moved.alias("moved"),
    )
