"""The sales fact and the order-line context it is built from.

A line reaches the fact when its order exists (repeated order rows are copies and count once),
the order's customer row exists, the purchase time parses strictly, its product and seller exist,
and price and freight are neither NULL nor NaN. Nothing is deduplicated and no status is
filtered: repeated lines each give a row.

Work is arranged so the large order-line table takes part in as few shuffles as possible:
everything about an order (customer, person, address, day, keys) is resolved at order grain
first, then each line joins three lookups - order, product, seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import MISSING_LABEL
from starmart.functions.money import revenue_cents
from starmart.functions.timestamps import parse_wallclock
from starmart.operators.dimensions import (
    customer_geo,
    geo_lookup,
    product_labels,
    seller_geo,
)
from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import known_rows

FACT_COLUMNS = ["product_key", "customer_key", "seller_key", "date_key", "order_id", "price", "freight"]


def measure_ok(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id. Rows sharing an order_id are exact copies in the export, so a
    distinct over whole rows is enough; it plans as a hash aggregate on grouping keys alone,
    combined on each task before the shuffle (a key resent many times shrinks early)."""
    return orders.distinct()


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders whose purchase time parses, with the time and the calendar day."""
    ts = parse_wallclock(F.col("order_purchase_timestamp"))
    return (
        distinct_orders(orders)
        .select("order_id", "customer_id", "order_status", ts.alias("purchase_ts"))
        .where(F.col("purchase_ts").isNotNull())
        .withColumn("purchase_date", F.to_date("purchase_ts"))
    )


def valid_items(items: DataFrame) -> DataFrame:
    return items.where(measure_ok(F.col("price")) & measure_ok(F.col("freight_value")))


def order_context(sources: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """Orders that can carry fact lines, with the customer row's person and address.

    Columns: order_id, customer_id, order_status, purchase_ts, purchase_date, customer_unique_id,
    customer_city, customer_state, customer_zip and, when ``geo`` is given, customer_geo_key.
    """
    customers = sources["customers"].select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_city"),
        F.col("customer_state"),
        F.col("customer_zip_code_prefix").alias("customer_zip"),
    )
    ctx = parsed_orders(sources["purchase_orders"]).join(customers, "customer_id", "inner")
    if geo is not None:
        ctx = ctx.join(
            geo.select(F.col("zip_prefix").alias("customer_zip"), F.col("geo_key").alias("customer_geo_key")),
            "customer_zip",
            "left",
        )
    return ctx


def product_label_min(products: DataFrame, translation: DataFrame) -> DataFrame:
    """product_id -> the smallest of its labels in code-point order (the label the fact uses)."""
    return product_labels(products, translation).groupBy("product_id").agg(
        F.min("category").alias("category")
    )


def sales_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Every fact line with its business attributes instead of surrogate keys.

    Columns: order_id, order_item_id, product_id, seller_id, price, freight, order_status,
    purchase_ts, purchase_date, customer_id, customer_unique_id, customer_city, customer_state,
    customer_zip, category, seller_city, seller_state, seller_zip, and line_revenue (price +
    freight as an exact decimal).

    The row set equals that of the sales fact, and ``category`` is the label its product key
    points to; reports that need attributes rather than keys read this, skipping key generation.
    """
    orders = order_context(sources)
    labels = product_label_min(sources["products"], sources["category_translation"])
    sellers = sources["sellers"].select(
        "seller_id",
        "seller_city",
        "seller_state",
        F.col("seller_zip_code_prefix").alias("seller_zip"),
    )
    items = valid_items(sources["order_items"]).withColumnRenamed("freight_value", "freight")
    return (
        items.join(orders, "order_id", "inner")
        .join(labels, "product_id", "inner")
        .join(sellers, "seller_id", "inner")
        .withColumn("line_revenue", revenue_cents(F.col("price"), F.col("freight")))
    )


def lines_from_model(model: dict[str, DataFrame]) -> DataFrame:
    """Fact lines with their attributes, read back from a built or stored model.

    Columns: order_id, product_id, seller_id, price, freight, line_revenue, purchase_date,
    category, customer_unique_id, customer_city, customer_state, customer_zip, seller_city,
    seller_state, seller_zip. The model does not carry order status, line numbers or customer
    ids, so reports that need those read the sources instead. Dimension lookups are joined on
    their surrogate keys; the date and geography dimensions are broadcast behind a size check.
    """
    fact = model["fact_sales"]
    geo = model["dim_geo"]
    geo_zip = broadcast_if_small(geo.select("geo_key", "zip_prefix"), rows=known_rows(geo))
    dates = broadcast_if_small(
        model["dim_date"].select("date_key", F.col("calendar_date").alias("purchase_date")),
        rows=known_rows(model["dim_date"]),
    )
    products = model["dim_product"].select("product_key", "product_id", "category")
    customers = (
        model["dim_customer"]
        .join(geo_zip, "geo_key", "left")
        .select(
            "customer_key", "customer_unique_id",
            F.col("city").alias("customer_city"), F.col("state").alias("customer_state"),
            F.col("zip_prefix").alias("customer_zip"),
        )
    )
    sellers = (
        model["dim_seller"]
        .join(geo_zip, "geo_key", "left")
        .select(
            "seller_key", "seller_id",
            F.col("city").alias("seller_city"), F.col("state").alias("seller_state"),
            F.col("zip_prefix").alias("seller_zip"),
        )
    )
    return (
        fact.join(dates, "date_key")
        .join(products, "product_key")
        .join(customers, "customer_key")
        .join(sellers, "seller_key")
        .select(
            "order_id", "product_id", "seller_id", "price", "freight",
            revenue_cents(F.col("price"), F.col("freight")).alias("line_revenue"),
            "purchase_date", "category", "customer_unique_id", "customer_city", "customer_state",
            "customer_zip", "seller_city", "seller_state", "seller_zip",
        )
    )


def customer_keys(customers: DataFrame, dim_geo: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """customer_id -> (customer_key, person) of the dimension row matching its person, city,
    state and geo key."""
    rows = customer_geo(customers, geo_lookup(dim_geo))
    d = dim_customer.alias("d")
    r = rows.alias("r")
    return r.join(
        d,
        F.col("r.customer_unique_id").eqNullSafe(F.col("d.customer_unique_id"))
        & F.col("r.city").eqNullSafe(F.col("d.city"))
        & F.col("r.state").eqNullSafe(F.col("d.state"))
        & F.col("r.geo_key").eqNullSafe(F.col("d.geo_key")),
        "inner",
    ).select(
        F.col("r.customer_id").alias("customer_id"),
        F.col("d.customer_key").alias("customer_key"),
        F.col("r.customer_unique_id").alias("customer_unique_id"),
    )


def seller_keys(sellers: DataFrame, dim_geo: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """seller_id -> seller_key of the dimension row matching the seller's city, state, geo key."""
    rows = seller_geo(sellers, geo_lookup(dim_geo))
    d = dim_seller.alias("d")
    r = rows.alias("r")
    return r.join(
        d,
        (F.col("r.seller_id") == F.col("d.seller_id"))
        & F.col("r.city").eqNullSafe(F.col("d.city"))
        & F.col("r.state").eqNullSafe(F.col("d.state"))
        & F.col("r.geo_key").eqNullSafe(F.col("d.geo_key")),
        "inner",
    ).select(F.col("r.seller_id").alias("seller_id"), F.col("d.seller_key").alias("seller_key"))


def order_keys(sources: dict[str, DataFrame], model: dict[str, DataFrame]) -> DataFrame:
    """order_id -> (customer_key, date_key, person) for every order that can carry fact lines."""
    cust = customer_keys(sources["customers"], model["dim_geo"], model["dim_customer"])
    dates = broadcast_if_small(
        model["dim_date"].select(F.col("calendar_date").alias("purchase_date"), "date_key"),
        rows=known_rows(model["dim_date"]),
    )
    return (
        parsed_orders(sources["purchase_orders"])
        .join(cust, "customer_id", "inner")
        .join(dates, "purchase_date", "inner")
        .select("order_id", "customer_key", "date_key", "customer_unique_id")
    )


def sales_fact(
    sources: dict[str, DataFrame], model: dict[str, DataFrame], match: str = "grain"
) -> DataFrame:
    """The sales fact at order-line grain.

    ``match="grain"``: each line gets the customer row of its own order and its product's
    smallest label. ``match="business_key"``: each line is paired with every dimension row of its
    person and every label of its product - the fan-out of joining on business keys alone.
    """
    items = valid_items(sources["order_items"]).select(
        "order_id", "product_id", "seller_id", "price", F.col("freight_value").alias("freight")
    )
    orders = order_keys(sources, model)
    sellers = seller_keys(sources["sellers"], model["dim_geo"], model["dim_seller"])
    dim_product = model["dim_product"]
    if match == "grain":
        products = dim_product.groupBy("product_id").agg(F.min("product_key").alias("product_key"))
        lines = (
            items.join(orders.drop("customer_unique_id"), "order_id", "inner")
            .join(products, "product_id", "inner")
            .join(sellers, "seller_id", "inner")
        )
    elif match == "business_key":
        persons = model["dim_customer"].select("customer_unique_id", "customer_key")
        lines = (
            items.join(orders.drop("customer_key"), "order_id", "inner")
            .join(persons, "customer_unique_id", "inner")
            .join(dim_product.select("product_id", "product_key"), "product_id", "inner")
            .join(sellers, "seller_id", "inner")
        )
    else:
        raise ValueError(f"match must be 'grain' or 'business_key', not {match!r}")
    return lines.select(*FACT_COLUMNS)


REJECT_REASONS = (
    "no_order", "no_customer", "bad_timestamp", "no_product", "no_seller", "no_price", "no_freight"
)


def rejected_items(sources: dict[str, DataFrame]) -> DataFrame:
    """Every order line the fact leaves out, with the first test it fails.

    Columns: the six order-line columns as given, and ``reason`` (see ``REJECT_REASONS``).
    """
    customers = sources["customers"].select("customer_id").distinct().withColumn("_has_customer", F.lit(True))
    orders = (
        distinct_orders(sources["purchase_orders"])
        .select(
            "order_id",
            "customer_id",
            parse_wallclock(F.col("order_purchase_timestamp")).isNotNull().alias("_ts_ok"),
        )
        .join(customers, "customer_id", "left")
        .select("order_id", "_ts_ok", F.coalesce("_has_customer", F.lit(False)).alias("_has_customer"))
        .withColumn("_has_order", F.lit(True))
    )
    products = sources["products"].select("product_id").distinct().withColumn("_has_product", F.lit(True))
    sellers = sources["sellers"].select("seller_id").distinct().withColumn("_has_seller", F.lit(True))
    items = sources["order_items"]
    joined = (
        items.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(~F.col("_has_customer"), "no_customer")
        .when(~F.col("_ts_ok"), "bad_timestamp")
        .when(F.col("_has_product").isNull(), "no_product")
        .when(F.col("_has_seller").isNull(), "no_seller")
        .when(~measure_ok(F.col("price")), "no_price")
        .when(~measure_ok(F.col("freight_value")), "no_freight")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "reason")
    )


__all__ = [
    "FACT_COLUMNS",
    "MISSING_LABEL",
    "distinct_orders",
    "lines_from_model",
    "order_context",
    "order_keys",
    "parsed_orders",
    "product_label_min",
    "rejected_items",
    "sales_fact",
    "sales_lines",
    "valid_items",
]
