"""Dimensions of the star model.

Each dimension is the distinct set of its grain columns plus a dense surrogate key that follows
the grain's sort order (see ``starmart.operators.keys``). Geography hangs off customers and
sellers through the zip prefix, as in a snowflake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import MISSING_LABEL, category_label
from starmart.functions.timestamps import parse_wallclock
from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import add_surrogate_key, known_rows, remember_rows

# Bounding box of the marketplace's country, degrees; points outside it are outliers.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def dimension(df: DataFrame, grain: Sequence[str], key_name: str) -> DataFrame:
    """Generic dimension: distinct ``grain`` rows keyed 1..n in grain order (NULLs first)."""
    return add_surrogate_key(df.select(*grain).distinct(), key_name, list(grain))


def geo_dimension(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix with the mean of its points' coordinates (repeats and outliers kept).

    The partial aggregate runs before the shuffle, so a prefix holding a large share of the
    points costs one row per task, not a hot partition.
    """
    means = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.avg(F.col("geolocation_lat").cast("double")).alias("latitude"),
        F.avg(F.col("geolocation_lng").cast("double")).alias("longitude"),
    )
    return add_surrogate_key(means, "geo_key", ["zip_prefix"])


def good_points(geolocation: DataFrame) -> Column:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return (
        lat.isNotNull() & lng.isNotNull()
        & lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    )


def robust_geo_dimension(geolocation: DataFrame) -> DataFrame:
    """Geography variant: median of the distinct in-range points of each zip prefix.

    Every prefix appears, with ``points`` = 0 and NULL coordinates when none of its points is
    usable. Exact repeated rows count once.
    """
    from starmart.operators.ranking import exact_percentiles

    prefixes = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).distinct()
    points = (
        geolocation.where(good_points(geolocation))
        .select(
            F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
            "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
        )
        .distinct()
    )
    counts = points.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("points"))
    lat = exact_percentiles(points, ["zip_prefix"], "geolocation_lat", [0.5], "lat")
    lng = exact_percentiles(points, ["zip_prefix"], "geolocation_lng", [0.5], "lng")
    good = counts.join(lat, "zip_prefix", "left").join(lng, "zip_prefix", "left").select(
        "zip_prefix", "points", F.col("lat0").alias("latitude"), F.col("lng0").alias("longitude")
    )
    merged = prefixes.join(good, "zip_prefix", "left").select(
        "zip_prefix",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        "latitude",
        "longitude",
    )
    return add_surrogate_key(merged, "geo_key", ["zip_prefix"])


def geo_lookup(dim_geo: DataFrame) -> DataFrame:
    """``zip_prefix -> geo_key`` with a size-checked broadcast (zip prefixes are a bounded set)."""
    return broadcast_if_small(dim_geo.select("zip_prefix", "geo_key"), rows=known_rows(dim_geo))


def with_geo_key(df: DataFrame, zip_col: str, geo: DataFrame) -> DataFrame:
    """Left-join the geo key of ``zip_col``; NULL when the prefix is NULL or unknown."""
    return df.join(geo, F.col(zip_col) == geo["zip_prefix"], "left").drop("zip_prefix")


def customer_geo(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Customer rows with their geo key: customer_id, person, city, state, zip, geo_key."""
    return with_geo_key(
        customers.select(
            "customer_id",
            "customer_unique_id",
            F.col("customer_city").alias("city"),
            F.col("customer_state").alias("state"),
            F.col("customer_zip_code_prefix").alias("zip"),
        ),
        "zip",
        geo,
    )


def customer_dimension(customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Distinct (person, city, state, geo key) over all customer rows, keyed in that order."""
    rows = customer_geo(customers, geo_lookup(dim_geo))
    return dimension(rows, ["customer_unique_id", "city", "state", "geo_key"], "customer_key")


def seller_geo(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Seller rows with their geo key: seller_id, city, state, zip, geo_key."""
    return with_geo_key(
        sellers.select(
            "seller_id",
            F.col("seller_city").alias("city"),
            F.col("seller_state").alias("state"),
            F.col("seller_zip_code_prefix").alias("zip"),
        ),
        "zip",
        geo,
    )


def seller_dimension(sellers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Distinct (seller, city, state, geo key) over all seller rows, keyed in that order."""
    rows = seller_geo(sellers, geo_lookup(dim_geo))
    return dimension(rows, ["seller_id", "city", "state", "geo_key"], "seller_key")


def category_labels(translation: DataFrame) -> DataFrame:
    """Distinct (category, English name) pairs with the display label of the English name."""
    pairs = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("english_name"),
    ).distinct()
    return pairs.withColumn("label", category_label(F.col("english_name")))


def product_labels(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every (product_id, category label) pair; untranslated or NULL categories give 'N/A'.

    The translation table is a small lookup that does not grow with the orders; it is labelled
    first, so the label expression runs once per translation row, not once per product.
    """
    labels = category_labels(translation).select("product_category_name", "label").distinct()
    return (
        products.select("product_id", "product_category_name")
        .join(labels, "product_category_name", "left")
        .select("product_id", F.coalesce("label", F.lit(MISSING_LABEL)).alias("category"))
        .distinct()
    )


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (product, label) pairs keyed by (product_id, category)."""
    return add_surrogate_key(
        product_labels(products, translation), "product_key", ["product_id", "category"]
    )


def purchase_days(orders: DataFrame) -> DataFrame:
    """Distinct calendar days of purchase times that parse strictly."""
    return (
        orders.select(F.to_date(parse_wallclock(F.col("order_purchase_timestamp"))).alias("calendar_date"))
        .where(F.col("calendar_date").isNotNull())
        .distinct()
    )


def date_parts(calendar_date: Column) -> list[Column]:
    return [
        F.year(calendar_date).alias("year"),
        F.month(calendar_date).alias("month"),
        F.dayofmonth(calendar_date).alias("day"),
        F.quarter(calendar_date).alias("quarter"),
    ]


def date_dimension(orders: DataFrame, weekday: bool = False) -> DataFrame:
    """Calendar rows for every purchase day (days with no order are absent), keyed by date.

    With ``weekday`` it adds weekday (Sunday = 1), the English weekday name and 'yyyy-MM' text.
    """
    days = purchase_days(orders)
    keyed = add_surrogate_key(days, "date_key", ["calendar_date"])
    d = F.col("calendar_date")
    cols = [d, *date_parts(d), "date_key"]
    if weekday:
        cols += [
            F.dayofweek(d).alias("weekday"),
            F.date_format(d, "EEEE").alias("weekday_name"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
        ]
    return remember_rows(keyed.select(*cols), known_rows(keyed))


def order_status_dimension(orders: DataFrame) -> DataFrame:
    """Distinct raw statuses (NULL is its own row) keyed in code-point order, with order counts."""
    statuses = orders.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    return add_surrogate_key(statuses, "status_key", ["order_status"]).select(
        "order_status", "status_key", "order_count"
    )
