"""Remove the personal data of inactive customers from the star model while all totals stay right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum, revenue_cents
from starmart.operators.keys import add_surrogate_key

CUSTOMER = ("customer_unique_id", "city", "state", "geo_key", "customer_key")


def erase_inactive(model: dict[str, DataFrame], days: int = 365) -> dict[str, DataFrame]:
    """``model`` without the people who bought nothing in the ``days`` before the last purchase.

    Their rows of ``dim_customer`` give way to one row per state without person, city and geography, which their
    fact lines point to. Rows without a person are such rows already: they stay as they are and take in whoever is
    erased later in the same state. So a second run changes nothing. Without any sale everybody is erased.
    """
    customers, fact = model["dim_customer"], model["fact_sales"]
    dated = fact.join(model["dim_date"].select("date_key", "calendar_date"), "date_key").select("customer_key", "calendar_date")
    last = dated.agg(F.max("calendar_date")).first()[0]
    recent = dated.where(F.datediff(F.lit(last), "calendar_date") < days).select("customer_key").distinct()
    active = customers.join(recent, "customer_key").select("customer_unique_id").distinct()
    persons = customers.where("customer_unique_id is not null")
    kept = persons.join(active, "customer_unique_id", "left_semi").select(*CUSTOMER)
    gone = persons.join(active, "customer_unique_id", "left_anti").select("customer_key", "state")
    nobody = customers.where("customer_unique_id is null").select(*CUSTOMER)

    states = gone.select("state").distinct().alias("g").join(nobody.alias("n"), F.expr("g.state <=> n.state"), "left_anti")
    greatest = customers.agg(F.max("customer_key")).first()[0] or 0
    new = add_surrogate_key(states, "customer_key", ["state"]).select(
        F.lit(None).cast("string").alias("customer_unique_id"), F.lit(None).cast("string").alias("city"), "state",
        F.lit(None).cast("long").alias("geo_key"), (F.col("customer_key") + greatest).alias("customer_key"),
    )
    nobody = nobody.unionByName(new)
    moved = gone.alias("g").join(nobody.alias("n"), F.expr("g.state <=> n.state")).select(
        F.col("g.customer_key").alias("customer_key"), F.col("n.customer_key").alias("__now")
    )
    lines = fact.join(moved, "customer_key", "left").withColumn("customer_key", F.coalesce("__now", "customer_key")).select(*fact.columns)
    return {**model, "dim_customer": kept.unionByName(nobody).select(*customers.columns), "fact_sales": lines}


def customer_sales(model: dict[str, DataFrame]) -> DataFrame:
    """Each row of ``dim_customer`` with the number and exact revenue of the fact lines that point to it."""
    revenue = revenue_cents(F.col("price"), F.col("freight"))
    sums = model["fact_sales"].groupBy("customer_key").agg(F.count("*").alias("lines"), money_sum(revenue).alias("revenue"))
    rows = model["dim_customer"].join(sums, "customer_key", "left")
    return rows.select(
        "customer_unique_id", "city", "state", "geo_key", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
