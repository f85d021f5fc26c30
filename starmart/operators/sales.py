"""Sales reports over the fact lines.

Every function takes the fact lines with their attributes (``facts.sales_lines``) and returns
one report. Money is summed exactly as decimals (``line_revenue``) and returned as double.
Grouping happens with partial aggregation before each shuffle, so hot keys (a seller with a
tenth of all lines, a spike week) cost one partial row per task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.geo import haversine_km
from starmart.functions.labels import MISSING_LABEL
from starmart.functions.money import cents, money_sum
from starmart.operators.ranking import equal_groups, exact_percentiles, rank_within_groups, top_per_group
from starmart.sources.store import materialize
from starmart.workspace import work_dir


def _revenue(name: str = "revenue") -> Column:
    return money_sum(F.col("line_revenue")).alias(name)


def _orders(name: str = "orders") -> Column:
    return F.count_distinct("order_id").alias(name)


def _lines(name: str = "lines") -> Column:
    return F.count(F.lit(1)).alias(name)


def _year() -> Column:
    return F.year("purchase_date")


def _year_month(c: str = "purchase_date") -> Column:
    return F.date_format(c, "yyyy-MM")


def _norm_state(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def _norm_status() -> Column:
    return F.lower(F.trim(F.col("order_status")))


def _share(part: Column, whole: Column) -> Column:
    """part / whole as a double ratio; NULL when whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def revenue_by_category_year(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_year().alias("year"), "category").agg(_lines(), _orders(), _revenue())


def revenue_by_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_year().alias("year"), F.month("purchase_date").alias("month")).agg(
        _lines(),
        _orders(),
        money_sum(cents(F.col("price"))).alias("price_total"),
        money_sum(cents(F.col("freight"))).alias("freight_total"),
        _revenue(),
    )


def average_order_value_by_month(lines: DataFrame) -> DataFrame:
    monthly = lines.groupBy(_year_month().alias("year_month")).agg(
        _orders(), _lines("n_lines"), F.sum("line_revenue").alias("rev")
    )
    return monthly.select(
        "year_month",
        "orders",
        F.col("rev").cast("double").alias("revenue"),
        _share(F.col("rev"), F.col("orders")).alias("avg_order_value"),
        _share(F.col("n_lines"), F.col("orders")).alias("lines_per_order"),
    )


def monthly_revenue_growth(lines: DataFrame) -> DataFrame:
    """Revenue per (label, month) against the same label's revenue in the month just before."""
    monthly = lines.groupBy(
        "category", F.trunc("purchase_date", "month").alias("month_start")
    ).agg(F.sum("line_revenue").alias("rev"))
    prev = monthly.select(
        "category",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("rev").alias("prev_rev"),
    )
    joined = monthly.join(prev, ["category", "month_start"], "left")
    return joined.select(
        "category",
        _year_month("month_start").alias("year_month"),
        F.col("rev").cast("double").alias("revenue"),
        F.col("prev_rev").cast("double").alias("prev_revenue"),
        _share(F.col("rev") - F.col("prev_rev"), F.col("prev_rev")).alias("growth"),
    )


def revenue_by_customer_state(lines: DataFrame) -> DataFrame:
    by_state = lines.groupBy(_norm_state("customer_state").alias("state")).agg(
        F.count_distinct("customer_unique_id").alias("buyers"),
        _orders(),
        F.sum("line_revenue").alias("rev"),
    )
    # One row per state, so the total needs no second pass over the lines.
    total = F.sum("rev").over(Window.partitionBy())
    return by_state.select(
        "state", "buyers", "orders", F.col("rev").cast("double").alias("revenue"), _share(F.col("rev"), total).alias("share")
    )


def top_sellers_by_year(lines: DataFrame, k: int = 10) -> DataFrame:
    per_seller = lines.groupBy(_year().alias("year"), "seller_id").agg(
        _lines(), F.sum("line_revenue").alias("rev")
    )
    ranked = top_per_group(per_seller, ["year"], [F.desc("rev"), F.asc("seller_id")], k)
    return ranked.select(
        "year", "rank", "seller_id", "lines", F.col("rev").cast("double").alias("revenue")
    )


def seller_rank_by_state(lines: DataFrame) -> DataFrame:
    per_seller = lines.groupBy("seller_id", _norm_state("seller_state").alias("state")).agg(
        F.sum("line_revenue").alias("rev")
    )
    ranked = rank_within_groups(per_seller, ["state"], [-F.col("rev"), F.col("seller_id")])
    totals = ranked.groupBy("state").agg(F.sum("rev").alias("state_rev"))
    return ranked.join(totals, "state").select(
        "seller_id",
        "state",
        F.col("rev").cast("double").alias("revenue"),
        "rank",
        _share(F.col("rev"), F.col("state_rev")).alias("state_share"),
    )


def category_rank_by_state(lines: DataFrame, k: int = 5) -> DataFrame:
    per_label = (
        lines.where(F.col("category") != MISSING_LABEL)
        .groupBy(_norm_state("customer_state").alias("state"), "category")
        .agg(F.sum("line_revenue").alias("rev"))
    )
    ranked = top_per_group(per_label, ["state"], [F.desc("rev"), F.asc("category")], k)
    return ranked.select("state", "rank", "category", F.col("rev").cast("double").alias("revenue"))


def top_categories_by_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """The flagship category report for every purchase year: the k labels with the highest
    revenue in each year ('N/A' left out), ties to the smaller label."""
    per_label = (
        lines.where(F.col("category") != MISSING_LABEL)
        .groupBy(_year().alias("year"), "category")
        .agg(F.sum("line_revenue").alias("rev"))
    )
    ranked = top_per_group(per_label, ["year"], [F.desc("rev"), F.asc("category")], k)
    return ranked.select("year", "rank", "category", F.col("rev").cast("double").alias("revenue"))


def top_products_by_category(lines: DataFrame, k: int = 3) -> DataFrame:
    per_product = lines.groupBy("category", "product_id").agg(
        _lines(), F.sum("line_revenue").alias("rev")
    )
    ranked = top_per_group(per_product, ["category"], [F.desc("rev"), F.asc("product_id")], k)
    return ranked.select(
        "category", "rank", "product_id", "lines", F.col("rev").cast("double").alias("revenue")
    )


def revenue_rollup_calendar(lines: DataFrame) -> DataFrame:
    rolled = lines.rollup(
        _year().alias("year"),
        F.quarter("purchase_date").alias("quarter"),
        F.month("purchase_date").alias("month"),
    ).agg(F.grouping_id().alias("gid"), _lines(), _revenue())
    level = (
        F.when(F.col("gid") == 0, "month")
        .when(F.col("gid") == 1, "quarter")
        .when(F.col("gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "lines", "revenue")


def revenue_pivot_category_quarter(lines: DataFrame, year: int = 2017) -> DataFrame:
    quarters = [1, 2, 3, 4]
    pivoted = (
        lines.where(_year() == year)
        .withColumn("quarter", F.quarter("purchase_date"))
        .groupBy("category")
        .pivot("quarter", quarters)
        .agg(F.sum("line_revenue"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    qs = [F.coalesce(F.col(str(q)), zero) for q in quarters]
    return pivoted.select(
        "category",
        *[q.cast("double").alias(f"q{i}") for i, q in zip(quarters, qs)],
        (qs[0] + qs[1] + qs[2] + qs[3]).cast("double").alias("total"),
    )


def cumulative_revenue_by_year(lines: DataFrame) -> DataFrame:
    daily = lines.groupBy(F.col("purchase_date").alias("calendar_date")).agg(
        F.sum("line_revenue").alias("rev")
    )
    ytd = Window.partitionBy(F.year("calendar_date")).orderBy("calendar_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "calendar_date",
        F.col("rev").cast("double").alias("revenue"),
        F.sum("rev").over(ytd).cast("double").alias("year_to_date"),
    )


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        _year().alias("year"),
        F.dayofweek("purchase_date").alias("weekday"),
        F.date_format("purchase_date", "EEEE").alias("weekday_name"),
    ).agg(_orders(), _revenue())


def freight_ratio_by_category(lines: DataFrame) -> DataFrame:
    per_label = lines.groupBy("category").agg(
        _lines(),
        F.sum(cents(F.col("price"))).alias("p"),
        F.sum(cents(F.col("freight"))).alias("f"),
        F.count_if(F.col("freight") == 0).alias("free_freight_lines"),
    )
    return per_label.select(
        "category",
        "lines",
        F.col("p").cast("double").alias("price_total"),
        F.col("f").cast("double").alias("freight_total"),
        _share(F.col("f"), F.col("p")).alias("freight_ratio"),
        "free_freight_lines",
    )


def canceled_revenue_by_category(lines: DataFrame) -> DataFrame:
    lost = _norm_status().isin("canceled", "unavailable")
    per_label = lines.groupBy("category").agg(
        F.sum("line_revenue").alias("rev"),
        F.coalesce(F.sum(F.when(lost, F.col("line_revenue"))), F.lit(0).cast("decimal(28,2)")).alias("lost"),
    )
    return per_label.select(
        "category",
        F.col("rev").cast("double").alias("revenue"),
        F.col("lost").cast("double").alias("lost_revenue"),
        _share(F.col("lost"), F.col("rev")).alias("lost_share"),
    )


def price_quantiles_by_category(lines: DataFrame) -> DataFrame:
    """Exact quartiles and 90th percentile of line prices per label (linear interpolation),
    computed by distributed ranking so a label with most of the lines needs no single task."""
    per_label = lines.groupBy("category").agg(
        _lines(), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    q = exact_percentiles(lines, ["category"], "price", [0.25, 0.5, 0.75, 0.9], prefix="q")
    return per_label.join(q, "category", "left").select(
        "category",
        "lines",
        "min_price",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        F.col("q3").alias("p90"),
        "max_price",
    )


def price_quantiles_by_category_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: rank error at most n / accuracy."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    per_label = lines.groupBy("category").agg(_lines(), q.alias("q"))
    return per_label.select("category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_buyers_by_month_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct persons per month (relative standard deviation ``rsd``)."""
    return lines.groupBy(_year_month().alias("year_month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"), _lines()
    )


def seller_customer_distance(lines: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Great-circle distance between the seller's and the buyer's mean zip coordinates."""
    geo = dim_geo.select("zip_prefix", "latitude", "longitude")
    cust = geo.select(
        F.col("zip_prefix").alias("customer_zip"),
        F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lng"),
    )
    sell = geo.select(
        F.col("zip_prefix").alias("seller_zip"),
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lng"),
    )
    located = lines.join(cust, "customer_zip", "inner").join(sell, "seller_zip", "inner")
    return located.groupBy(
        _norm_state("seller_state").alias("seller_state"),
        _norm_state("customer_state").alias("customer_state"),
    ).agg(
        _lines(),
        F.avg(haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))).alias("avg_km"),
        F.avg("freight").alias("avg_freight"),
    )


def category_pair_cooccurrence(lines: DataFrame) -> DataFrame:
    """Unordered pairs of labels bought in the same order.

    Orders are first reduced to their sorted label sets, and identical sets are counted together,
    so pairs are expanded once per distinct set instead of once per order. A set holds at most
    one entry per label, which bounds the expansion by the label count whatever an order's size.
    The set counts are stored in the checkpoint folder, so the fact lines are read once for both
    the pairs and the number of multi-label orders.
    """
    sets = (
        lines.where(F.col("category") != MISSING_LABEL)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("labels"))
        .where(F.size("labels") >= 2)
    )
    spark = lines.sparkSession
    stored = work_dir(spark, "label_sets")
    sets.groupBy("labels").agg(F.count(F.lit(1)).alias("n")).write.parquet(stored)
    set_counts = spark.read.parquet(stored)
    multi = set_counts.agg(F.sum("n")).first()[0] or 0
    idx = F.sequence(F.lit(0), F.size("labels") - 1)
    pairs = set_counts.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.filter(idx, lambda j: j > i),
                        lambda j: F.struct(
                            F.element_at("labels", i + 1).alias("a"),
                            F.element_at("labels", j + 1).alias("b"),
                        ),
                    ),
                )
            )
        ).alias("p"),
    )
    counted = pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("n").alias("orders")
    )
    return counted.select(
        "category_a",
        "category_b",
        "orders",
        (F.col("orders") / F.lit(multi)).alias("support") if multi else F.lit(None).cast("double").alias("support"),
    )


def seller_revenue_concentration(lines: DataFrame) -> DataFrame:
    per_seller = lines.groupBy(_year().alias("year"), "seller_id").agg(F.sum("line_revenue").alias("rev"))
    ranked = rank_within_groups(per_seller, ["year"], [-F.col("rev"), F.col("seller_id")], "pos")
    per_year = ranked.groupBy("year").agg(
        F.first("group_size").alias("sellers"),
        F.sum("rev").alias("total"),
        F.sum(F.when(F.col("pos") == 1, F.col("rev"))).alias("top1"),
        F.sum(F.when(F.col("pos") <= 10, F.col("rev"))).alias("top10"),
        F.sum(F.when(F.col("pos") <= F.ceil(F.col("group_size") / 100), F.col("rev"))).alias("top_pct"),
    )
    return per_year.select(
        "year",
        F.col("sellers").cast("bigint").alias("sellers"),
        F.col("total").cast("double").alias("revenue"),
        _share(F.col("top1"), F.col("total")).alias("leader_share"),
        _share(F.col("top10"), F.col("total")).alias("ten_leaders_share"),
        _share(F.col("top_pct"), F.col("total")).alias("leading_pct_share"),
    )


# ----------------------------------------------------------------------------------------------
# Buyer behaviour


def person_summary(lines: DataFrame) -> DataFrame:
    """Per person: distinct orders, lines, exact revenue, first and last purchase day."""
    return lines.groupBy("customer_unique_id").agg(
        _orders(),
        _lines(),
        F.sum("line_revenue").alias("rev"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    return person_summary(lines).select(
        "customer_unique_id",
        "orders",
        "lines",
        F.col("rev").cast("double").alias("revenue"),
        "first_purchase",
        "last_purchase",
        _share(F.col("rev"), F.col("orders")).alias("avg_order_value"),
    )


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    persons = person_summary(lines)
    return (
        persons.groupBy(F.year("first_purchase").alias("first_year"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def first_purchase_cohorts(lines: DataFrame) -> DataFrame:
    active = lines.select(
        "customer_unique_id", F.trunc("purchase_date", "month").alias("month")
    ).distinct()
    cohort = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "customer_unique_id", "inner")
    counts = joined.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("buyers"))
    return counts.join(sizes, "cohort_month", "inner").select(
        _year_month("cohort_month").alias("cohort"), "months_since", "buyers", "cohort_size"
    )


def new_vs_returning_revenue(lines: DataFrame) -> DataFrame:
    days = lines.groupBy("customer_unique_id", "purchase_date").agg(F.sum("line_revenue").alias("line_revenue"))
    first_day = F.min("purchase_date").over(Window.partitionBy("customer_unique_id"))
    tagged = days.withColumn("is_new", F.col("purchase_date") == first_day)
    zero = F.lit(0).cast("decimal(38,2)")
    return tagged.groupBy(_year_month().alias("year_month")).agg(
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("line_revenue"))), zero).cast("double").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("line_revenue"))), zero).cast("double").alias("returning_revenue"),
        F.count_distinct(F.when(F.col("is_new"), F.col("customer_unique_id"))).alias("new_buyers"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("customer_unique_id"))).alias("returning_buyers"),
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (five near-equal groups per measure)."""
    persons = materialize(person_summary(lines))
    reference_day = persons.agg(F.max("last_purchase")).first()[0]
    base = persons.select(
        "customer_unique_id",
        F.datediff(F.lit(reference_day), F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("rev").alias("monetary_exact"),
    )
    measures = {
        "r_score": (base.select("customer_unique_id", "recency_days"), [-F.col("recency_days"), F.col("customer_unique_id")]),
        "f_score": (base.select("customer_unique_id", "frequency"), [F.col("frequency"), F.col("customer_unique_id")]),
        "m_score": (base.select("customer_unique_id", "monetary_exact"), [F.col("monetary_exact"), F.col("customer_unique_id")]),
    }
    # the three rankings are independent Spark jobs; submit them together
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {name: pool.submit(equal_groups, df, order, 5, name) for name, (df, order) in measures.items()}
        r, f, m = (futures[name].result() for name in ("r_score", "f_score", "m_score"))
    # the three rankings are stored tables by now; the summary is no longer needed
    persons.unpersist()
    return (
        r.join(f, "customer_unique_id")
        .join(m, "customer_unique_id")
        .select(
            "customer_unique_id",
            "recency_days",
            "frequency",
            F.col("monetary_exact").cast("double").alias("monetary"),
            "r_score",
            "f_score",
            "m_score",
        )
    )
