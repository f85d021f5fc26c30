"""Column profiles of many slices of a table at once, stored as JSON and merged into profiles of longer periods.

A slice is all rows with the same value of a slicing column, such as the month. Its profile holds counts, a sum
and two sketches for each column: one for different values, one for ranks. Counts and sums add up, and sketches
merge, so the profile of a year comes from twelve stored months without reading their rows again.

The table is aggregated once, whatever the number of slices and columns: each task sends one small state for
each slice, so a month that holds a third of all rows is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.profiling import NUMERIC, drifted
from starmart.sources.store import folder_names

DISTINCT_BITS = 14  # 2^14 registers: a standard error of 0.8%
RANK_K = 1000  # ranks within about 0.3%
SCHEMA = (
    "slice string, table_name string, column_name string, numeric boolean, rows long, nulls long, values long, "
    "total double, distinct_sketch binary, rank_sketch binary"
)


def _state(name: str, numeric: bool) -> Column:
    column = F.col(f"`{name}`")
    number = column.cast("double") if numeric else F.lit(None).cast("double")
    number = F.when(~F.isnan(number), number + 0.0)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(numeric).alias("numeric"),
        F.count("*").alias("rows"),
        F.count_if(column.isNull()).alias("nulls"),
        F.count(number).alias("values"),
        F.sum(number).alias("total"),
        # Adding 0 makes one of both zeros.
        F.hll_sketch_agg((column + 0 if numeric else column).cast("string"), DISTINCT_BITS).alias("distinct_sketch"),
        F.kll_sketch_agg_double(number, RANK_K).alias("rank_sketch"),
    )


def profile_slices(df: DataFrame, by: str, table_name: str) -> DataFrame:
    """Profile every column of ``df`` but ``by`` in each slice; columns as in ``SCHEMA``. Rows without a slice are left out."""
    fields = [f for f in df.schema.fields if f.name != by]
    states = [_state(f.name, isinstance(f.dataType, NUMERIC)).alias(f"c{i}") for i, f in enumerate(fields)]
    found = df.where(F.col(by).isNotNull()).groupBy(F.col(by).cast("string").alias("slice")).agg(*states)
    each = found.select("slice", F.explode(F.array(*[f"c{i}" for i in range(len(fields))])).alias("c"))
    return each.select("slice", F.lit(table_name).alias("table_name"), "c.*")


def add_profiles(spark: SparkSession, root: str, tables: dict[str, DataFrame], by: str) -> DataFrame:
    """Store the profile of every slice that ``root`` lacks, as JSON in a folder of its own, and read them all.

    A slice that only some of the ``tables`` have gets profiles without rows for the others. A slice that is
    stored already is neither profiled again nor changed.
    """
    root = root.rstrip("/")
    known = [name.split("=", 1)[1] for name in folder_names(spark, root) if name.startswith("slice=")]
    slices, found, columns = None, None, []
    for name, df in tables.items():
        df = df.where(~F.col(by).isin(known)) if known else df
        values, profiles = df.select(F.col(by).cast("string")).distinct(), profile_slices(df, by, name)
        slices = values if slices is None else slices.unionByName(values)
        found = profiles if found is None else found.unionByName(profiles)
        columns += [(name, f.name, isinstance(f.dataType, NUMERIC)) for f in df.schema.fields if f.name != by]
    new = sorted(r[0] for r in slices.distinct().collect() if r[0] is not None)  # one value per slice
    if new:
        every = spark.createDataFrame([(s, *c) for s in new for c in columns], "slice string, table_name string, column_name string, numeric boolean")
        rows = every.join(found.drop("numeric"), ["slice", "table_name", "column_name"], "left").fillna(0, ["rows", "nulls", "values"])
        rows.coalesce(1).write.partitionBy("slice").mode("append").json(root)
    return spark.read.schema(SCHEMA).json(root) if new or known else spark.createDataFrame([], SCHEMA)


def drift_history(profiles: DataFrame, tolerances: dict[str, float] | None = None) -> DataFrame:
    """Compare each slice's stored profile with that of the slice before it: row counts, NULL rates and means.

    One row per slice but the first, column and metric, flagged by the rules of ``profiling.drifted``.
    """
    rate = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    mean = F.when(F.col("values") > 0, F.col("total") / F.col("values"))
    metrics = {"row_count": F.col("rows").cast("double"), "null_rate": rate, "mean": mean}
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("current")) for name, value in metrics.items()])
    rows = profiles.select("slice", "table_name", "column_name", "numeric", F.explode(entries).alias("m"))
    rows = rows.select("slice", "table_name", "column_name", "m.*", "numeric").where("metric <> 'mean' or numeric")
    before = Window.partitionBy("table_name", "column_name", "metric").orderBy("slice")  # one row per slice
    rows = rows.select("*", F.lag("current").over(before).alias("baseline"), F.row_number().over(before).alias("n")).where("n > 1")
    return rows.select("slice", "table_name", "column_name", "metric", "baseline", "current", drifted(tolerances).alias("flagged"))


def merged_profiles(profiles: DataFrame, period: Column) -> DataFrame:
    """Profiles of longer periods from those of their slices; ``period`` is an array of the periods a slice belongs to.

    Rows, NULLs and means are exact, different values and quartiles estimated from the merged sketches.
    """
    periods = profiles.where("rows > 0").select("*", F.explode(period).alias("period"))
    merged = periods.groupBy("period", "table_name", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("values").alias("values"),
        F.sum("total").alias("total"),
        F.hll_union_agg("distinct_sketch").alias("different"),
        F.kll_merge_agg_double("rank_sketch").alias("ranks"),
    )
    some = F.col("values") > 0
    quartiles = {name: F.kll_sketch_get_quantile_double("ranks", F.lit(q)) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    return merged.select(
        "period", "table_name", "column_name", "rows", "nulls", F.hll_sketch_estimate("different").alias("distinct_values"),
        F.when(some, F.col("total") / F.col("values")).alias("mean"), *[F.when(some, q).alias(name) for name, q in quartiles.items()],
    )
