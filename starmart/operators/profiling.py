"""Column profiles of a table, their JSON storage, and drift between two profiles.

A profile has one row per column: rows, NULL cells, NaN cells, distinct non-NULL values (NaN
counts as one value), and - with NULL and NaN left out - min, max, mean, sample standard
deviation and quartiles for numeric columns, or the least and greatest text for string columns.

Sums, means and extremes of all columns come from one aggregation per table, which shuffles one row per
task. Distinct counts aggregate on (column, value) first, and exact quartiles come from running counts over the distinct values
(``ranking.exact_percentiles``), never from one task holding a column's values. ``exact=False`` swaps in HyperLogLog++ distinct counts and
quantile sketches, which keep bounded state per column and need no sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from starmart.operators.ranking import exact_percentiles

NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)

PROFILE_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("rows", LongType()),
    StructField("nulls", LongType()),
    StructField("nans", LongType()),
    StructField("distinct_values", LongType()),
    StructField("min_num", DoubleType()),
    StructField("max_num", DoubleType()),
    StructField("min_text", StringType()),
    StructField("max_text", StringType()),
    StructField("mean", DoubleType()),
    StructField("stddev", DoubleType()),
    StructField("q1", DoubleType()),
    StructField("median", DoubleType()),
    StructField("q3", DoubleType()),
])

APPROX_PROFILE_COLUMNS = ["table_name", "column_name", "rows", "nulls", "distinct_values", "mean", "q1", "median", "q3"]


def _long_form(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, is_num, num, txt) with one entry per cell of the table."""
    entries = []
    for field in df.schema.fields:
        is_num = isinstance(field.dataType, NUMERIC)
        c = F.col(f"`{field.name}`")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(is_num).alias("is_num"),
                (c.cast("double") if is_num else F.lit(None).cast("double")).alias("num"),
                (F.lit(None).cast("string") if is_num else c.cast("string")).alias("txt"),
            )
        )
    if not entries:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, is_num boolean, num double, txt string"
        )
    return df.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.*"
    )


def _statistics(df: DataFrame, table_name: str, exact: bool, accuracy: int, rsd: float) -> DataFrame:
    """What one row per column can hold of a table's cells, from one aggregation without groups.

    Grouping the cells by column would sort them all, because the least and greatest text are asked for.
    """
    columns = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        is_num = isinstance(field.dataType, NUMERIC)
        num = c.cast("double") if is_num else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if is_num else c.cast("string")
        good = F.when(num.isNotNull() & ~F.isnan(num), num)
        found = {
            "rows": F.count(F.lit(1)),
            "nulls": F.count_if(num.isNull() & txt.isNull()),
            "nans": F.count_if(num.isNotNull() & F.isnan(num)),
            "min_num": F.min(good),
            "max_num": F.max(good),
            "min_text": F.min(txt),
            "max_text": F.max(txt),
            "mean": F.avg(good),
            "stddev": F.stddev_samp(good),
        }
        if not exact:
            found["distinct_values"] = F.approx_count_distinct(F.coalesce(num.cast("string"), txt), rsd)
            found["q"] = F.percentile_approx(good, [0.25, 0.5, 0.75], accuracy)
        columns.append(F.struct(F.lit(field.name).alias("column_name"), *[v.alias(k) for k, v in found.items()]))
    return df.agg(F.array(*columns).alias("c")).select(F.lit(table_name).alias("table_name"), F.inline("c"))


def _columns_frame(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    fields = [
        (name, f.name, i, isinstance(f.dataType, NUMERIC))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        fields,
        StructType([
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("position", IntegerType()),
            StructField("is_num", BooleanType()),
        ]),
    )


def profile_tables(
    tables: dict[str, DataFrame], exact: bool = True, accuracy: int = 10000, rsd: float = 0.02
) -> DataFrame:
    """Profile every column of every table (see module docstring); one row per column.

    Distinct values and quartiles unpivot all tables into one long stream, so they take one distinct pass
    and one distributed ranking whatever the number of tables.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    stats = reduce(DataFrame.unionByName, [_statistics(df, name, exact, accuracy, rsd) for name, df in tables.items()])
    if exact:
        long = reduce(DataFrame.unionByName, [_long_form(df, name) for name, df in tables.items()])
        # One distinct pass over all cells. Fingerprints of 128 bits stand for the values, however
        # long their text; the result is one small row per column.
        cells = long.where(F.col("num").isNotNull() | F.col("txt").isNotNull())
        cells = cells.select(*keys, F.xxhash64("num", "txt").alias("a"), F.xxhash64(F.lit(1), "num", "txt").alias("b"))
        distinct_rows = cells.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_values")).collect()
        distinct_counts = spark.createDataFrame(
            [(r.table_name, r.column_name, r.distinct_values) for r in distinct_rows],
            "table_name string, column_name string, distinct_values bigint",
        )
    if exact:
        quartiles = exact_percentiles(long.where(F.col("is_num")), keys, "num", [0.25, 0.5, 0.75], "q")
        stats = (
            stats.join(quartiles, keys, "left")
            .withColumn("q", F.array("q0", "q1", "q2"))
            .join(distinct_counts, keys, "left")
        )
    columns = _columns_frame(spark, tables)
    zero = F.lit(0).cast("bigint")
    return (
        columns.join(stats, keys, "left")
        .select(
            "table_name",
            "column_name",
            F.coalesce("rows", zero).alias("rows"),
            F.coalesce("nulls", zero).alias("nulls"),
            F.coalesce("nans", zero).alias("nans"),
            F.coalesce("distinct_values", zero).alias("distinct_values"),
            "min_num",
            "max_num",
            "min_text",
            "max_text",
            "mean",
            "stddev",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def profile(df: DataFrame, table_name: str, exact: bool = True, accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Profile every column of one table; one row per column."""
    return profile_tables({table_name: df}, exact=exact, accuracy=accuracy, rsd=rsd)


def write_profile(profile_df: DataFrame, path: str) -> None:
    """Store a profile as JSON files (one object per column)."""
    profile_df.write.mode("overwrite").json(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored profile back with its declared schema."""
    return spark.read.schema(PROFILE_SCHEMA).json(path)


# Default drift tolerances: relative change of the row count, absolute change of the NULL rate,
# relative change of the mean.
DRIFT_TOLERANCES = {"row_count": 0.5, "null_rate": 0.01, "mean": 0.1}


def drifted(tolerances: dict[str, float] | None = None) -> Column:
    """Whether ``current`` is too far from ``baseline``, by the kind of ``metric``.

    Relative changes compare against the baseline value; a change from 0 counts as unbounded. A metric without a
    value on just one side, like the mean of an all-NULL column, has drifted.
    """
    tol = {**DRIFT_TOLERANCES, **(tolerances or {})}
    base, cur, metric = F.col("baseline"), F.col("current"), F.col("metric")

    def relative(limit: float) -> Column:
        return F.when(base == 0, cur != 0).otherwise(F.abs(cur - base) / F.abs(base) > limit)

    flagged = (
        F.when(metric == "row_count", relative(tol["row_count"]))
        .when(metric == "null_rate", F.abs(cur - base) > tol["null_rate"])
        .otherwise(relative(tol["mean"]))
    )
    return F.coalesce(flagged, base.isNull() != cur.isNull())


def drift(baseline: DataFrame, current: DataFrame, numeric_columns: list[str], tolerances: dict[str, float] | None = None) -> DataFrame:
    """Compare two profiles of the same table and flag drifted metrics.

    One row per column and metric - 'row_count', 'null_rate' and, for ``numeric_columns``,
    'mean' - with baseline and current values and ``flagged``. Relative changes compare against
    the baseline value; a change from 0 counts as unbounded. A column present in only one
    profile gives a single flagged 'presence' row.
    """

    def metric_rows(p: DataFrame) -> DataFrame:
        rows = F.col("rows").cast("double")
        entries = F.array(
            F.struct(F.lit("row_count").alias("metric"), rows.alias("value")),
            F.struct(F.lit("null_rate").alias("metric"), F.when(rows > 0, F.col("nulls") / rows).alias("value")),
            F.struct(F.lit("mean").alias("metric"), F.col("mean").alias("value")),
        )
        return p.select("column_name", F.explode(entries).alias("e")).select(
            "column_name", "e.metric", "e.value"
        ).where((F.col("metric") != "mean") | F.col("column_name").isin(numeric_columns))

    b = metric_rows(baseline).withColumnRenamed("value", "baseline")
    c = metric_rows(current).withColumnRenamed("value", "current")
    both = b.join(c, ["column_name", "metric"], "full_outer").withColumn("flagged", drifted(tolerances))
    b_cols = baseline.select("column_name").distinct()
    c_cols = current.select("column_name").distinct()
    only_b = b_cols.join(c_cols, "column_name", "left_anti").select(
        "column_name", F.lit("presence").alias("metric"), F.lit(1.0).alias("baseline"), F.lit(0.0).alias("current"), F.lit(True).alias("flagged")
    )
    only_c = c_cols.join(b_cols, "column_name", "left_anti").select(
        "column_name", F.lit("presence").alias("metric"), F.lit(0.0).alias("baseline"), F.lit(1.0).alias("current"), F.lit(True).alias("flagged")
    )
    present_both = b_cols.join(c_cols, "column_name", "inner")
    both = both.join(present_both, "column_name", "inner")
    return both.select("column_name", "metric", "baseline", "current", "flagged").unionByName(only_b).unionByName(only_c)
