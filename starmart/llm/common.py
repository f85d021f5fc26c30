"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.workspace import stored

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows that a Python worker is sent at a time. One longer row travels alone.
BATCH_SIZE = "4m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers get batches bounded by size, so that their memory does not depend on how long texts are."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored_map(rows: DataFrame, function: Callable, schema: str, job: str) -> DataFrame:
    """``rows.mapInPandas(function, schema)`` in small batches, stored."""
    with small_batches(rows.sparkSession):
        return stored(rows.mapInPandas(function, schema), job)


def running_start(rows: DataFrame, group: str, row_id: str, value: Column, name: str) -> DataFrame:
    """Lay each group's rows end to end and add where each one starts, as ``name``.

    The order inside a group is a pseudorandom one, fixed by ``row_id``. ``name`` is the sum of
    ``value`` over the rows before it. No task sees a whole group: the hash of ``row_id`` cuts every
    group into 2^20 slices, whose starts come from two levels of at most 1,024 sums each, and only
    the rows of one slice are summed in order. Rows with equal ids lie next to each other.
    """
    place = F.xxhash64(row_id)
    keyed = rows.withColumns(
        {"__place": place, "__slice": F.shiftrightunsigned(place, 44), "__value": value.cast("long")}
    )
    slices = keyed.groupBy(group, "__slice").agg(F.sum("__value").alias("__sum"))
    slices = slices.withColumn("__block", F.shiftright("__slice", 10))
    blocks = slices.groupBy(group, "__block").agg(F.sum("__sum").alias("__block_sum"))

    def before(total: str, *keys: str, order: list[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(total).over(window), F.lit(0))

    blocks = blocks.select(
        group, "__block", before("__block_sum", group, order=["__block"]).alias("__block_start")
    )
    slices = slices.join(blocks, [group, "__block"]).select(
        group,
        "__slice",
        (F.col("__block_start") + before("__sum", group, "__block", order=["__slice"])).alias("__slice_start"),
    )
    start = F.col("__slice_start") + before("__value", group, "__slice", order=["__place", row_id])
    return keyed.join(slices, [group, "__slice"]).select(*[F.col(f"`{c}`") for c in rows.columns], start.alias(name))
