"""Dense, repeatable surrogate keys.

``add_surrogate_key`` numbers rows 1..n in the order of chosen columns (ascending, NULLs first,
text in code-point order), so the same input always gets the same keys however it is partitioned.

A global ``row_number()`` window would move every row into one task. Instead:

1. range-partition the rows on the order columns and sort within each partition, so partition i
   holds only rows that sort before those of partition i+1, and record each row's partition id;
2. write that layout as a Parquet table in the shared checkpoint folder: one file per partition,
   rows in sorted order. This fixes the sampled range bounds and cuts lineage, so a lost
   executor re-reads files instead of re-running upstream shuffles;
3. read it back, count rows per partition id (one number per partition reaches the driver),
   and give each row the key offset(partition) + its row index in the file + 1. The offsets go
   back to the tasks as a literal array in the projection; no join, no single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.workspace import work_dir

_PID = "__sk_partition"
_ROWS_ATTR = "_starmart_row_count"


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Attach a known row count to ``df`` (kept on this DataFrame object only)."""
    setattr(df, _ROWS_ATTR, rows)
    return df


def known_rows(df: DataFrame) -> int | None:
    """Row count attached by ``remember_rows``, if any."""
    return getattr(df, _ROWS_ATTR, None)


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_surrogate_key(
    df: DataFrame, key_name: str, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Append ``key_name`` (bigint, 1..n) numbering rows in ascending ``order_by`` order.

    Rows should be distinct in ``order_by``; ties get consecutive keys in an unspecified order.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"keys_{key_name}")
    columns = df.columns
    order = [_as_column(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .write.option("maxRecordsPerFile", 0)
        .parquet(path)
    )
    stored = spark.read.parquet(path)
    per_partition = dict(stored.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for pid in range(max(per_partition, default=-1) + 1):
        offsets.append(running)
        running += per_partition.get(pid, 0)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(_PID) + 1)
    else:
        offset = F.lit(0).cast("bigint")
    key = (offset + F.col("_metadata.row_index") + F.lit(1)).cast("bigint")
    keyed = stored.select(*[F.col(f"`{c}`") for c in columns], key.alias(key_name))
    return remember_rows(keyed, running)
