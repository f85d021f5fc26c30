"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a lookup table is shipped to every executor instead of shuffling the
# large side. Lookups above it fall back to a shuffle join that adaptive execution may still
# convert, split for skew or coalesce at run time.
DEFAULT_BROADCAST_ROWS = 1_000_000
BITMAP_BITS = 32_768  # of each bitmap that Spark's bitmap functions make
MAX_BITMAPS = 4_096  # 16 MB


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None
) -> DataFrame:
    """Hint ``lookup`` for broadcast only when it has at most ``max_rows`` rows.

    ``rows`` is the lookup's row count when already known (dimensions know theirs from key
    generation). Otherwise counting costs one pass over the lookup, which should therefore be a
    materialized dimension, never a large lazy plan.
    """
    if rows is None:
        rows = lookup.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(lookup)
    return lookup


def possible_matches(large: DataFrame, small: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``large`` without most of those that equal no row of ``small`` in ``columns``, where NULL equals NULL.

    No row that has an equal is lost, so a join with ``small`` gives the same and moves less of ``large``. The values
    of ``small`` are marked by hash in bitmaps of 16 bits a row, which go to every task.
    """
    bitmaps = min(small.count() * 16 // BITMAP_BITS + 1, MAX_BITMAPS)
    place = F.pmod(F.xxhash64(*columns), F.lit(bitmaps * BITMAP_BITS)) + 1
    marks = small.select(place.alias("__place")).groupBy(F.bitmap_bucket_number("__place").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__bitmap"))
    placed = large.withColumn("__bit", F.bitmap_bit_position(place)).withColumn("__bucket", F.bitmap_bucket_number(place))
    byte = F.conv(F.hex(F.expr("substring(__bitmap, cast(__bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(marks), "__bucket").where(marked).select(*large.columns)
