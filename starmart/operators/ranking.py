"""Ranking helpers that stay distributed.

* ``top_per_group`` keeps the first k rows of each group. Spark plans ``row_number() <= k`` as a
  group limit applied on each task before the shuffle, so a hot group ships only k rows per task.
* ``equal_groups`` splits all rows, sorted by a value, into n groups whose sizes differ by at most
  one (earlier groups never smaller) - the grouping of SQL's NTILE - without moving every row into
  one task: the global rank comes from the surrogate-key generator (range partitioning plus
  per-partition offsets), and the group follows arithmetically from the rank and the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import add_surrogate_key, known_rows


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken inside ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def equal_groups(df: DataFrame, order_by: Sequence[str | Column], groups: int, name: str) -> DataFrame:
    """Add ``name`` in 1..groups: NTILE(groups) over the whole frame, computed without one task."""
    rank_col = f"__{name}_rank"
    ranked = add_surrogate_key(df, rank_col, order_by)
    n = known_rows(ranked)
    base = F.lit(n // groups)
    extra = F.lit(n % groups)
    i = F.col(rank_col) - 1
    big = extra * (base + 1)
    group = F.when(i < big, F.floor(i / (base + 1)) + 1).otherwise(
        extra + F.floor((i - big) / F.greatest(base, F.lit(1))) + 1
    )
    return ranked.withColumn(name, group.cast("int")).drop(rank_col)


# Most rows that one task sums in order when values are ranked by running counts.
WINDOW_ROWS = 10_000


def _running_counts(counts: DataFrame) -> DataFrame:
    """Add ``__upto``, the group's rows up to and with each value, and ``__total``, all its rows.

    ``counts`` has ``__g, __v, __n`` and ``__key``, which numbers the rows by group and value. Keys are
    cut into blocks and blocks into areas; sums start from the totals of what lies before, so that no
    window holds a whole group of many values.
    """
    rows = counts.withColumn("__block", F.expr(f"__key div {WINDOW_ROWS}"))
    blocks = rows.groupBy("__g", "__block").agg(F.sum("__n").alias("__held"))
    blocks = blocks.withColumn("__area", F.expr(f"__block div {WINDOW_ROWS}"))
    areas = blocks.groupBy("__g", "__area").agg(F.sum("__held").alias("__area_held"))

    def upto(value: str, order: str, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    areas = areas.select(
        "__g",
        "__area",
        (upto("__area_held", "__area", "__g") - F.col("__area_held")).alias("__area_start"),
        F.sum("__area_held").over(Window.partitionBy("__g")).alias("__total"),
    )
    start = F.col("__area_start") + upto("__held", "__block", "__g", "__area") - F.col("__held")
    blocks = blocks.join(areas, ["__g", "__area"]).select("__g", "__block", "__total", start.alias("__start"))
    return rows.join(blocks, ["__g", "__block"]).withColumn(
        "__upto", F.col("__start") + upto("__n", "__key", "__g", "__block")
    )


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], prefix: str = "p"
) -> DataFrame:
    """Exact percentiles of ``value`` per group, linearly interpolated between order statistics.

    Percentile p of n sorted values x(0..n-1) is x(lo) + (h - lo) * (x(lo+1) - x(lo)) with
    h = p * (n - 1) and lo = floor(h). NULL and NaN values are left out; groups without values
    are absent. Columns: the group columns, then ``{prefix}0``, ``{prefix}1``, ... in ``probs``
    order.

    Equal values of a group are counted first, inside each task, so a value that most rows hold is
    one row from then on. Running counts over the sorted values then tell which value holds a rank.
    """
    # A struct compares NULL group keys as equal in joins.
    values = df.select(F.struct(*group).alias("__g"), F.col(value).cast("double").alias("__v"))
    values = values.where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    counts = values.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__n"))
    ranked = _running_counts(add_surrogate_key(counts, "__key", ["__g", "__v"]))

    last = F.col("__total") - 1
    found = [F.min("__total").alias("__total")]
    for i, p in enumerate(probs):
        lo = F.floor(F.lit(float(p)) * last)
        found.append(F.min(F.when(F.col("__upto") > lo, F.col("__v"))).alias(f"__lo{i}"))
        found.append(F.min(F.when(F.col("__upto") > F.least(lo + 1, last), F.col("__v"))).alias(f"__hi{i}"))

    def interpolated(i: int, p: float) -> Column:
        lo, hi, h = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.lit(float(p)) * last
        return F.when(lo == hi, lo).otherwise(lo + (h - F.floor(h)) * (hi - lo)).alias(f"{prefix}{i}")

    return ranked.groupBy("__g").agg(*found).select(
        *[F.col("__g")[name].alias(name) for name in group], *[interpolated(i, p) for i, p in enumerate(probs)]
    )


def rank_within_groups(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], rank_name: str = "rank"
) -> DataFrame:
    """Add ``rank_name`` (1..n within each group, ascending ``order_by``, no gaps), plus
    ``group_size``, without a window that holds a whole group in one task.

    Rows get a global key in (group, order) order from the distributed key generator; a row's
    rank is its key minus the first key of its group, plus one. Only one small row per group
    (first key, size) is joined back, broadcast when the group count allows.
    """
    group = list(group)
    keyed = add_surrogate_key(df, "__gk", [*group, *order_by])
    firsts = keyed.groupBy(*group).agg(F.min("__gk").alias("__first"), F.count(F.lit(1)).alias("group_size"))
    groups = firsts.count()
    cond = None
    k, g = keyed.alias("k"), broadcast_if_small(firsts, rows=groups).alias("g")
    for c in group:
        term = F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}"))
        cond = term if cond is None else cond & term
    return k.join(g, cond, "inner").select(
        *[F.col(f"k.{c}").alias(c) for c in df.columns],
        (F.col("k.__gk") - F.col("g.__first") + 1).cast("int").alias(rank_name),
        F.col("g.group_size"),
    )
