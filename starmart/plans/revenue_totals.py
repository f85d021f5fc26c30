"""Revenue totals that are kept up to date from changes, withdrawals included.

Each load brings signed changes: a new line counts +1 with its revenue, a withdrawn one -1 with the same revenue
taken off. Only the totals that have a change are stored again; the newest stored total of a year and label is the
valid one. Earlier lines are never counted again, and a load that was published is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.loads import add_load, published_loads, read_loaded

TOTALS = "year int, category string, lines long, revenue decimal(28,2)"


def apply_changes(spark: SparkSession, root: str, load: str, changes: DataFrame) -> None:
    """Apply ``changes`` (``year, category, lines, revenue``, signed) to the totals in ``root`` as ``load``, once.

    Loads are applied in the order of their names.
    """
    if load in published_loads(spark, root):
        return
    before = current_totals(spark, root).alias("b")
    change = changes.groupBy("year", "category").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).alias("c")
    same = F.col("c.year").eqNullSafe(F.col("b.year")) & F.col("c.category").eqNullSafe(F.col("b.category"))
    total = lambda name: F.col(f"c.{name}") + F.coalesce(f"b.{name}", F.lit(0))
    after = change.join(before, same, "left").select(
        "c.year", "c.category", total("lines").alias("lines"), total("revenue").cast("decimal(28,2)").alias("revenue")
    )
    add_load(spark, root, load, {"revenue_totals": after})


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every total as it stood after each load that changed it, with the ``load``."""
    return read_loaded(spark, root, "revenue_totals", TOTALS, "load")


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The valid totals per year and category."""
    newest = F.max_by(F.struct("lines", "revenue"), "load").alias("t")
    return stored_totals(spark, root).groupBy("year", "category").agg(newest).select("year", "category", "t.*")
