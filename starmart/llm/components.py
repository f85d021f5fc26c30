"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around: the larger ones of each node, or the smaller ones."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionAll(turned) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    pointed = around.join(least, "a")
    if large:
        moved = pointed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach: ``node``, ``component``.

    Alternates large and small stars until every node points at its component's smallest one. A node
    with very many edges is no hindrance, since smallest neighbours are found by aggregation. Nodes that
    are their component's smallest are left out, as are edges from a node to itself.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
