"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has ``a`` and ``b``.  Returns ``node`` and ``component``, the
    smallest node of its component.  Each round hangs the neighbours of a node
    on the smallest of them, first the larger and then the smaller ones, until
    nothing moves; the rounds grow with the logarithm of the nodes.  A round's
    edges are written to a scratch table, so the plan stays short.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while before != (now := _summary(edges)) and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
        larger = (both.where("b > a").join(low, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = larger.join(low, F.col("a") == F.col("node"))
        edges = stored(smaller.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                                        F.struct("a", F.col("low").alias("b")))).alias("e"))
                       .select("e.*").where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
