"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's smallest neighbour: the larger ones, or the smaller ones and itself."""
    ways = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        ways = ways.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root")).withColumnRenamed("u", "node")
    hung = ways.join(least, F.col("u") == F.col("node"))
    if large:
        return hung.filter("v > u").select(F.col("v").alias("a"), F.col("root").alias("b"))
    return (hung.filter("v != root").select(F.col("v").alias("a"), F.col("root").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def component_roots(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked node but the smallest of its component, with that smallest node.

    ``links`` has columns ``a`` and ``b`` of any ordered type. Self-links and
    repeated links do no harm. The number of passes grows with the logarithm of
    a component's size. Every pass is written, so its plan stays short.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if mark == seen or not mark[0]:
            return now
        seen = mark
        now = stored(_star(_star(now, True).distinct(), False).filter("a != b").distinct(), "links")
