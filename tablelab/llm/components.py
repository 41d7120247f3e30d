"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.common import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs the larger neighbours of every node
    on its smallest neighbour, then the smaller ones, until every node hangs on its root.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = saved(both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .distinct(), "large")
        low = _lowest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            low.select("u", F.col("low").alias("v"))).where("u != v").distinct()
        edges = saved(small, "small")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
