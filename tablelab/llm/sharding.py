"""Shards that each match the mixture of sources, by proportional stratified interleaving.

The rows of each source are put in a seeded random order and placed evenly on [0, 1): row r of n goes
to (r + start) / n, where start depends on the source. All rows are then ordered by that place and cut
into shards of equal row counts, so every stretch of the order, and with it every shard, holds each
source in proportion. Everything is DataFrame functions; no task holds a whole source.

Defined results: a null text has 0 bytes; a null source is a source of its own; repeated rows are placed
one by one; an empty table gives no rows; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.hashing import seeded_uniform
from tablelab.llm.common import group_key, saved, spread_ranks, whole


def text_bytes(text: str | Column) -> Column:
    return F.octet_length(whole(text)).cast("long")


def interleave(rows: DataFrame, key_cols: list[str], source_col: str = "source", shards: int = 8,
               seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to a saved table.

    ``key_cols`` identify a row and break ties. Shards differ by one row at most.
    """
    total = rows.count()
    placed = rows.withColumn("_group", group_key(source_col)).withColumn("_draw", seeded_uniform(seed, key_cols))
    placed = spread_ranks(placed, ["_group"], "_draw", key_cols, total, "_rank")
    sizes = rows.groupBy(group_key(source_col).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    placed = placed.join(sizes, "_group").withColumn(
        "_place", (F.col("_rank") + seeded_uniform(seed, ["_group"])) / F.col("_n"))
    placed = spread_ranks(placed, [], "_place", ["_group", *key_cols], total, "_order")
    shard = F.floor(F.col("_order") * F.lit(shards) / F.lit(max(total, 1)))
    first = F.ceil(shard * F.lit(total) / F.lit(shards))
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_order") - first).cast("long"))
            .drop("_group", "_draw", "_rank", "_n", "_place", "_order"))
