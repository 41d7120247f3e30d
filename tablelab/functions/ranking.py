"""Gapless row numbers and running totals without single-task windows.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` puts each group in one task, and a window with
no partition puts the whole table in one task. Here rows are range-partitioned on ``(g, k)``, numbered
inside each partition, and shifted by the totals of the earlier partitions of the same group; only the
per-(group, partition) totals pass through a small window. Groups may have null keys.

Where there are very many small groups, ``split_by_size`` sets the few large ones apart, so that only these
need the range partitions, which are written to disk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1
#: Rows of a group that one task may gather.
SMALL_GROUP = 100_000


def split_by_size(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of groups with at most ``SMALL_GROUP`` rows, and those of larger groups.

    Only the keys of the larger groups are held, fewer than one for every ``SMALL_GROUP`` rows.
    """
    checkpoint_dir(df.sparkSession)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > SMALL_GROUP)
    large = F.broadcast(sizes.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(group_cols)]).checkpoint())
    same = reduce(and_, [df[c].eqNullSafe(large[f"_k{i}"]) for i, c in enumerate(group_cols)])
    return df.join(large, same, "left_anti"), df.join(large, same, "left_semi")


def _ranged(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows in order over range partitions: ``_pid`` is the partition, ``_idx`` the place in it.

    Range bounds come from sampling, so the rows are written once; totals and the rows they shift then
    come from the same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [*[F.col(c) for c in group_cols], *order]
    checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright("_mid", 33))
            .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).drop("_mid").checkpoint())


def _with_totals(ranged: DataFrame, totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join per-(group, partition) totals, nulls being equal."""
    keys = [*group_cols, "_pid"]
    named = totals.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], *[c for c in totals.columns if c not in keys])
    same = reduce(and_, [ranged[c].eqNullSafe(named[f"_k{i}"]) for i, c in enumerate(keys)])
    return ranged.join(named, same).drop(*[f"_k{i}" for i in range(len(keys))])


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Add a 1-based gapless ``name`` within each group, in ``order_cols`` order.

    Rows tied on the order columns get distinct numbers in an arbitrary order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = _ranged(df, group_cols, order, partitions)
    stats = ranged.groupBy(*group_cols, "_pid").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    out = _with_totals(ranged, stats, group_cols)
    return (out.withColumn(name, F.col("_idx") - F.col("_first") + F.col("_off") + 1)
            .drop("_pid", "_idx", "_first", "_off"))


def dense_codes(values: DataFrame, group_cols: Sequence[str], value_col: str,
                name: str = "code", partitions: int | None = None) -> DataFrame:
    """Dictionary of 0-based codes of the distinct values of each group, sorted."""
    known = values.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    if not group_cols:
        ranked = row_numbers(known.distinct(), group_cols, [value_col], name="_rn", partitions=partitions)
    else:
        small, large = split_by_size(known, group_cols)
        order = Window.partitionBy(*group_cols).orderBy(value_col)
        # Gathered by group first, the values move once for both steps.
        ranked = (small.repartition(*group_cols).distinct().withColumn("_rn", F.row_number().over(order).cast("long"))
                  .unionByName(row_numbers(large.distinct(), group_cols, [value_col], name="_rn", partitions=partitions)))
    return ranked.withColumn(name, F.col("_rn") - 1).drop("_rn")


def running_totals(df: DataFrame, order_cols: Sequence[str | Column], sum_cols: Sequence[str],
                   descending: bool = False, partitions: int | None = None,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the total of ``c`` over the rows of the group up to and including each row.

    Rows are taken in ``order_cols`` order, descending when asked.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if descending:
        order = [o.desc() for o in order]
    ranged = _ranged(df, group_cols, order, partitions)
    totals = ranged.groupBy(*group_cols, "_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group_cols, "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                                  for c in sum_cols])
    within = Window.partitionBy(*group_cols, "_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = _with_totals(ranged, totals, group_cols)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_pid", "_idx", *[f"_o_{c}" for c in sum_cols])
