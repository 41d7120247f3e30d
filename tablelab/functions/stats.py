"""Exact quantiles with linear interpolation, computed without one-task groups.

``percentile`` keeps every value of a group in one buffer and ``percentile_approx`` is not exact. Here only
small groups are gathered and sorted. The rows of large groups are first counted per distinct value, which
takes repeated values out of the way, and a distributed running total of the counts tells which value stands
at a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.ranking import running_totals, split_by_size


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
            name_col: str = "column_name", value_col: str = "v") -> DataFrame:
    """Unpivot ``cols`` (cast to double, NaN as null) into (keys, name, value)."""
    cast = df.select(*keys, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                              for c in cols])
    return cast.unpivot(list(keys), list(cols), name_col, value_col)


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position (n - 1)·q of sorted values.

    Returns keys, ``n`` (non-null count) and one column per probability; groups with no value are absent
    and a null key is a group of its own.
    """
    keys = list(keys)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    # The 0-based ranks on either side of every quantile.
    places = [(F.col("_total") - 1) * F.lit(p) for p in probs]
    ranks = [end(pos) for pos in places for end in (F.floor, F.ceil)]
    known = long_df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).alias("_v"))
    if keys:
        small, large = split_by_size(known, keys)
        found = _sorted_values(small, keys, ranks).unionByName(_counted_values(large, keys, ranks))
    else:
        found = _counted_values(known, keys, ranks)
    values = [(F.col(f"_a{2 * i}") + (F.col(f"_a{2 * i + 1}") - F.col(f"_a{2 * i}")) * (pos - F.floor(pos))).alias(name)
              for i, (pos, name) in enumerate(zip(places, names))]
    return found.select(*keys, F.col("_total").alias("n"), *values)


def _sorted_values(rows: DataFrame, keys: list[str], ranks: Sequence[Column]) -> DataFrame:
    """The value ``_a<i>`` at every rank of groups that fit into one task, and their size ``_total``."""
    gathered = rows.groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_sorted"))
    sized = gathered.withColumn("_total", F.size("_sorted").cast("long"))
    return sized.select(*keys, "_total", *[F.get("_sorted", r.cast("int")).alias(f"_a{i}") for i, r in enumerate(ranks)])


def _counted_values(rows: DataFrame, keys: list[str], ranks: Sequence[Column]) -> DataFrame:
    """The same for groups of any size."""
    counts = rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, ["_v"], ["_n"], group_cols=keys)
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    named = sizes.select(*[F.col(k).alias(f"_s{i}") for i, k in enumerate(keys)], "_total")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & ranked[k].eqNullSafe(named[f"_s{i}"])
    placed = ranked.join(named, same)
    # The value at 0-based rank r is the smallest one with more than r values up to it.
    at = [F.min(F.when(F.col("cum__n") > r, F.col("_v"))).alias(f"_a{i}") for i, r in enumerate(ranks)]
    return placed.groupBy(*keys, "_total").agg(*at)
