"""Mixing document sources to target weights.

The words of all documents are counted per source, each source gets a share of the mix by weight, and
its repetition rate is its target over its size. A document is emitted floor(rate) times, plus once
more if a hash of its id and a seed falls below the fraction of the rate. For each source the seed is
the one, of a fixed number tried, whose draw comes nearest the target. All steps are DataFrame
functions; per-source figures are aggregated before any shuffle.

Defined results: a null text has no words; a null source is a source of its own; a source without words
gets target 0 and is left out; rows that share an id share their draw; no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.llm.common import WORD, group_key, saved, whole

#: No document is repeated more often than this on average.
MOST_REPEATS = 3
SEEDS_TRIED = 32


def word_count(text: str | Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the rows of ``sources`` (distinct ``source``) the weights of ``cycle`` in turn, in code-point
    order, null last."""
    ranked = row_numbers(sources.select("source"), [], [F.col("source").asc_nulls_last()], "_n")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.element_at(weights, (F.pmod(F.col("_n") - 1, F.lit(len(cycle))) + 1).cast("int"))
                         .alias("weight"))


def targets(sizes: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a saved table (source, source_size, weight).

    The total size is shared by weight; a target above ``most`` times its source's size is cut to that
    and the excess is shared again among the others, until none is above. Each pass is one aggregate.
    """
    cap, size = F.col("source_size") * F.lit(float(most)), F.col("source_size")
    share, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(share)
        total, taken, open_weight, n = sizes.agg(
            F.sum(size), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n == capped or not open_weight:
            break
        capped, share = n, max(share, ((total or 0) - (taken or 0.0)) / open_weight)
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))


def _draw(seed: int | Column, key: str) -> Column:
    h = F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, F.col(key))
    return F.pmod(h, F.lit(1 << 52)) / F.lit(float(1 << 52))


def plan_mix(sized: DataFrame, weights=cycled_weights) -> DataFrame:
    """The repetition plan, one row per source, from a saved table (id, source, size).

    ``weights`` maps the distinct sources to (source, weight). Returns source, source_size, target,
    ``times`` (copies that every document gets), ``fraction`` and ``seed``.
    """
    sizes = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes")
    weighted = sizes.join(weights(sizes).withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = saved(targets(saved(weighted.drop("_s"), "weighted")).withColumn("times", F.floor(rate).cast("int"))
                  .withColumn("fraction", rate - F.floor(rate)), "rated")
    plan = rated.select(F.col("source").alias("_s"), "times", "fraction", "target", "source_size")
    tried = sized.join(plan, F.col("source").eqNullSafe(F.col("_s"))).groupBy("_s").agg(
        *[F.sum(F.when(_draw(k, "id") < F.col("fraction"), F.col("size")).otherwise(F.lit(0))).alias(f"_{k}")
          for k in range(SEEDS_TRIED)])
    missed = F.col("target") - F.col("source_size") * F.col("times")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - missed).alias("off"), F.lit(k).alias("seed"))
                                 for k in range(SEEDS_TRIED)]))
    return saved(rated.join(tried, F.col("source").eqNullSafe(F.col("_s"))).select(
        *rated.columns, best["seed"].alias("seed")), "plan")


def with_copies(rows: DataFrame, plan: DataFrame, id_col: str = "id", source_col: str = "source") -> DataFrame:
    """``rows`` with the plan of their source (``mix_*`` columns) and ``mix_copies``, how often each is emitted."""
    named = plan.select(*[F.col(c).alias(f"mix_{c}") for c in plan.columns])
    return (rows.join(named, group_key(source_col) == group_key("mix_source"))
            .withColumn("mix_copies", F.col("mix_times") + (_draw(F.col("mix_seed"), id_col) < F.col("mix_fraction"))
                        .cast("int")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights=cycled_weights) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` with all their columns, each as often as the mix takes it."""
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size")), "sized")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), row)
    taken = with_copies(named, plan_mix(sized, weights)).where(F.col("mix_copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("row.*")
