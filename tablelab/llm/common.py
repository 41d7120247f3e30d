"""Shared pieces of the corpus operators: word patterns, saved tables and distributed ranking."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import run_folder

#: The six ASCII white-space characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Labelled texts of each kind that a classifier learns from.
SAMPLE = 2_000


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared workspace and read it back.

    Later steps then neither recompute it nor depend on executors that computed it, and the planner
    knows its true size, so a join broadcasts it only while it is small.
    """
    path = os.path.join(run_folder(df.sparkSession, "corpus"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(text: str | Column) -> Column:
    """The text, a null one counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def group_key(column: str | Column) -> Column:
    """A non-null string that is equal for equal values, with null as a value of its own."""
    c = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.lit("="), c), F.lit(""))


def spread_ranks(df: DataFrame, groups: Sequence[str], spot: str, ties: Sequence[str | Column], rows: int,
                 name: str, per_task: int = 2_000) -> DataFrame:
    """Add ``name``: the 0-based rank within each group by ``spot``, then ``ties``.

    ``spot`` is a double in [0, 1) that is spread evenly over the ``rows`` rows, such as a hash. The
    range is cut into equal cells of about ``per_task`` rows; rows are numbered inside their cell and
    shifted by the row counts of the earlier cells, so no task ever holds a whole group.
    """
    cells = max(1, -(-rows // per_task))
    cell = F.least(F.floor(F.col(spot) * F.lit(cells)), F.lit(cells - 1)).cast("long")
    df = df.withColumn("_cell", cell)
    earlier = Window.partitionBy(*groups).orderBy("_cell") if groups else Window.orderBy("_cell")
    shifts = (df.groupBy(*groups, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_shift", F.sum("_rows").over(earlier) - F.col("_rows")).drop("_rows"))
    inside = Window.partitionBy(*groups, "_cell").orderBy(spot, *ties)
    return (df.withColumn("_at", F.row_number().over(inside) - 1).join(shifts, [*groups, "_cell"])
            .withColumn(name, F.col("_at") + F.col("_shift")).drop("_cell", "_at", "_shift"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_kind: int = SAMPLE,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """At most ``per_kind`` texts of each label value, chosen by a hash of their id.

    Texts are whole, as a label may be owed to any part of a long one.
    """
    order = F.xxhash64(F.lit(11), F.col("doc_id"))
    kinds = [labels.where(F.col(label) == k).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
             .orderBy(order).limit(per_kind) for k in (0, 1)]
    chosen = F.broadcast(kinds[0].union(kinds[1]))  # 2 * per_kind ids at most
    rows = docs.join(chosen, F.col(id_col) == F.col("_id")).select("_id", whole(text_col).alias("t"), "_label")
    return [(r["t"], r["_label"]) for r in sorted(rows.collect(), key=lambda r: (r["_id"], r["t"]))]
