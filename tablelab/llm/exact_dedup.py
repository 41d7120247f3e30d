"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical after deleting every ASCII white-space character. The
index is a table with one row per distinct text, bucketed by digest and sorted inside the buckets.
A new batch is reduced to one row per text, joined to the index on the digest (the index side needs
no shuffle), and only texts that the index lacks are appended.

Defined results: a null text counts as empty; all texts without a visible character are equal; of
repeated rows (same id, same text) one stays; a null id sorts before all others; an empty batch
leaves the index as it is. Other columns of the batch, whatever their names, are never touched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.common import BLANKS, saved, whole


def text_digest(text: str | Column) -> Column:
    """SHA-256 (32 bytes) of the text without ASCII white space, in UTF-8."""
    return F.unhex(F.sha2(F.translate(whole(text), BLANKS, ""), 256))


class DigestIndex:
    """The distinct texts seen so far: ``digest``, ``keep_id`` and ``n_chars`` of the row that stayed.

    The files under ``path`` are the index; a later session opens them again by the same path and the
    same number of buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, n_chars BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate a batch and append its new texts.

        Returns one row per row of ``docs``: ``id``, ``digest``, ``keep_id`` (the id that stays for this
        text, from an earlier batch if it was known), ``group_size`` (rows of this batch with the text) and
        ``kept``. Of equal texts the row with the most code points stays, then the smallest id.
        """
        marks = saved(docs.select(
            F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"),
            F.char_length(whole(text_col)).cast("long").alias("n_chars"),
            F.monotonically_increasing_id().alias("row")), "marks")
        best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("id"), F.col("row")))
        texts = marks.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        known = self.rows().select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
        texts = saved(texts.join(known, "digest", "left").select(
            "digest", "group_size",
            F.when(F.col("known"), F.col("known_id")).otherwise(F.col("best.id")).alias("keep_id"),
            F.when(F.col("known").isNull(), F.col("best.row")).alias("keep_row"),
            (-F.col("best.less")).alias("n_chars")), "texts")
        fresh = texts.select("digest", "keep_id", "n_chars").join(self.rows().select("digest"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)  # one file per bucket
        return marks.join(texts.drop("n_chars"), "digest").select(
            "id", "digest", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))
            .alias("kept"))


def drop_copies(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is new to the index, one row per text, with all their columns."""
    decided = saved(index.add(docs, id_col, text_col), "decided")
    # An id may stand on several rows: a row is known by its id and its text together.
    pairs = saved(decided.groupBy("id", "digest").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")),
                  "pairs")
    gone = pairs.where(~F.col("kept")).select(F.col("id").alias("_gone_id"), F.col("digest").alias("_gone_digest"))
    same = docs[id_col].cast("long").eqNullSafe(F.col("_gone_id")) & (text_digest(docs[text_col]) == F.col("_gone_digest"))
    # The dropped rows grow with the corpus, so they are never broadcast.
    left = docs.join(gone.hint("merge"), same, "left_anti")
    repeated = pairs.where(F.col("kept") & (F.col("rows") > 1)).select("id", "digest")
    if repeated.isEmpty():
        return left
    row = F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("row")
    once = left.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"), row).dropDuplicates(["id", "digest"])
    return once.select("row.*")
