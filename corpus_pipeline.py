"""From raw documents to token ids: the stages of the training-corpus pipeline.

Each stage takes (spark, docs, data_dir) and returns the documents that the next one works on; the last
returns their token ids. ``run`` writes every stage's result as Parquet before the next one reads it, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import byte_bpe, exact_dedup, ngram_join, quality_rules, source_mix
from tablelab.llm.common import saved, table
from tablelab.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a risk-controlled cutoff of their language."""
    return quality_rules.keep_good(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per distinct text, by a digest index of this run."""
    index = exact_dedup.DigestIndex(spark, os.path.join(run_folder(spark, "digests"), "index"))
    return exact_dedup.drop_copies(index, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of near copies."""
    return ngram_join.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words."""
    return source_mix.mix_documents(docs)


def encode_bytes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document, their count and the text that they decode to."""
    coded = byte_bpe.round_trip(docs, ["doc_id", "lang", "source"], byte_bpe.rank_path())
    return coded.select("doc_id", "lang", "source", "ids", byte_bpe.token_count("ids").alias("n_tokens"),
                        F.col("decoded").cast("string").alias("decoded"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_bytes),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
