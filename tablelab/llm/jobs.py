"""Each corpus operator applied to the tables of a data folder.

Every job takes (spark, data_dir) and returns one row per document or page with digests and counts of
what the operator made.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import (byte_bpe, exact_dedup, hard_negatives, merkle, minhash_join, ngram_join, page_text, quality_cnn,
                          quality_rules, sharding, source_mix, token_files, toxicity)
from tablelab.llm.common import group_key, labelled_sample, saved, table, whole
from tablelab.session import run_folder


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each distinct text, after adding all documents to a new digest index."""
    index = exact_dedup.DigestIndex(spark, os.path.join(run_folder(spark, "digests"), "index"))
    decided = index.add(table(spark, data_dir, "documents"))
    return decided.select(F.col("id").alias("doc_id"), "keep_id", F.col("group_size").cast("long"), "kept",
                          F.lower(F.hex("digest")).alias("text_sha256"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, position and checksum of every document's token ids, read back from the shard files."""
    folder = run_folder(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_tokens(table(spark, data_dir, "documents"), folder, path, end_id=2,
                             shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    read = token_files.read_tokens(token_files.keys(spark, folder), folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    coded = byte_bpe.round_trip(table(spark, data_dir, "documents"), ["doc_id"], byte_bpe.rank_path())
    return coded.select("doc_id", byte_bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, the sources weighing 5, 2 and 1 in turn."""
    docs = table(spark, data_dir, "documents")
    sized = saved(docs.select(F.col("doc_id").alias("id"), "source", source_mix.word_count("text").alias("size")), "sized")
    taken = source_mix.with_copies(sized, source_mix.plan_mix(sized))
    return taken.select(F.col("id").alias("doc_id"), "size", F.col("mix_source_size").cast("long").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))


def _rated(docs: DataFrame, labels: DataFrame, label: str, fold: Column, held_out: int, fit, score) -> DataFrame:
    """Score all documents with a model that never saw the labels of the fold ``held_out``."""
    sample = labelled_sample(docs, labels.where(fold != held_out), label)
    model = fit([text for text, _ in sample], [kind for _, kind in sample])
    rated = docs.select("doc_id", (fold == held_out).alias("held_out"), score("text", model).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def rated_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document by the convolutional network; a third of the labels is held out."""
    return _rated(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), "quality", _fold(3), 1,
                  quality_cnn.fit, quality_cnn.score)


def rated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document by the counterfactual classifier; a fifth of the labels is held out."""
    return _rated(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), "toxic", _fold(5), 0,
                  toxicity.fit, toxicity.score)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page by the wrapper of its host."""
    texts = page_text.extract(table(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by the Jaccard similarity of five-word shingles."""
    return ngram_join.near_groups(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document under risk-controlled cutoffs per language."""
    docs = table(spark, data_dir, "documents")
    measured = saved(quality_rules.measure(docs, "text", ["doc_id", group_key("lang").alias("stratum")]), "measured")
    cutoffs = quality_rules.fit_cutoffs(quality_rules.holdout(measured, table(spark, data_dir, "labels")))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.RULES)


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts that each hold the sources in proportion."""
    docs = table(spark, data_dir, "documents")
    rows = saved(docs.select("doc_id", "source", (sharding.text_bytes("text") + 1).alias("size"),
                             F.crc32(whole("text")).alias("text_crc32")), "rows")
    placed = sharding.interleave(rows, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, checked after tampering with a fifth of the texts.

    Tampering lower-cases the ASCII letters of a text, so texts without capitals still verify.
    """
    docs = table(spark, data_dir, "documents")
    leaf = lambda text: merkle.digest(*[merkle.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], merkle.field(text))
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(lowered)).otherwise(leaf(F.col("text")))
    proofs = merkle.write_manifest(docs, run_folder(spark, "manifest"), leaf(F.col("text")), ["doc_id", tampered.alias("seen")])
    return proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
                         merkle.fold(F.col("row.seen"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def minhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document by colliding MinHash signatures; the smallest id stays."""
    groups = minhash_join.near_groups(table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector among all vectors.

    The label of every seventh vector is moved to the next of the ten classes first.
    """
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors, F.col("id") % 50 == 0, label=label)
