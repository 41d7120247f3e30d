"""The pipeline from documents to token ids on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


@pytest.fixture
def folder(spark, tmp_path):
    """Good texts, exact and near copies, repetitive junk and the odd rows of every operator."""
    draw = random.Random(6)
    text = lambda n: " ".join(f"Word{draw.randrange(4000)}" for _ in range(n))
    good = [text(120) for _ in range(60)]
    texts = good + good[:5] + [t + " end" for t in good[5:10]] + ["spam spam " * 40] * 5
    rows = documents(40) + [(1000 + i, t, "en", "ab"[i % 2], len(t), 7, 9) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], i % 2, 0) for i, r in enumerate(rows[:30])] + [(3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_one_of_each_good_text(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.where("doc_id >= 1000").select("doc_id").collect()})
    good = set(range(1000, 1060))
    assert kept[0] == good | set(range(1060, 1070))  # the junk has gone
    assert kept[1] == good | set(range(1065, 1070))  # of equal texts the smallest id stays
    assert kept[2] == good
    assert {r["mix_copies"] for r in docs.select("mix_copies").collect()} == {9}  # extra columns stay as they are


def test_run_gives_ids_that_decode(spark, folder):
    tokens = corpus_pipeline.run(spark, folder).collect()
    texts = {r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    assert tokens and all(r["decoded"] in texts and r["n_tokens"] > 0 for r in tokens)
