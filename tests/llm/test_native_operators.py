"""Deduplication, mixing, quality rules and shards against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from tablelab.llm import exact_dedup, quality_rules, sharding, source_mix
from tablelab.llm.common import saved
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_digest_index_keeps_the_longest_then_lowest(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    groups = defaultdict(list)
    for row in documents():
        groups["".join(WORD.findall(row[1] or ""))].append((-len(row[1] or ""), row[0]))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for _, i in g}
    got = index.add(docs).collect()
    assert len(got) == len(documents())
    assert all((r["keep_id"], r["group_size"], bytes(r["digest"])) == want[r["id"]] for r in got)
    assert sum(r["kept"] for r in got) == len(groups) == index.rows().count()
    later = index.add(spark.createDataFrame([(900, "one"), (901, "new text")], "doc_id long, text string")).collect()
    assert {(r["id"], r["kept"]) for r in later} == {(900, False), (901, True)}


def test_drop_copies_returns_whole_rows_once(spark, docs, tmp_path):
    left = exact_dedup.drop_copies(exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4), docs)
    assert left.columns == docs.columns
    texts = ["".join(WORD.findall(r["text"] or "")) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({"".join(WORD.findall(r[1] or "")) for r in documents()})


def test_mix_meets_targets(docs):
    sized = saved(docs.select(F.col("doc_id").alias("id"), "source", source_mix.word_count("text").alias("size")), "sized")
    plan = source_mix.plan_mix(sized)
    rows = source_mix.with_copies(sized, plan).collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in documents()}
    assert all(r["size"] == sizes[r["id"]] and 0 <= r["mix_copies"] <= 3 for r in rows)
    total, taken = sum(r["size"] for r in rows), Counter()
    for r in rows:
        taken[r["source"]] += r["size"] * r["mix_copies"]
    targets = {p["source"]: p for p in plan.collect()}
    assert sum(p["target"] for p in targets.values()) == pytest.approx(total)
    assert all(p["target"] <= 3 * p["source_size"] + 1e-6 for p in targets.values())
    largest = max(sizes.values())
    assert all(abs(taken[s] - p["target"]) <= largest for s, p in targets.items())
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["mix_copies"] for r in rows)


def test_measures_equal_plain_counts(docs):
    for r in quality_rules.measure(docs, "text", ["text"]).collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_binomial_tail_and_certified_cutoffs(spark):
    for k, n in ((0, 50), (3, 200), (9, 400)):
        exact = sum(comb(n, j) * 0.05 ** j * 0.95 ** (n - j) for j in range(k + 1))
        row = spark.range(1).select(quality_rules.binomial_cdf(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.05)).first()
        assert row[0] == pytest.approx(exact)
    shares = {r: 0.0 for r in quality_rules.RULES}
    rows = [{"stratum": "=en", "quality": 1, "base_failed": False, **shares} for _ in range(3000)]
    rows += [{"stratum": "=en", "quality": 0, "base_failed": False, **shares, "symbol_share": 0.35} for _ in range(40)]
    rows += [{"stratum": "=de", "quality": 1, "base_failed": False, **shares} for _ in range(20)]
    found = {r["stratum"]: r for r in quality_rules.fit_cutoffs(spark.createDataFrame(rows)).collect()}
    assert found["=en"]["symbol_share"] == 0.3  # the loosest that catches the bad ones
    assert found["=de"]["symbol_share"] is None  # too few labels to certify anything


def test_shards_hold_sources_in_proportion(docs):
    placed = sharding.interleave(saved(docs.select("doc_id", "source"), "rows"), ["doc_id"], shards=4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(documents()) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r["source"] for r in placed).items():
        parts = Counter(r["shard"] for r in placed if r["source"] == source)
        assert max(parts.values()) - min(parts[s] for s in range(4)) <= 3


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert exact_dedup.drop_copies(exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4), none).count() == 0
    assert source_mix.mix_documents(none).count() == 0
    assert sharding.interleave(saved(none, "rows"), ["doc_id"]).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.keep_good(none, labels).count() == 0
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
