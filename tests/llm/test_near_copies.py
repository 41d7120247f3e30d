"""The near-duplicate join against all pairs."""

import random

import numpy as np
import pytest

from tablelab.llm import minhash_join, ngram_join
from tablelab.llm.components import components
from tests.llm.rows import SCHEMA, documents


def _groups(rows, width=5):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    root = [r[0] for r in rows]
    for _ in rows:
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, root))


def _edited(edits=9999):
    draw = random.Random(8)
    rows = documents(60)
    base = " ".join(f"w{draw.randrange(500)}" for _ in range(150)).split()
    for i in range(60):  # edited copies of one text, some too far from it
        copy = list(base)
        for _ in range(draw.randrange(9)):
            copy[draw.randrange(150)] = f"edit{draw.randrange(edits)}"
        rows.append((1000 + i, " ".join(copy), "en", "a", 0, 0, 0))
    passage = " ".join(f"p{i}" for i in range(60))  # a passage in otherwise different texts
    rows += [(2000 + i, passage + " " + " ".join(f"q{draw.randrange(9999)}" for _ in range(draw.randrange(80))), "en", "b", 0, 0, 0) for i in range(40)]
    return rows


@pytest.mark.parametrize("join, width, edits", [(ngram_join, 5, 9999), (minhash_join, 4, 9999), (minhash_join, 4, 2)])
def test_equals_all_pairs(spark, join, width, edits):
    rows = _edited(edits)
    got = join.near_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == _groups(rows, width)


def test_one_of_each_group_stays(spark):
    rows = _edited()
    docs = spark.createDataFrame(rows, SCHEMA)
    stays = {r["doc_id"] for r in ngram_join.keep_one(docs).collect()}
    assert stays == {i for i, _, c in _groups(rows) if i == c}


@pytest.mark.parametrize("join", [ngram_join, minhash_join])
def test_empty_table(spark, join):
    assert join.near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_minima_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(2)
    agree = []
    for _ in range(300):
        found = draw.integers(0, 1 << 63, 200).astype(np.uint64)
        agree.append((minhash_join.signature(found[20:]) == minhash_join.signature(found[:180])).sum())
    assert abs(np.mean(agree) / minhash_join.MINIMA - 0.8) < 0.02 and min(agree) >= minhash_join.LEAST


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
