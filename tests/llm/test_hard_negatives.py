"""Hard negatives against all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank int"


def _vectors(n, width, seed):
    """Random vectors with ties, repeated vectors, nulls, odd components and short ones."""
    draw = random.Random(seed)
    rows = [(i, [draw.choice([0.0, 0.25, -0.5, draw.gauss(0, 0.3)]) for _ in range(width)], draw.randrange(4), 5, 5) for i in range(n)]
    rows += [(n + i, rows[i][1], draw.randrange(4), 5, 5) for i in range(0, 60, 2)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [], [0.5], [0.5] * (width + 3)]
    rows += [(2 * n + i, v, 1, 5, 5) for i, v in enumerate(odd)]
    return rows + [(3 * n, rows[3][1], None, 5, 5)]


def _all_pairs(rows):
    sound = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, label, *_ in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in sound)
    ids, labels = np.array([r[0] for r in sound]), np.array([r[1] for r in sound])
    matrix = np.stack([np.pad(v, (0, width - len(v))) for _, _, v in sound])
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (matrix @ matrix[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            far = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            found += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(far, 1)]
    return sorted(tuple(map(int, r)) for r in found)


@pytest.mark.parametrize("group", [4096, 7])
def test_equals_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    rows = _vectors(300, 12, 3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows)


def test_candidates_leave_early():
    """The bounds drop rows before all dimensions are read, and never one that is wanted."""
    draw = np.random.default_rng(1)
    lines = draw.integers(-50, 50, (40, 500)).astype(float)
    anchor = draw.integers(-50, 50, 40) * np.linspace(3, 0, 40) ** 3
    block = hard_negatives._Block(np.arange(500), lines)
    chosen, scores = block.scores(anchor, np.arange(500), -np.inf, np.inf, 5)
    exact = anchor @ lines
    assert np.allclose(scores, exact[chosen]) and set(np.argsort(-exact)[:5]) <= set(chosen) and len(chosen) < 100


def test_no_anchor_and_no_row(spark):
    table = spark.createDataFrame(_vectors(60, 3, 1), SCHEMA)
    assert hard_negatives.mine(table, F.col("id") < 0).count() == 0
    assert hard_negatives.mine(table.where("false"), F.col("id") % 10 == 0).count() == 0
