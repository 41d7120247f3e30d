"""Shared k-means passes, cell silhouettes, the elbow and the record of a clustering run."""

import numpy as np
import pytest
from tablelab.operators.run_log import claim_block


def _exact_silhouette(points, label):
    far = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    scores = []
    for i, c in enumerate(label):
        means = {d: far[i, label == d].sum() / max((label == d).sum() - (d == c), 1) for d in set(label)}
        own, other = means.pop(c), min(means.values())
        scores.append((other - own) / max(own, other) if (label == c).sum() > 1 else 0.0)
    return np.mean(scores)


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(3)
    return np.vstack([draw.normal(c, 0.6, (n, 3)) for c, n in (([0, 0, 0], 900), ([4, 0, 0], 400), ([0, 5, 1], 300), ([9, 9, 9], 1))])


def test_claimed_blocks_differ(spark):
    first, second = claim_block(spark, "test", 7), claim_block(spark, "test", 7)
    assert second >= first + (1 << 32) and first > 7
