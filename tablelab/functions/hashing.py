"""Seeded, partitioning-independent row hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """A 64-bit hash of the seed and the key columns; equal keys hash equally."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, cols: Sequence[str | Column]) -> Column:
    """A value in [0, 1) derived from the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
