"""A minimal perfect hash index from keys to places in shard files.

Keys are dealt to buckets by hash. Each bucket holds one bit array per level: a key owns a bit if no
other key of its level falls on it, and keys that share a bit go on to the next level. The number of
bits set before a key's own bit is its slot, so n keys fill the slots 0 to n - 1 and a lookup takes a
few steps whatever the size. A fingerprint in each slot tells a key that was never stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys in a bucket on average.
BUCKET_KEYS = 2_000
LEVELS = 64
INDEX = "bucket long, sizes binary, bits binary, prints binary, shards binary, starts binary, counts binary"


def key_hashes(*key: str | Column) -> list[Column]:
    """Two independent 64-bit hashes of a key, whose parts may be null."""
    nulls = F.concat(*[F.col(k).isNull().cast("string") if isinstance(k, str) else k.isNull().cast("string") for k in key])
    return [F.xxhash64(F.lit(s), nulls, *key).alias(f"h{s}") for s in (1, 2)]


def _place(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = h1 + h2 * np.uint64(2 * level + 1)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def _prints(h2: np.ndarray) -> np.ndarray:
    return (h2 >> np.uint64(32)).astype(np.uint32)


def build_bits(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and the joined bit array for distinct keys."""
    sizes, bits = [], []
    while len(h1):
        if len(sizes) == LEVELS:
            raise ValueError("an index takes each key once")
        size = max(64, len(h1) * 3 // 2)
        at = _place(h1, h2, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = ~alone[at]
        h1, h2 = h1[left], h2[left]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(h1: np.ndarray, h2: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for keys that surely were not stored."""
    before, first = np.cumsum(bits) - 1, 0
    out = np.full(len(h1), -1, np.int64)
    for level, size in enumerate(sizes):
        at = first + _place(h1, h2, level, int(size))
        mine = (out < 0) & bits[at]
        out[mine] = before[at[mine]]
        first += int(size)
    return out


def _hashes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["h1"].to_numpy().astype(np.uint64), rows["h2"].to_numpy().astype(np.uint64)


def build_index(places: DataFrame, key: list[str], rows: int) -> DataFrame:
    """One row per bucket for a table of distinct keys with ``shard``, ``start`` and ``n_tokens``."""
    buckets = max(1, rows // BUCKET_KEYS)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = _hashes(group)
        sizes, bits = build_bits(h1, h2)
        order = np.argsort(slots(h1, h2, sizes, bits))
        return pd.DataFrame([{
            "bucket": group["bucket"].iloc[0], "sizes": sizes.tobytes(), "bits": np.packbits(bits).tobytes(),
            "prints": _prints(h2)[order].tobytes(), "shards": group["shard"].to_numpy(np.int32)[order].tobytes(),
            "starts": group["start"].to_numpy(np.int64)[order].tobytes(),
            "counts": group["n_tokens"].to_numpy(np.int64)[order].tobytes()}])

    hashed = places.select(*key_hashes(*key), "shard", "start", "n_tokens")
    return hashed.withColumn("bucket", F.pmod("h1", F.lit(buckets))).groupBy("bucket").applyInPandas(build, INDEX)


def look_up(keys: DataFrame, key: list[str], index: DataFrame, buckets: int) -> DataFrame:
    """``keys`` with ``shard``, ``start`` and ``n_tokens`` from the index; keys it lacks are left out."""
    found = keys.select(*key).schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")

    def find(group: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        out = group[key].copy()
        if entry.empty or group.empty:
            return out.iloc[:0].assign(shard=0, start=0, n_tokens=0)
        row = entry.iloc[0]
        h1, h2 = _hashes(group)
        sizes = np.frombuffer(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        slot = slots(h1, h2, sizes, bits)
        stored = (slot >= 0) & (np.frombuffer(row["prints"], np.uint32)[slot] == _prints(h2))
        for name, kind, column in (("shard", np.int32, "shards"), ("start", np.int64, "starts"), ("n_tokens", np.int64, "counts")):
            out[name] = np.frombuffer(row[column], kind)[slot]
        return out[stored]

    dealt = keys.select(*key, *key_hashes(*key)).withColumn("bucket", F.pmod("h1", F.lit(buckets)))
    return (dealt.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInPandas(find, f"{found}, shard int, start long, n_tokens long"))
