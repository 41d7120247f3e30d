"""A byte-level convolutional network that rates text quality.

A text's UTF-8 bytes are cut into half-overlapping chunks that cover all of it. Learned filters four
bytes wide slide over every chunk, each filter keeps its highest response there, a small hidden layer
turns the responses into the chunk's evidence, and the mean evidence of all chunks gives one probability.
Everything is numpy; as the first layer sees single bytes, its products are table lookups.

Training takes a bounded, hash-chosen sample of labelled texts on the driver; scoring reads every text as
a whole in parallel.

Defined results: a null or empty text is one chunk of padding and gets a score too; without any label of
one kind every score is the share of good labels (0.5 without labels); repeated rows score alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Filters, their width, bytes of half a chunk, hidden units, and the byte that fills the last chunk.
FILTERS, WIDTH, HALF, HIDDEN, PAD = 16, 4, 128, 12, 0xFF
#: Chunks of a text that one training step looks at, texts in a step, and passes over the sample.
LOOK, BATCH, PASSES = 6, 64, 14
#: Bytes scored at a time.
BLOCK = 1 << 17


def padded(text: str) -> np.ndarray:
    """The bytes of a text, filled up to whole half chunks, two at least."""
    raw = text.encode()
    size = max(2, -(-len(raw) // HALF)) * HALF
    return np.frombuffer(raw.ljust(size, bytes([PAD])), np.uint8)


class QualityNet:
    """The weights: ``filters`` (width, byte, filter), hidden layer and output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.hidden = draw.normal(0, 0.4, (FILTERS, HIDDEN)).astype(np.float32)
        self.shift = np.zeros(HIDDEN, np.float32)
        self.out = draw.normal(0, 0.4, HIDDEN).astype(np.float32)
        self.base = np.zeros(1, np.float32)
        self.fixed: float | None = None
        self.pairs: list[np.ndarray] = []

    def __getstate__(self):
        return self.__dict__ | {"pairs": []}  # the lookup tables are made again where they are used

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.shift, self.out, self.base]

    def _responses(self, data: np.ndarray, across: np.ndarray) -> np.ndarray:
        """The highest response of every filter in each half chunk.

        ``data`` goes on for ``WIDTH`` - 1 bytes, as filters may look past a half's end, but not where
        ``across`` says that a text ends.
        """
        if not self.pairs:
            first, second, third, fourth = self.filters
            self.pairs = [(a[:, None] + b[None]).reshape(1 << 16, FILTERS) for a, b in ((first, second), (third, fourth))]
        ahead = data.astype(np.uint16)
        two = (ahead[:-1] << 8) | ahead[1:]
        found = self.pairs[0].take(two[:-2], 0)
        found += self.pairs[1].take(two[2:], 0)
        found[across] = -np.inf
        return found.reshape(-1, HALF, FILTERS).max(1)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality for each text."""
        if self.fixed is not None:
            return np.full(len(texts), self.fixed)
        rows = [padded(t) for t in texts]
        halves = np.array([len(r) // HALF for r in rows])
        if not rows:
            return np.zeros(0)
        data = np.concatenate([*rows, np.full(WIDTH - 1, PAD, np.uint8)])
        across = np.zeros(len(data) - WIDTH + 1, bool)
        for k in range(1, WIDTH):
            across[np.cumsum(halves) * HALF - k] = True
        high = np.concatenate([self._responses(data[i:i + BLOCK + WIDTH - 1], across[i:i + BLOCK]) for i in range(0, len(across), BLOCK)])
        chunks = np.maximum(high[:-1], high[1:])  # each chunk is two neighbouring halves
        last = np.cumsum(halves) - 1
        own = np.ones(len(chunks), bool)
        own[last[:-1]] = False  # no chunk joins two texts
        evidence = np.maximum(chunks[own] @ self.hidden + self.shift, 0) @ self.out
        text_of = np.repeat(np.arange(len(texts)), halves - 1)
        z = np.bincount(text_of, evidence, len(texts)) / (halves - 1) + self.base[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _gradients(net: QualityNet, chunks: np.ndarray, owner: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss for chunks (n, 2 * HALF + WIDTH - 1) of the texts ``owner``."""
    length = 2 * HALF
    found = sum(net.filters[k][chunks[:, k:k + length]] for k in range(WIDTH))
    at = found.argmax(1)
    high = np.take_along_axis(found, at[:, None], 1)[:, 0]
    before = high @ net.hidden + net.shift
    active = np.maximum(before, 0)
    count = np.bincount(owner, minlength=len(y))
    z = np.bincount(owner, active @ net.out, len(y)) / count + net.base[0]
    error = (weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)).astype(np.float32)
    each = (error / count)[owner].astype(np.float32)
    back = (each[:, None] * net.out) * (before > 0)
    to_filters = back @ net.hidden.T
    filters = np.zeros_like(net.filters)
    for k in range(WIDTH):
        np.add.at(filters[k], (np.take_along_axis(chunks, at + k, 1), np.arange(FILTERS)), to_filters)
    return [filters, high.T @ back, back.sum(0), active.T @ each, np.array([error.sum()], np.float32)]


def fit(texts: list[str], labels: list[int], seed: int = 3) -> QualityNet:
    """Learn from labelled texts (1 good, 0 bad) by Adam steps over chunks drawn from each text."""
    net, y = QualityNet(seed), np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.fixed = float(y.mean()) if len(y) else 0.5
        return net
    draw = np.random.default_rng(seed)
    rows = [np.r_[padded(t), np.full(WIDTH - 1, PAD, np.uint8)] for t in texts]
    starts = [np.arange(0, len(r) - WIDTH + 1 - HALF, HALF) for r in rows]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    steps, step = PASSES * -(-len(texts) // BATCH), 0
    for _ in range(PASSES):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            batch, chunks, owner = order[i:i + BATCH], [], []
            for j, text in enumerate(batch):
                for s in draw.permutation(starts[text])[:LOOK]:
                    chunks.append(rows[text][s:s + 2 * HALF + WIDTH - 1])
                    owner.append(j)
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for p, g, m, v in zip(net.parameters(), _gradients(net, np.array(chunks), np.array(owner), y[batch], weight[batch] / len(batch)), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    net.pairs = []
    return net


def score(text: str | Column, net: QualityNet) -> Column:
    """The quality of each whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= 4 * BLOCK:
                out.append(net.score(block))
                block, size = [], 0
        if block:
            out.append(net.score(block))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return scores(text)
