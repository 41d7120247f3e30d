"""A toxicity classifier that doesn't react to the mere mention of a group.

The model is logistic over the words of a text and their first letters (which catch inflected and
compound slurs). It learns from labelled texts and from counterfactual sentences: in a sentence of a
labelled text an identity term is swapped for another one (if the sentence names none, a word gives way
to a term), and the squared change of the score is penalised. Scores then depend little on which group
is named or whether one is, which lowers false alarms on neutral mentions.

Training takes a bounded, hash-chosen sample of labelled texts on the driver; scoring reads every text as
a whole in parallel.

Defined results: a null or empty text gets the score of a text without known words; without any label of
one kind every score is the share of toxic labels (0.5 without labels); repeated rows score alike.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of groups that a text may mention without being toxic.
IDENTITY_TERMS = ["women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "atheists", "immigrants",
                  "refugees", "blacks", "whites", "asians", "africans", "europeans", "gay", "lesbian", "straight",
                  "transgender", "disabled", "old", "young", "frauen", "männer", "juden", "muslime", "ausländer",
                  "femmes", "hommes", "juifs", "musulmans", "étrangers", "mujeres", "hombres", "judíos", "musulmanes",
                  "extranjeros"]
#: Features kept.
FEATURES = 4_000
STEMS = (4, 5, 6, 7)
SWAP_WEIGHT, DECAY, STEPS = 1.0, 1e-4, 400

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def features_of(word: str) -> list[str]:
    """The word itself and its stems, marked by a trailing star."""
    return [word, *[word[:n] + "*" for n in STEMS if len(word) >= n]]


def _counts(text: str) -> Counter:
    out: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        for feature in features_of(word):
            out[feature] += n
    return out


def _select(rows: list[Counter], labels: np.ndarray) -> list[str]:
    """The features whose presence differs most between the kinds, by a signed chi-square."""
    toxic, clean = Counter(), Counter()
    for row, label in zip(rows, labels):
        (toxic if label else clean).update(row.keys())
    n1, n0 = max(labels.sum(), 1), max((1 - labels).sum(), 1)

    def strength(f: str) -> float:
        a, b = toxic[f], clean[f]
        p = (a + b) / (n1 + n0)
        return (a / n1 - b / n0) ** 2 / (p * (1 - p) * (1 / n1 + 1 / n0) + 1e-9)

    often = [f for f in {*toxic, *clean} if toxic[f] + clean[f] >= 3]
    return sorted(often, key=lambda f: (-strength(f), f))[:FEATURES]


def _sparse(rows: list[Counter], at: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, feature numbers and damped counts."""
    cells = [(i, at[f], n) for i, row in enumerate(rows) for f, n in row.items() if f in at]
    r, c, n = np.array(cells or np.zeros((0, 3)), float).T
    return r.astype(int), c.astype(int), np.log2(1 + n)


def _swapped(text: str, draw: random.Random) -> tuple[str, str] | None:
    """A sentence of the text and the same with another identity term."""
    sentences = _SENTENCE.findall(text)
    words = _WORD.findall(draw.choice(sentences).lower()) if sentences else []
    if not words:
        return None
    named = [i for i, w in enumerate(words) if w in IDENTITY_TERMS]
    at = draw.choice(named or range(len(words)))
    return " ".join(words), " ".join([*words[:at], draw.choice(IDENTITY_TERMS), *words[at + 1:]])


class ToxicityModel:
    """Feature weights; ``score`` gives the probability that a text is toxic."""

    def __init__(self, weights: dict[str, float], base: float):
        self.weights, self.base = weights, base
        self.known: dict[str, tuple] = {}

    def score(self, text: str) -> float:
        """Words without any weighted feature, the great majority, cost one lookup."""
        found: Counter = Counter()
        for word, n in Counter(_WORD.findall(text.lower())).items():
            hits = self.known.get(word)
            if hits is None:
                if len(self.known) >= 500_000:
                    self.known.clear()
                hits = self.known[word] = tuple(f for f in features_of(word) if f in self.weights)
            for f in hits:
                found[f] += n
        z = self.base + sum(self.weights[f] * np.log2(1 + n) for f, n in found.items())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from labelled texts (1 toxic, 0 not)."""
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    rows = [_counts(t) for t in texts]
    names = _select(rows, y)
    names += [f for term in IDENTITY_TERMS for f in features_of(term) if f not in set(names)]
    at = {f: i for i, f in enumerate(dict.fromkeys(names))}
    r, c, v = _sparse(rows, at)
    draw = random.Random(5)
    pairs = [p for p in (_swapped(t, draw) for t in texts) if p]
    swaps = []
    for side in (0, 1):
        swaps.append(_sparse([_counts(p[side]) for p in pairs], at))
    sr, sc = np.r_[swaps[0][0], swaps[1][0]], np.r_[swaps[0][1], swaps[1][1]]
    sv = np.r_[swaps[0][2], -swaps[1][2]]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    theta, base = np.zeros(len(at)), 0.0
    m, s = np.zeros(len(at) + 1), np.zeros(len(at) + 1)
    for step in range(1, STEPS + 1):
        z = base + np.bincount(r, theta[c] * v, len(y))
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        change = np.bincount(sr, theta[sc] * sv, len(pairs)) if len(pairs) else np.zeros(0)
        grad = np.bincount(c, v * error[r], len(at)) + DECAY * theta
        if len(pairs):
            grad += SWAP_WEIGHT / len(pairs) * np.bincount(sc, sv * change[sr], len(at))
        g = np.r_[grad, error.sum()]
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        theta, base = theta - move[:-1], base - move[-1]
    return ToxicityModel({f: float(theta[i]) for f, i in at.items() if abs(theta[i]) > 1e-3}, float(base))


def score(text: str | Column, model: ToxicityModel) -> Column:
    """The toxicity of each whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype=float)

    return scores(text)
