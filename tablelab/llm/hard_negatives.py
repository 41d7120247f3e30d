"""Hard negatives for contrastive training, by a branch-and-bound scan of vertical vectors.

For every anchor its nearest rows of the same label are positives; for each of them the nearest rows of
other labels whose score lies in a window below the positive's are hard negatives. Scores are exact inner
products of integer vectors.

Rows stay where they are: each Arrow batch becomes a matrix with one line per dimension. An anchor reads
the lines in the order of its own largest components and adds up partial scores. The lowest and highest
value of each unread line bound what a candidate can still gain or lose, so candidates that can't reach
the best rows found so far, or the window, leave the bitmap early; exact scores remain for the rest.
Every task reports its best few rows for each anchor and these are merged. Anchors are sent out in groups
of a fixed size, with one pass over the rows for each group, however many there are.

Defined results: rows with a null label, a null vector or a component that is null or not finite take no
part; a component that only one of two vectors has counts as 0 in the other; equal scores are ordered by id,
a null id first; rows that share an id are rows of their own, but never partners of an anchor with that id.
Scores are exact below 2^53.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.llm.common import saved
from tablelab.session import run_folder

#: Anchors that are sent to all tasks at once.
GROUP = 4_096
#: Shares of the dimensions after which candidates are judged again.
STOPS = (0.4, 0.6, 0.75, 0.87, 1.0)
SCALE = 256

_FOUND = "no long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(rows: DataFrame, id_col: str, label: Column, vector_col: str) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.select(F.col(id_col).cast("long").alias("id"), label.cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("label").isNotNull() & finite)


def _lines(vectors: pa.Array, width: int) -> np.ndarray:
    """The integer vectors with one line per dimension, ``width`` lines."""
    ends = vectors.offsets.to_numpy()
    flat = np.floor(SCALE * vectors.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]])
    sizes = np.diff(ends)
    if (sizes == width).all():
        return np.ascontiguousarray(flat.reshape(-1, width).T)
    out, rows = np.zeros((width, len(sizes))), np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], sizes)
    out[places[places < width], rows[places < width]] = flat[places < width]
    return out


class _Block:
    """A batch of rows by dimension, with the range of every dimension."""

    def __init__(self, ids: np.ndarray, lines: np.ndarray):
        self.ids, self.lines = ids, lines
        self.low, self.high = (lines.min(1), lines.max(1)) if len(ids) else (np.zeros(len(lines)),) * 2

    def scores(self, anchor: np.ndarray, chosen: np.ndarray, least: float, most: float, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows among ``chosen`` with a score from ``least`` to ``most``, and the scores.

        With ``best`` above 0, rows that can't be among the ``best`` highest may be left out.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        ends = weights * self.low[order], weights * self.high[order]
        rest_low = np.r_[np.cumsum(np.minimum(*ends)[::-1])[::-1], 0.0]
        rest_high = np.r_[np.cumsum(np.maximum(*ends)[::-1])[::-1], 0.0]
        partial, start = np.zeros(len(chosen)), 0
        for stop in [round(s * len(order)) for s in STOPS]:
            read = order[start:stop]
            lines = self.lines[read] if len(chosen) == len(self.ids) else self.lines[np.ix_(read, chosen)]
            partial = partial + weights[start:stop] @ lines
            start = stop
            if best and len(partial) > best:
                least = max(least, np.partition(partial, -best)[-best] + rest_low[stop])
            alive = (partial + rest_high[stop] >= least) & (partial + rest_low[stop] <= most)
            if not alive.all():
                chosen, partial = chosen[alive], partial[alive]
        return chosen, partial


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` rows with the highest scores, then the smallest ids."""
    if len(scores) > n:
        near = scores >= np.partition(scores, -n)[-n]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:n]
    return ids[order], scores[order]


def _scan(rows: DataFrame, anchors: list, windows: dict[int, list[tuple[int, float, float]]] | None, n: int) -> DataFrame:
    """Each task's best ``n`` rows (no, part, id, score) for every anchor.

    Without ``windows`` rows of the anchor's label are sought; else rows of other labels for every
    window (part, least, most) of the anchor.
    """
    width = max(len(a["vector"]) for a in anchors)
    matrix = np.zeros((len(anchors), width))
    for i, a in enumerate(anchors):
        matrix[i, :len(a["vector"])] = np.floor(SCALE * np.array(a["vector"], np.float64))
    sent = rows.sparkSession.sparkContext.broadcast(
        ([(a["no"], a["id"], a["label"]) for a in anchors], matrix, windows))  # GROUP anchors at most
    none = np.zeros(0, np.int64), np.zeros(0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, spans = sent.value
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids = batch["id"].fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            lines, labels = _lines(batch["vector"], width), np.array(batch["label"].to_pylist(), object)
            whole = _Block(ids, lines)
            by_label = {x: _Block(ids[labels == x], lines[:, labels == x]) for x in set(labels)} if spans is None else {}
            others = {x: np.flatnonzero(labels != x) for x in {label for _, _, label in names}} if spans is not None else {}
            for (no, own, label), anchor in zip(names, vectors):
                own = -(1 << 63) if own is None else own
                if spans is None:
                    block = by_label.get(label)
                    if block is None:
                        continue
                    kept = found.get((no, 0), none)
                    least = kept[1][-1] if len(kept[1]) == n else -np.inf
                    chosen, scores = block.scores(anchor, np.flatnonzero(block.ids != own), least, np.inf, n)
                    wanted = [(0, least, np.inf)]
                elif spans.get(no):
                    block, wanted = whole, []
                    for part, least, most in spans[no]:
                        kept = found.get((no, part), none)
                        wanted.append((part, max(least, kept[1][-1]) if len(kept[1]) == n else least, most))
                    chosen, scores = block.scores(anchor, others[label], min(w[1] for w in wanted), max(w[2] for w in wanted), 0)
                    apart = block.ids[chosen] != own
                    chosen, scores = chosen[apart], scores[apart]
                else:
                    continue
                for part, least, most in wanted:
                    inside = (scores >= least) & (scores <= most)
                    if inside.any():
                        kept = found.get((no, part), none)
                        found[no, part] = _first(np.r_[kept[0], block.ids[chosen[inside]]], np.r_[kept[1], scores[inside]], n)
        if found:
            sizes = [len(i) for i, _ in found.values()]
            ids = np.concatenate([i for i, _ in found.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([k[0] for k in found], sizes), pa.int64()), pa.array(np.repeat([k[1] for k in found], sizes), pa.int32()),
                 pa.array(ids, pa.int64(), mask=ids == -(1 << 63)), pa.array(np.concatenate([s for _, s in found.values()]).astype(np.int64))],
                ["no", "part", "id", "score"])

    best = Window.partitionBy("no", "part").orderBy(F.col("score").desc(), "id")
    return (rows.mapInArrow(scan, "no long, part int, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n))


def _mine_group(rows: DataFrame, anchors: list, positives: int, negatives: int, least: tuple[int, int], most: tuple[int, int]) -> DataFrame:
    """The hard negatives of ``anchors``, with the anchor's number ``no``."""
    near = saved(_scan(rows, anchors, None, positives), "positives")
    windows: dict[int, list[tuple[int, float, float]]] = {}
    for r in near.collect():  # GROUP * positives rows at most
        low, high = -(-r["score"] * least[0] // least[1]), r["score"] * most[0] // most[1]
        if low <= high:
            windows.setdefault(r["no"], []).append((r["rank"], low, high))
    far = _scan(rows, anchors, windows, negatives)
    return far.select("no", "part", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near.select("no", F.col("rank").alias("part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["no", "part"]).select([c.split()[0] for c in _FOUND.split(", ")])


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: Column | None = None, vector_col: str = "embedding",
         positives: int = 5, negatives: int = 3, least: tuple[int, int] = (50, 100), most: tuple[int, int] = (95, 100)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of all hard negatives.

    ``is_anchor`` is a condition on ``id``. Vectors are multiplied by ``SCALE`` and rounded down. The window
    of a positive reaches from ``least`` to ``most`` of its score, both given as fractions.
    """
    rows = saved(usable(rows, id_col, F.col("label") if label is None else label, vector_col), "vectors")
    anchors = saved(row_numbers(rows.where(is_anchor), [], ["id"], "no"), "anchors")
    folder = run_folder(rows.sparkSession, "hard_negatives")
    for first in range(0, anchors.count(), GROUP):
        group = anchors.where((F.col("no") > first) & (F.col("no") <= first + GROUP)).collect()
        found = _mine_group(rows, group, positives, negatives, least, most)
        found.write.parquet(os.path.join(folder, f"first={first}"))
    found = rows.sparkSession.read.schema(_FOUND).parquet(folder) if anchors.count() else rows.sparkSession.createDataFrame([], _FOUND)
    return found.join(anchors.select("no", F.col("id").alias("anchor_id")), "no").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
