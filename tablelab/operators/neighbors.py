"""Nearest neighbours of any number of rows.

The exact search compares every query row with a set of reference rows that each task holds as a matrix.
That set is bounded by a documented size: all labelled rows while they fit, else an even sample of them,
so the time grows linearly with the queries. The approximate search has no such bound: it
compares queries with the points of the same region, and regions get smaller as points get more.

Ties on distance go to the smaller ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablelab.functions.hashing import seeded_uniform

#: Labelled rows that a neighbour model holds at most, give or take the chance of the sample.
REFERENCE_ROWS = 100_000
#: Distances computed at a time.
BLOCK = 2_000_000
#: Points of a cell, the unit of an exact search.
CELL = 256
#: Points of a region, the unit of an approximate search.
REGION = 8_000


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def reference_sample(points: DataFrame, ids: Sequence[str], most: int = REFERENCE_ROWS, seed: int = 42) -> DataFrame:
    """All of ``points`` if there are at most ``most``, else about that many, chosen by a hash of their ids."""
    n = points.count()
    return points if n <= most else points.where(seeded_uniform(seed, ids) < most / n)


def reference_rows(points: DataFrame, ids: Sequence[str], feat: str, value: str, *more: str) -> pd.DataFrame:
    """Bounded reference rows in id order: ``key`` (a hash of the ids), ``feat``, ``value`` and more columns."""
    rows = points.select(*ids, *dict.fromkeys([feat, value, *more]), F.xxhash64(*ids).alias("key")).toPandas()
    return rows.sort_values(list(ids), na_position="first", ignore_index=True)


def nearest(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k nearest points of every query, nearest first, ties to the earlier point."""
    k = min(k, len(points))
    out = np.zeros((len(queries), k), int)
    if k == 0:
        return out
    lengths, step = (points ** 2).sum(1), max(1, BLOCK // len(points))
    for i in range(0, len(queries), step):
        part = queries[i:i + step]
        rough = lengths - 2 * part @ points.T  # the squared distance less the query's own length
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1]
        limit += 1e-10 * (1 + np.abs(limit) + (part ** 2).sum(1))
        row, at = np.nonzero(rough <= limit[:, None])
        order = np.lexsort((at, ((part[row] - points[at]) ** 2).sum(1), row))
        first = np.searchsorted(row, np.arange(len(part)))
        out[i:i + step] = at[order][first[:, None] + np.arange(k)]
    return out


@dataclass
class Cells:
    """Points halved again and again along their widest axis, and the box around those of every last cell."""
    points: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    members: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray


def cells(points: np.ndarray, size: int = CELL) -> Cells:
    """Cells of about ``size`` points."""
    parts, axes, cuts = [np.arange(len(points))], [], []
    while len(parts[0]) > size:
        halves = []
        for part in parts:
            inside = points[part]
            axis = int(inside.std(0).argmax())
            order, middle = np.argsort(inside[:, axis], kind="stable"), len(part) // 2
            axes.append(axis)
            cuts.append(inside[order[middle], axis])
            halves += [part[order[:middle]], part[order[middle:]]]
        parts = halves
    return Cells(points, np.array(axes, int), np.array(cuts), parts, np.array([points[p].min(0) for p in parts]),
                 np.array([points[p].max(0) for p in parts]))


def nearest_in(held: Cells, queries: np.ndarray, k: int) -> np.ndarray:
    """The same rows as ``nearest``, found without the cells that are further away than k known points."""
    if min(len(p) for p in held.members) <= k or len(held.members) == 1:
        return nearest(held.points, queries, k)
    at = np.zeros(len(queries), int)
    for _ in range(len(held.members).bit_length() - 1):
        at = 2 * at + 1 + (queries[np.arange(len(queries)), held.axes[at]] >= held.cuts[at])
    at -= len(held.members) - 1
    out, order = np.zeros((len(queries), k), int), np.argsort(at, kind="stable")

    def search(rows: np.ndarray, near_cells: np.ndarray) -> np.ndarray:
        """The k nearest points of some cells; their order decides between points equally far."""
        near = np.sort(np.concatenate([held.members[c] for c in near_cells]))
        return near[nearest(held.points[near], queries[rows], k)]

    for rows in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
        x = queries[rows]
        gap = (np.maximum(np.maximum(held.low - x[:, None], x[:, None] - held.high), 0.0) ** 2).sum(2)
        # The nearest points of a few close cells limit how far away another cell can matter.
        kth = held.points[search(rows, np.argsort(gap.sum(0), kind="stable")[:8])[:, -1]]
        limit = ((x - kth) ** 2).sum(1)
        needed = gap <= (limit + 1e-9 * (1 + limit + (x ** 2).sum(1)))[:, None]
        many = needed.sum(1)
        # Queries with far neighbours look into more cells, which the others needn't.
        by_count = np.argsort(many, kind="stable")
        for part in np.split(by_count, np.searchsorted(many[by_count], 4 * 2 ** np.arange(12), "right")):
            if len(part):
                out[rows[part]] = search(rows[part], np.flatnonzero(needed[part].any(0)))
    return out


def neighbour_values(spark: SparkSession, rows: pd.DataFrame, feat: str, value: str, kind: str, k: int,
                     others: bool = False) -> Callable[..., Column]:
    """A function of a feature column that returns the ``value`` of the k nearest ``rows``, nearest first.

    ``kind`` is the SQL type of a value. With ``others`` the function also takes the hash of the query's
    ids (see ``reference_rows``), and a row is no neighbour of itself.
    """
    points = np.array(rows[feat].tolist(), float)
    held = spark.sparkContext.broadcast((cells(points), rows[value].to_numpy(), rows["key"].to_numpy()))

    @pandas_udf(f"array<{kind}>")
    def found(features: pd.Series, keys: pd.Series) -> pd.Series:
        found_in, values, own = held.value
        if not len(features) or not len(values):
            return pd.Series([[]] * len(features), dtype=object)
        at = nearest_in(found_in, np.array(features.tolist(), float), k + others)
        if not others:
            return pd.Series([list(values[row]) for row in at])
        return pd.Series([list(values[row[own[row] != key][:k]]) for row, key in zip(at, keys)])

    return lambda features, key=F.lit(0).cast("long"): found(features, key)


def distance_sums(spark: SparkSession, rows: pd.DataFrame) -> Callable[[Column, Column], Column]:
    """A function of features and id hash: the sum of distances to the rows of each cluster, then their counts.

    ``rows`` has ``x``, ``key`` (a hash of the ids) and ``cluster``, by which it is sorted. A row isn't compared
    with itself.
    """
    points = np.array(rows["x"].tolist(), float).reshape(len(rows), -1)
    starts = np.flatnonzero(~rows["cluster"].duplicated().to_numpy())
    order = np.argsort(rows["key"].to_numpy(), kind="stable")
    held = spark.sparkContext.broadcast((points, starts, rows["key"].to_numpy()[order], order))

    @pandas_udf("array<double>")
    def found(features: pd.Series, keys: pd.Series) -> pd.Series:
        points, starts, own, order = held.value
        if not len(features) or not len(points):
            return pd.Series([[]] * len(features), dtype=object)
        x = np.array(features.tolist(), float)
        # One product gives |x|² + |y|² − 2xy for all pairs of a block.
        left = np.column_stack([x, (x ** 2).sum(1), np.ones(len(x))])
        right = np.column_stack([-2 * points, np.ones(len(points)), (points ** 2).sum(1)]).T.copy()
        counts = np.diff([*starts, len(points)]).astype(float)
        out = np.hstack([np.zeros((len(x), len(starts))), np.tile(counts, (len(x), 1))])
        step = max(1, BLOCK // 8 // len(points))
        first, last = np.searchsorted(own, keys, "left"), np.searchsorted(own, keys, "right")
        for i in range(0, len(x), step):
            far = left[i:i + step] @ right
            np.sqrt(np.maximum(far, 0.0, out=far), out=far)
            for q in np.flatnonzero(last[i:i + step] > first[i:i + step]):
                same = order[first[i + q]:last[i + q]]
                far[q, same] = 0.0
                out[i + q, len(starts):] -= np.bincount(np.searchsorted(starts, same, "right") - 1, minlength=len(starts))
            out[i:i + step, :len(starts)] = np.add.reduceat(far, starts, axis=1)
        return pd.Series(list(out))

    return found


def vote(labels: Column, k: int) -> Column:
    """The most frequent of the first k labels; ties go to the smallest label."""
    first = F.slice(labels, 1, k)

    def counted(label: Column) -> Column:
        return F.struct((-F.size(F.filter(first, lambda other: other == label))).alias("less"), label.alias("label"))

    return F.array_min(F.transform(F.array_distinct(first), counted))["label"]


@dataclass
class Regions:
    """A space cut in two again and again; node i is cut at ``cuts[i]`` of axis ``axes[i]``, or whole if that is -1."""
    axes: np.ndarray
    cuts: np.ndarray
    below: np.ndarray
    above: np.ndarray

    def holding(self, x: np.ndarray, margin: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the regions they are in, or no further from than ``margin`` along an axis."""
        rows, at, found = np.arange(len(x)), np.zeros(len(x), int), []
        while len(rows):
            whole = self.axes[at] < 0
            found.append((rows[whole], at[whole]))
            rows, at = rows[~whole], at[~whole]
            gap = x[rows, self.axes[at]] - self.cuts[at]
            low, high = (gap < 0) | (gap < margin), gap >= -margin
            rows, at = np.concatenate([rows[low], rows[high]]), np.concatenate([self.below[at[low]], self.above[at[high]]])
        return tuple(np.concatenate(part).astype(int) for part in zip(*found)) if found else (rows, at)


def regions(sample: np.ndarray, size: int) -> Regions:
    """Regions with at most ``size`` different points of the sample."""
    nodes, parts = [], [sample]
    for part in parts:  # grows while it is read
        spread = np.ptp(part, axis=0) if len(part) > size else np.zeros(1)
        if not spread.any():
            nodes.append((-1, 0.0, 0, 0))
            continue
        axis = int(np.where(spread > 0, part.std(0), -1.0).argmax())
        values = part[:, axis]
        cut = np.partition(values, len(values) // 2)[len(values) // 2]
        if cut == values.min():
            cut = values[values > cut].min()
        nodes.append((axis, cut, len(parts), len(parts) + 1))
        parts += [part[values < cut], part[values >= cut]]
    axes, cuts, below, above = zip(*nodes)
    return Regions(np.array(axes, int), np.array(cuts, float), np.array(below, int), np.array(above, int))


def approx_knn(queries: DataFrame, points: DataFrame, q_ids: Sequence[str], p_ids: Sequence[str], feat: str,
               k: int, value: str, size: int = REGION, seed: int = 42) -> DataFrame:
    """``q_ids`` and ``near``, the values of about the k nearest points, nearest first.

    The space is cut into regions of about ``size`` points each, however many there are. A query is compared with
    all points of its region, and of others that are closer than twice the typical distance of a k-th neighbour,
    so it only misses neighbours that are unusually far away. ``near`` is null where there is no point at all.
    The columns ``q_ids`` of every query are returned, also where they repeat.
    """
    n, spark, p_ids = points.count(), queries.sparkSession, list(p_ids)
    held = np.array([r[0] for r in reference_sample(points, p_ids, REFERENCE_ROWS, seed).select(feat).collect()], float)
    if not len(held):
        return queries.select(*q_ids, F.lit(None).cast(f"array<{points.schema[value].dataType.simpleString()}>").alias("near"))
    probes = held[:: max(1, len(held) // 500)]
    typical = float(np.median(np.sqrt(((probes - held[nearest(held, probes, k + 1)[:, -1]]) ** 2).sum(1))))
    margin = 2 * typical * (len(held) / n) ** (1 / held.shape[1])
    cut = spark.sparkContext.broadcast(regions(held, max(1, size * len(held) // n)))

    def placed(margin: float) -> Callable[[Column], Column]:
        @pandas_udf("array<long>")
        def found(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=object)
            rows, at = cut.value.holding(np.array(features.tolist(), float), margin)
            order = np.argsort(rows, kind="stable")
            return pd.Series(np.split(at[order], np.flatnonzero(np.diff(rows[order])) + 1))

        return found

    # Of points in one place only the first k can be neighbours; queries in one place have the same neighbours.
    first = Window.partitionBy("_x").orderBy(*p_ids)
    points = (points.select(*[F.col(c).alias(c) for c in p_ids], F.col(feat).alias("_x"), F.col(value).alias("_v"))
              .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k)
              .withColumn("_region", placed(0.0)(F.col("_x"))[0]))
    places = (queries.select(F.col(feat).alias("_q")).distinct()
              .withColumn("_region", F.explode(placed(margin)(F.col("_q")))))

    def search(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(there):
            return pd.DataFrame({"_q": [], "_d": [], "_p": [], "_v": []})
        there = there.sort_values(p_ids, na_position="first", ignore_index=True)
        x, held = np.array(wanted["_q"].tolist(), float), np.array(there["_x"].tolist(), float)
        at = nearest(held, x, k)
        far = ((x[:, None] - held[at]) ** 2).sum(2)
        return pd.DataFrame({"_q": wanted["_q"], "_d": list(far), "_p": list(at), "_v": list(there["_v"].to_numpy()[at])})

    kind = points.schema["_v"].dataType.simpleString()
    met = places.groupBy("_region").cogroup(points.groupBy("_region")).applyInPandas(
        search, f"_q array<double>, _d array<double>, _p array<long>, _v array<{kind}>")
    entries = F.flatten(F.collect_list(F.arrays_zip("_d", "_p", "_v")))
    near = met.groupBy("_q").agg(F.slice(F.sort_array(entries), 1, k)["_v"].alias("near"))
    return queries.select(*dict.fromkeys([*q_ids, feat])).join(near, F.col(feat) == F.col("_q"), "left").select(*q_ids, "near")
