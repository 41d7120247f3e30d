"""Near-duplicate groups by an inverted join of MinHash signatures, confirmed on full shingle sets.

1. Every text becomes a set of hashed four-word shingles and a signature of 64 minima; the chance that two
   signatures agree in a coordinate is the Jaccard similarity of the sets. Rows with equal sets are one node.
2. Nodes are posted under each pair of a coordinate and its value. Two similar nodes collide in at least
   ``LEAST`` coordinates, and therefore in ``SHARED`` of the first 32, so a node without that many
   collisions there has no partner and leaves.
3. The coordinates of the others are ordered from rare to frequent. Similar nodes then meet ``SHARED`` times
   in the first 64 - ``LEAST`` + ``SHARED``; the more frequent lists behind them are skipped.
4. Collisions in these lists are counted. Each node first meets the most typical node of its lists;
   afterwards only nodes of different groups are paired, so a large group of near copies costs little. A
   node with too many shingles that no other text has can't reach any partner in its list and isn't paired,
   so edited copies that are all too far from each other cost little as well. Lists that still hold several
   groups are split by the rarest shingles of their nodes, one of which similar nodes must have in common.
5. Pairs whose whole signatures agree in ``LEAST`` coordinates are kept, and linked if their full sets have
   a similarity of 0.8 or more.

Two texts with a similarity of exactly 0.8 are missed with a probability of about 1 in 100,000; it falls
quickly for more similar ones. A link is never wrong, but for collisions of 64-bit hashes.

Words are maximal runs without ASCII white space, A-Z in lower case. Defined results: fewer than four words
count as one shingle; a null, empty or blank text has no shingles and no partner; rows with equal sets are
linked; repeated rows are returned one by one; a null id sorts before all others and is never a group's id;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.common import saved, whole
from tablelab.llm.components import components
from tablelab.llm.ngram_join import set_id, shingles

WORDS = 4
MINIMA, LEAST, SHARED = 64, 36, 4
FIRST = MINIMA - LEAST + SHARED

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 31, MINIMA).astype(np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, MINIMA).astype(np.uint32)[:, None]
_SETS = "id long, row long, n_shingles long, node long, minima array<int>"


def signature(found: np.ndarray) -> np.ndarray:
    """The minima of a non-empty shingle set under ``MINIMA`` random orders."""
    keys, low = (found >> np.uint64(32)).astype(np.uint32), None
    for first in range(0, len(keys), 4096):
        part = (keys[first:first + 4096] * _FACTORS + _SHIFTS).min(1)
        low = part if low is None else np.minimum(low, part)
    return low.astype(np.int32)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text and ``row``, which tells rows apart by both."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole(text_col).alias("text"))
    return rows.select("id", F.xxhash64("id", "text").alias("row"), "text")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """The set size, node (null for an empty set) and signature of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, minima = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), WORDS)
                sizes.append(len(found))
                nodes.append(set_id(found))
                minima.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(minima, pa.list_(pa.int32()))], [c.split()[0] for c in _SETS.split(", ")])

    return texts.mapInArrow(describe, _SETS)


def _posted(nodes: DataFrame, coordinates: int) -> DataFrame:
    """One row for each node and coordinate; ``token`` stands for the coordinate and its value."""
    posts = nodes.select("node", F.posexplode(F.slice("minima", 1, coordinates)).alias("at", "value"))
    return posts.select("node", (F.col("at") * F.lit(1 << 32) + F.col("value")).alias("token"))


def _colliding(posts: DataFrame) -> DataFrame:
    """The posts whose token another node has too, with the number of nodes that have it."""
    often = posts.groupBy("token").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    return posts.join(often, "token")


def rare_posts(nodes: DataFrame) -> DataFrame:
    """node and ``token``: the lists in which similar nodes meet."""
    met = _colliding(_posted(nodes, FIRST)).groupBy("node").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= SHARED)
    alive = saved(nodes.join(met.select("node"), "node").select("node", "minima"), "colliding")
    lists = _colliding(_posted(alive, MINIMA)).groupBy("node").agg(F.array_sort(F.collect_list(F.struct("often", "token"))).alias("lists"))
    shared = F.size("lists")
    # Coordinates that nobody shares come first in the order and have no list.
    return lists.where(shared >= LEAST).select(
        "node", F.explode(F.slice("lists", F.lit(1), shared - LEAST + SHARED)["token"]).alias("token"))


def _agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough and whose sizes allow a link."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("minima").alias(f"m_{x}"))
    same = F.aggregate(F.zip_with("m_a", "m_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x)
    sizes = 5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(sizes & (same >= LEAST)).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have a similarity of 0.8 or more."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(9 * common >= 4 * (F.size("s_a") + F.size("s_b"))).select("a", "b").distinct())


def _full_sets(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """node and ``shingles`` of the nodes ``chosen``, whose column ``row`` names one row of each."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), WORDS).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.join(chosen, "row").select("node", "text").mapInArrow(describe, "node long, shingles array<long>")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """node and ``own``: how many of its shingles no other node has."""
    owners = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("other"))
    return owners.where("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("own"))


def _reaches(partner: Column) -> Column:
    """Whether a node can be similar enough to a partner with that many shingles or more."""
    return 9 * (F.col("n") - F.col("own")) >= 4 * (F.col("n") + partner) - 1e-6


def _mixed(posts: DataFrame, keys: list[str]) -> DataFrame:
    """The posts in lists that hold several groups, with ``main``, the most frequent group of the list."""
    lists = posts.groupBy(*keys).agg(F.mode("root", deterministic=True).alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
    return posts.join(lists.where("low != high").select(*keys, "main"), keys)


def _rare_shingles(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, ``shingle`` and its ``place``, from 1: the rarest shingles of the nodes (node, root, n).

    The rarest shingle that two similar nodes of different groups have in common is among those of both: as
    many shingles as they must share can't start later in the order.
    """
    every = sets.join(nodes, "node").select("node", "root", "n", F.explode("shingles").alias("shingle"))
    lists = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"), F.min("n").alias("smallest"),
                                         (F.min("root") != F.max("root")).alias("mixed")).where("often > 1")
    shared = every.join(lists, "shingle").groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("often", "shingle", "smallest", "mixed"))).alias("shared"))
    placed = shared.select("node", "n", F.size("shared").alias("m"), F.posexplode("shared").alias("at", "one")).select("node", "n", "m", "at", "one.*")
    # Shingles that only this node has come first; they take places but are in no list.
    least = F.ceil(4 * (F.col("n") + F.greatest(F.col("smallest"), 0.8 * F.col("n"))) / 9 - 1e-6)
    place = F.col("at") + 1 + F.col("n") - F.col("m")
    return placed.where(F.col("mixed") & (place <= F.col("n") - least + 1)).select("node", "shingle", place.alias("place"))


def link_nodes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, root) of all nodes that have a partner; ``nodes`` is a saved table (node, row, n, minima)."""
    lists = saved(rare_posts(nodes), "lists")
    members = nodes.join(lists.select("node").distinct(), "node")
    sets = saved(_full_sets(texts, members.select("node", "row")), "full_sets")
    members = saved(members.join(_own_shingles(sets), "node", "left").fillna(0, ["own"]), "members")
    posts = saved(lists.join(members.select("node", "n", "own"), "node").where(_reaches(0.8 * F.col("n"))), "posts")
    typical = F.min(F.struct(F.col("own") / F.col("n"), F.col("node").alias("node")))["node"].alias("hub")
    hubs = posts.groupBy("token").agg(typical, F.count(F.lit(1)).alias("size")).where("size > 1").select("token", "hub")
    met = posts.join(hubs, "token").where("node != hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
    nearest = met.groupBy("node").agg(F.max(F.struct("times", "hub"))["hub"].alias("b")).withColumnRenamed("node", "a")
    links = saved(_linked(saved(_agreeing(nearest, members), "met_hubs"), sets), "hub_links")
    # Now all pairs of different groups: at least one of the two is outside the main group of their list.
    groups = saved(components(links), "hub_groups")
    grouped = saved(posts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped")
    smallest = grouped.groupBy("token").agg(F.min("n").alias("smallest"))
    able = saved(grouped.join(smallest, "token").where(_reaches(F.greatest(F.col("smallest"), 0.8 * F.col("n")))).drop("smallest"), "able")
    mixed = saved(_mixed(able, ["token"]).drop("main"), "mixed")
    # A list of a large group is split by rare shingles, so a node near the group meets few of its members.
    rare = saved(_rare_shingles(sets, mixed.select("node", "root", "n").distinct()), "rare_shingles")
    split = saved(_mixed(mixed.join(rare, "node"), ["token", "shingle"]), "split")
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n", "place")]
    x, y = split.where("root != main").select("token", "shingle", *side("x")), split.select("token", "shingle", "main", *side("y"))
    once = (F.col("root_y") == F.col("main")) | (F.col("node_x") < F.col("node_y"))
    # Two nodes of known sizes need a number of common shingles; the rarest of them stands within these places.
    least = F.ceil(4 * (F.col("n_x") + F.col("n_y")) / 9 - 1e-6)
    early = (F.col("place_x") <= F.col("n_x") - least + 1) & (F.col("place_y") <= F.col("n_y") - least + 1)
    possible = (F.col("root_x") != F.col("root_y")) & once & early
    times = (x.join(y, ["token", "shingle"]).where(possible)
             .groupBy(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).agg(F.count(F.lit(1)).alias("times")))
    across = saved(_agreeing(times.where(F.col("times") >= SHARED).select("a", "b"), members), "met_others")
    return components(links.union(_linked(across, sets)))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``n_shingles`` and ``component_id`` (smallest id reachable over links) of every row."""
    texts = _texts(docs, id_col, text_col)
    rows = saved(shingle_sets(texts), "sets")
    one = F.min_by(F.struct("row", F.col("n_shingles").alias("n"), "minima"), "row").alias("one")
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("low"), one).select("node", "low", "one.*"), "nodes")
    roots = saved(link_nodes(nodes, texts), "roots")
    rooted = saved(nodes.join(roots, "node", "left").select("node", "low", F.coalesce("root", "node").alias("root")), "rooted")
    named = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("node", "component_id")
    return rows.join(saved(named, "named"), "node", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
