"""Near-duplicate groups: all texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact and never compares all pairs:

1. Each text becomes a set of hashed shingles; rows with equal sets are one node.
2. Shingle frequencies over all nodes are counted by dealing packed shingles to parts. A text that can
   have a partner shares at least 80% of its shingles with others, so all other texts leave here.
3. The shingles of a remaining node are ordered from rare to frequent. A node whose size is n and needs t
   common shingles looks for partners with its first n - t + k shingles, and k, the number of them that
   a partner must share, is chosen per node by the estimated cost of its candidates: a longer prefix
   touches more frequent shingles but lets fewer candidates through to verification.
4. Nodes first meet the most typical node among those that share a shingle. Afterwards only pairs of
   different groups are compared, which leaves little to do inside large groups of near copies, and
   misses no link between groups.

Words are maximal runs without ASCII white space, A-Z in lower case. Shingles are known by hashes of 40
bits within a part, sets by 64 bits, so a false match is possible but very unlikely.

Defined results: fewer than five words count as one shingle; a null, empty or blank text has no shingles
and no partner; rows with equal sets are linked; repeated rows are returned one by one; a null id sorts
before all others and is never a group's id; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.common import saved, whole
from tablelab.llm.components import components

WORDS = 5
#: Shingles that a task gathers before it sends them on, and that a part counts on average.
CHUNK, PART = 1_000_000, 2_000_000
#: A shingle of this many nodes in one chunk is frequent everywhere; its nodes aren't sent one by one.
COMMON = 256
ALWAYS = np.uint32(0xFFFFFFFF)
#: Most shared prefix shingles that a node may ask for, and the cost of comparing two sets by shingle.
MOST_SHARED, COMPARE = 4, 0.002
MEMO = 500_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hash_of = _Words()


def shingles(text: str, width: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``width`` words, ``WORDS`` at most."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(_hash_of.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), seed=len(words))], np.uint64)
    n = len(words) - width + 1
    mixed = sum(hashes[i:n + i] * _FACTORS[i] for i in range(width))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTORS[0]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def set_id(found: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))) if len(found) else None


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, ``n_shingles`` and ``node`` (the same for equal sets, null for empty ones) of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                sizes.append(len(found))
                nodes.append(set_id(found))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                                             ["id", "n_shingles", "node"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole(text_col).alias("text"))
    return rows.mapInArrow(describe, "id long, n_shingles long, node long")


_SENT = "part int, chunk long, whole boolean, nodes binary, sizes binary, owners binary, low binary, high binary, common binary"
_ANSWER = "chunk long, whole boolean, nodes binary, sizes binary, owners binary, tokens binary, counts binary"


def _row(schema: list[str], **values) -> dict:
    return {name: values.get(name, b"") for name in schema}


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _send(texts: DataFrame, parts: int) -> DataFrame:
    """The shingles of all nodes, packed by chunk and part."""
    names = _names(_SENT)

    def chunk_rows(number: int, sets: dict[int, np.ndarray]) -> Iterator[dict]:
        nodes, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int32)
        tokens, owners = np.concatenate(list(sets.values())), np.repeat(np.arange(len(nodes), dtype=np.uint16), sizes)
        order = np.argsort(tokens)
        tokens, owners = tokens[order], owners[order]
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        runs = np.diff(np.r_[starts, len(tokens)])
        often = np.repeat(runs >= COMMON, runs)
        part = (tokens % np.uint64(parts)).astype(np.int32)
        key = tokens >> np.uint64(24)
        spot = int(nodes[0] % parts)
        yield _row(names, part=spot, chunk=number, whole=True, nodes=nodes.tobytes(), sizes=sizes.tobytes(),
                   owners=owners[often].tobytes(), common=(key[often] | part[often].astype(np.uint64) << np.uint64(40)).tobytes())
        marks, rest = starts[runs >= COMMON], np.flatnonzero(~often)
        rest = rest[np.argsort(part[rest], kind="stable")]  # by part, still in key order
        cuts = np.searchsorted(part[rest], np.arange(parts + 1))
        marked = [key[marks[part[marks] == p]] for p in range(parts)] if len(marks) else [key[:0]] * parts
        for p in range(parts):
            own = rest[cuts[p]:cuts[p + 1]]
            if len(own) or len(marked[p]):
                here, owner = np.unique(owners[own], return_inverse=True)
                yield _row(names, part=p, chunk=number, whole=False, nodes=nodes[here].tobytes(), sizes=here.tobytes(),
                           owners=owner.astype(np.uint16).tobytes(), low=key[own].astype(np.uint32).tobytes(),
                           high=(key[own] >> np.uint64(32)).astype(np.uint8).tobytes(), common=marked[p].tobytes())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sets, size = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text.as_py())
                node = set_id(found)
                if node is not None and node not in sets:
                    sets[node], size = found, size + len(found)
                if size >= CHUNK or len(sets) == 1 << 16:
                    yield pa.RecordBatch.from_pylist(list(chunk_rows(number, sets)), arrow)
                    number, sets, size = number + 1, {}, 0
        if sets:
            yield pa.RecordBatch.from_pylist(list(chunk_rows(number, sets)), arrow)

    arrow = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("whole", pa.bool_())] + [(n, pa.binary()) for n in names[3:]])
    return texts.mapInArrow(send, _SENT)


_answer_schema = pa.schema([("chunk", pa.int64()), ("whole", pa.bool_())] + [(n, pa.binary()) for n in _names(_ANSWER)[2:]])


def _count(rows: pa.Table) -> pa.Table:
    """Answer each chunk with those of its shingles that more than one node has, and their node counts."""
    names, out, sent = _names(_ANSWER), [], []
    for row in rows.to_pylist():
        if row["whole"]:
            counts = np.full(len(row["common"]) // 8, ALWAYS, np.uint32)
            out.append(_row(names, **{n: row[n] for n in ("chunk", "whole", "nodes", "sizes", "owners")},
                            tokens=row["common"], counts=counts.tobytes()))
        else:
            sent.append(row)
    if sent:
        part = np.uint64(sent[0]["part"]) << np.uint64(40)
        read = lambda name, kind: [np.frombuffer(r[name], kind) for r in sent]
        keys = np.concatenate([low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
                               for low, high in zip(read("low", np.uint32), read("high", np.uint8))])
        owners, lengths = read("owners", np.uint16), [len(r["high"]) for r in sent]
        nodes = np.concatenate([n[o] for n, o in zip(read("nodes", np.int64), owners)])
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
        shared = shared[np.lexsort((nodes[shared], keys[shared]))]
        k, n = keys[shared], nodes[shared]
        new_key = np.r_[True, k[1:] != k[:-1]][:len(k)]
        new_node = new_key | np.r_[True, n[1:] != n[:-1]][:len(k)]
        totals = np.add.reduceat(new_node.astype(np.uint32), np.flatnonzero(new_key)) if len(k) else np.zeros(0, np.uint32)
        counts = np.ones(len(keys), np.uint32)
        counts[shared] = np.repeat(totals, np.diff(np.r_[np.flatnonzero(new_key), len(k)]))
        counts[np.isin(keys, np.concatenate(read("common", np.uint64)))] = ALWAYS
        first = 0
        for row, owner, here, length in zip(sent, owners, read("sizes", np.uint16), lengths):
            own = slice(first, first + length)
            more = counts[own] > 1
            out.append(_row(names, chunk=row["chunk"], whole=False, owners=here[owner[more]].tobytes(),
                            tokens=(keys[own][more] | part).tobytes(), counts=counts[own][more].tobytes()))
            first += length
    return pa.Table.from_pylist(out, _answer_schema)


def _gather(rows: pa.Table) -> pa.Table:
    """The nodes of a chunk that share enough, with their shared shingles from rare to frequent."""
    rows = rows.to_pylist()
    chunk = next(r for r in rows if r["whole"])
    nodes, sizes = np.frombuffer(chunk["nodes"], np.int64), np.frombuffer(chunk["sizes"], np.int32)
    owners = np.concatenate([np.frombuffer(r["owners"], np.uint16) for r in rows])
    tokens = np.concatenate([np.frombuffer(r["tokens"], np.int64) for r in rows])
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows])
    enough = 5 * np.bincount(owners, minlength=len(nodes)) >= 4 * sizes
    left = np.flatnonzero(enough[owners])
    left = left[np.lexsort((tokens[left], counts[left], owners[left]))]
    stays = np.flatnonzero(enough)
    cuts = np.searchsorted(owners[left], np.r_[stays, len(nodes)]).astype(np.int32)
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
    return pa.Table.from_arrays(
        [pa.array(nodes[stays]), pa.array(sizes[stays].astype(np.int64)), lists(tokens[left], pa.int64()),
         lists(counts[left].astype(np.int64), pa.int64())], ["node", "n", "tokens", "counts"])


def sharing_nodes(docs: DataFrame, text_col: str, total: int) -> DataFrame:
    """node, ``n`` and the shared shingles (``tokens``, ``counts``) of all nodes that may have a partner."""
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, -(-total // PART))
    answers = _send(docs.select(whole(text_col).alias("text")), parts).groupBy("part").applyInArrow(_count, _ANSWER)
    return (answers.groupBy("chunk").applyInArrow(_gather, "node long, n long, tokens array<long>, counts array<long>")
            .dropDuplicates(["node"]))


def prefixes(nodes: DataFrame) -> DataFrame:
    """One row per node and prefix shingle: ``token``, its place ``pos``, ``node``, ``n``, ``m`` (shared shingles), ``need``.

    ``need`` is the number k of prefix shingles that a partner must share. Every candidate met costs one
    step and every one with k matches a comparison; at most (matches / k) candidates have k matches.
    """
    m = F.size("tokens").cast("long")
    least = F.ceil(F.col("n") * 4 / 5).cast("long")

    def option(k: int):
        # Shingles that only this node has come first; they take places but have no postings.
        length = F.greatest(F.lit(0), F.least(m, F.col("n") - least + k - (F.col("n") - m)))
        # Partners of the same size meet in fewer places; they are the usual case and set the estimate.
        usual = F.greatest(F.lit(0), F.least(length, m - F.ceil(F.col("n") * 8 / 9) + k)).cast("int")
        met = F.aggregate(F.slice("counts", F.lit(1), usual), F.lit(0.0), lambda total, c: total + c)
        return F.struct((met * (1 + COMPARE * F.col("n") / k)).alias("cost"), F.lit(k).alias("need"), length.cast("int").alias("length"))

    # A node that needs k common shingles can't ask for more than it has.
    options = F.filter(F.array(*[option(k) for k in range(1, MOST_SHARED + 1)]), lambda o: o["need"] <= least)
    chosen = nodes.withColumn("best", F.array_min(options))
    placed = chosen.select("node", "n", m.alias("m"), "best.need", F.posexplode(F.slice("tokens", F.lit(1), F.col("best.length"))).alias("pos", "token"))
    return placed.withColumn("pos", F.col("pos") + 1 + F.col("n") - F.col("m"))


def _similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"t_{x}"))
    common = F.size(F.array_intersect("t_a", "t_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(9 * common >= 4 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def link_nodes(nodes: DataFrame) -> DataFrame:
    """(node, root) for all nodes that have a partner; ``nodes`` is a saved table of ``sharing_nodes``."""
    posts = saved(prefixes(nodes), "posts")
    typical = F.min(F.struct(((F.col("n") - F.col("m")) / F.col("n")).alias("own"), F.col("node"))).alias("_best")
    hubs = posts.groupBy("token").agg(typical, F.count(F.lit(1)).alias("_n")).where("_n > 1").select("token", F.col("_best.node").alias("hub"))
    met = posts.join(hubs, "token").where("node != hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
    first = met.groupBy("node").agg(F.max(F.struct("times", F.col("hub"))).alias("_top")).select(F.col("node").alias("a"), F.col("_top.hub").alias("b"))
    links = saved(_similar(first, nodes), "first_links")
    roots = saved(components(links), "first_roots")
    # Now every pair of different groups: at least one of the two is not in the group of their shingle's hub.
    grouped = saved(posts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped")
    main = grouped.groupBy("token").agg(F.min(F.struct(((F.col("n") - F.col("m")) / F.col("n")).alias("own"), "node", "root"))["root"].alias("main"),
                                        F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low != _high").select("token", "main")
    mixed = saved(grouped.join(main, "token"), "mixed")
    x = mixed.where("root != main").select("token", *[F.col(c).alias(f"{c}_x") for c in ("node", "n", "need", "root", "pos")])
    y = mixed.select("token", "main", *[F.col(c).alias(f"{c}_y") for c in ("node", "n", "need", "root", "pos")])
    # Two nodes of known sizes need a number of common shingles; their first k stand within these places.
    spare = F.least("need_x", "need_y") - F.ceil(4 * (F.col("n_x") + F.col("n_y")) / 9)
    possible = ((F.col("root_x") != F.col("root_y")) & ((F.col("root_y") == F.col("main")) | (F.col("node_x") < F.col("node_y")))
                & (F.col("pos_x") <= F.col("n_x") + spare) & (F.col("pos_y") <= F.col("n_y") + spare))
    pairs = (x.join(y, "token").where(possible)
             .groupBy(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))
             .agg(F.count(F.lit(1)).alias("times"), F.min(F.least("need_x", "need_y")).alias("need")).where("times >= need").select("a", "b"))
    return components(links.union(_similar(saved(pairs, "pairs"), nodes)))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``n_shingles`` and ``component_id`` (smallest id reachable over links) of every row."""
    sets = saved(shingle_sets(docs, id_col, text_col), "sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    nodes = saved(sharing_nodes(docs, text_col, total), "sharing")
    roots = saved(link_nodes(nodes), "roots")
    lowest = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("low"))
    rooted = saved(lowest.join(roots, "node", "left").select("node", "low", F.coalesce("root", "node").alias("root")), "rooted")
    named = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("node", "component_id")
    return sets.join(saved(named, "named"), "node", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id.

    Rows that share an id stay if any of them is the one that stays.
    """
    judged = near_groups(docs, id_col, text_col).groupBy("id").agg(F.min(F.col("id") != F.col("component_id")).alias("gone"))
    gone = judged.where("gone").select(F.col("id").alias("_gone"))
    # The dropped ids grow with the corpus, so they are never broadcast.
    return docs.join(gone.hint("merge"), docs[id_col].cast("long") == F.col("_gone"), "left_anti")
