"""A Merkle manifest of a table: one root digest that any row can be checked against.

Rows are grouped (by source, for example) and take their places by ascending id. No row is sorted for
that: the ids of a group are merged into bitmaps of 1,024 ids each, empty ones left out, with a directory
of running bit counts, and the rank of an id in its bitmap is its place. Runs of 16 neighbouring nodes are
gathered in arrays keyed by their slot and become one digest each, level by level, until a group has one
digest, its subroot; the subroots, in the order of their groups, are reduced likewise to the root.

Every digest is the lower-case hex SHA-256 of the joined inputs, digests as hex text. A run of one node
is hashed too, but a group that has only one node left is finished.

The proof of a row is its run on every level, so checking it needs no other row.

Defined results: a null group is a group of its own and comes first; a null id comes before all others;
rows of one group that share an id share a place, where the smallest of their leaves stands, so that
equal rows are all proved and others are not; an empty table has no root.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers, running_totals
from tablelab.llm.common import group_key

FAN = 16
#: A bitmap covers 16 words of 64 ids.
WORDS = 16
_STEPS = "array<struct<slot:int,nodes:array<string>>>"


def field(value: Column) -> Column:
    """``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _places(leaves: DataFrame, folder: str) -> DataFrame:
    """(group, id, at, n): the place of every id in its group and the number of places there."""
    spot = F.coalesce(F.col("id"), F.lit(-(1 << 63)))
    block, word, bit = F.shiftright(spot, 10), F.shiftright(spot, 6).bitwiseAND(F.lit(WORDS - 1)), spot.bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmaps = leaves.groupBy("group", block.alias("block")).agg(
        *[F.bit_or(F.when(word == w, mark).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(WORDS)])
    # The directory: how many ids stand before each word of a bitmap, and before the bitmap.
    before, below = F.lit(0), []
    for w in range(WORDS):
        below.append(before)
        before = before + F.bit_count(f"w{w}")
    written = _written(bitmaps.select("group", "block", F.array(*[f"w{w}" for w in range(WORDS)]).alias("words"), F.array(*below).alias("below"),
                   before.cast("long").alias("ids")), folder, "bitmaps")
    totals = written.groupBy("group").agg(F.sum("ids").alias("n"))
    counted = running_totals(written.select("group", "block", "ids"), ["block"], ["ids"], group_cols=["group"])
    offsets = counted.select("group", "block", (F.col("cum_ids") - F.col("ids")).alias("offset"))
    directory = written.join(offsets, ["group", "block"]).join(totals, "group")
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    at = (F.col("offset") + F.get("below", word.cast("int"))
          + F.bit_count(F.get("words", word.cast("int")).bitwiseAND(smaller)))
    return (leaves.withColumn("block", block).join(directory, ["group", "block"])
            .select(*leaves.columns, at.alias("at"), "n"))


def _reduce(nodes: DataFrame, most: int, folder: str) -> list[DataFrame]:
    """The levels above ``nodes`` (group, at, n, digest), lowest first; the last has one row for each group.

    A row is a run: (group, run, n, nodes, digest). ``nodes`` is empty in a finished group, whose digest
    only passes through. ``most`` is the largest n.
    """
    levels = []
    while not levels or most > 1:
        kept = F.transform(F.array_sort(F.collect_list(F.struct((F.col("at") % FAN).alias("slot"), "digest"))), lambda x: x["digest"])
        runs = nodes.groupBy("group", _run("at").alias("run")).agg(F.max("n").alias("n"), kept.alias("nodes"))
        open_run = F.col("n") > 1
        runs = runs.select("group", "run", "n", F.when(open_run, F.col("nodes")).otherwise(F.array().cast("array<string>")).alias("nodes"),
                           F.when(open_run, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.get("nodes", F.lit(0))).alias("digest"))
        levels.append(_written(runs, folder, f"level-{len(levels)}"))
        most = -(-most // FAN)
        nodes = levels[-1].select("group", F.col("run").alias("at"), F.ceil(F.col("n") / FAN).alias("n"), "digest")
    return levels


def _run(at: str) -> Column:
    return F.call_function("div", at, F.lit(FAN))


def _step(at: str, nodes: str) -> Column:
    return F.array(F.struct((F.col(at) % FAN).cast("int").alias("slot"), F.col(nodes).alias("nodes")))


def _proofs(levels: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """(group, run, nodes, steps) of the lowest level: ``steps`` are the runs on the way up from there.

    ``above`` has the steps that follow for each group.
    """
    top = levels[-1].select("group", "run", "nodes")
    found = top.join(above, "group") if above is not None else top.withColumn("steps", F.array().cast(_STEPS))
    for level in reversed(levels[:-1]):
        upper = found.select("group", F.col("run").alias("_up"), F.col("nodes").alias("_nodes"), F.col("steps").alias("_steps"))
        own = level.select("group", "run", "nodes", _run("run").alias("_up"))
        found = own.join(upper, ["group", "_up"]).select(
            "group", "run", "nodes", F.concat(_step("run", "_nodes"), "_steps").alias("steps"))
    return found


def write_manifest(docs: DataFrame, folder: str, leaf: Column, keep: Sequence[str | Column] = (), id_col: str = "doc_id",
                   group_col: str = "source") -> DataFrame:
    """Write the manifest of ``docs`` to a new ``folder`` and return the proof of every row.

    ``leaf`` is the digest of a row. Returns ``row`` (a struct of the columns ``keep``, else of the id), ``leaf``, ``subroot``,
    ``root`` and ``steps``, the runs that lead from the leaf to the root.
    """
    rows = _written(docs.select(group_key(group_col).alias("group"), F.col(id_col).cast("long").alias("id"), leaf.alias("leaf"),
                                F.struct(*(keep or [id_col])).alias("row")), folder, "leaves")
    placed = _written(_places(rows, folder), folder, "places")
    most = placed.agg(F.max("n")).first()[0] or 0
    leaf_nodes = placed.groupBy("group", "at").agg(F.max("n").alias("n"), F.min("leaf").alias("digest"))
    levels = _reduce(leaf_nodes, most, folder)
    # The subroots are the lowest nodes of one last group.
    subroots = levels[-1].select(F.col("group").alias("name"), "digest")
    groups = subroots.count()
    heads = _written(row_numbers(subroots, [], ["name"], "_no").select(
        F.lit("").alias("group"), (F.col("_no") - 1).alias("at"), F.lit(groups).cast("long").alias("n"), "digest", "name"), folder, "subroots")
    tops = _reduce(heads.drop("name"), groups, os.path.join(folder, "top"))
    ways = _proofs(tops, None).drop("group").crossJoin(tops[-1].select(F.col("digest").alias("root")))  # one root
    heads = _written(heads.withColumn("run", _run("at")).join(ways, "run").select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), "root",
        F.concat(_step("at", "nodes"), "steps").alias("steps")), folder, "heads")
    runs = _proofs(levels, heads.select("group", "steps"))
    return (placed.withColumn("run", _run("at")).join(runs, ["group", "run"]).join(heads.drop("steps"), "group")
            .select("row", "leaf", "subroot", "root", F.concat(_step("at", "nodes"), "steps").alias("steps")))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by the runs of a proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.when(F.size(step["nodes"]) == 0, node).otherwise(
        F.sha2(F.array_join(F.transform(step["nodes"], lambda x, i: F.when(i == step["slot"], node).otherwise(x)), ""), 256)))


def siblings(steps: Column) -> Column:
    """The joined digests that a proof needs besides its leaf, from the lowest level up."""
    return F.array_join(F.flatten(F.transform(steps, lambda step: F.filter(step["nodes"], lambda x, i: i != step["slot"]))), "")
