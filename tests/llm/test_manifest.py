"""The Merkle manifest against a plain tree."""

import hashlib

from pyspark.sql import functions as F

from tablelab.llm import merkle
from tests.llm.rows import SCHEMA, documents


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return levels, nodes[0]


def _proofs(groups):
    """(subroot, root, joined siblings) by leaf, for sorted lists of leaves by group."""
    trees = {g: _levels(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    top, root = _levels([subroot for _, subroot in trees.values()])
    found = {}
    for place, (group, (levels, subroot)) in enumerate(trees.items()):
        for at, leaf in enumerate(groups[group]):
            siblings = []
            for nodes, k in [*((n, at // 16 ** i) for i, n in enumerate(levels)), *((n, place // 16 ** i) for i, n in enumerate(top))]:
                siblings += [x for i, x in enumerate(nodes) if i // 16 == k // 16 and i != k]
            found[leaf] = subroot, root, "".join(siblings)
    return found


def _written(spark, rows, schema, tmp_path, leaf):
    table = spark.createDataFrame(rows, schema)
    return merkle.write_manifest(table, str(tmp_path / "manifest"), leaf, ["doc_id"])


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    # Many small groups, a large one, ids far apart, below zero and across words and bitmaps.
    ids = [*range(-70, 400), *range(5_000, 90_000, 997), 1 << 40, (1 << 62) + 5]
    rows = [(i, None if n % 11 == 0 else f"s{n % 40}" if n % 3 == 0 else "Größe") for n, i in enumerate(ids)]
    found = _written(spark, rows, "doc_id long, source string", tmp_path, merkle.digest(merkle.field(F.col("doc_id"))))
    got = {r["leaf"]: (r["subroot"], r["root"], r["near"]) for r in found.withColumn("near", merkle.siblings(F.col("steps"))).collect()}
    groups = {}
    for i, source in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append(_digest(f"{len(str(i))}:{i}"))
    assert got == _proofs(groups)


def test_only_the_leaf_itself_leads_to_the_root(spark, tmp_path):
    leaf = merkle.digest(merkle.field(F.col("doc_id")), merkle.field(F.col("text")))
    rows = documents()
    found = _written(spark, rows, SCHEMA, tmp_path, leaf)
    checked = found.select((merkle.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("right"),
                           (merkle.fold(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).alias("wrong")).collect()
    assert len(checked) == len(rows)  # two of them are repeated rows
    assert all(r["right"] for r in checked) and not any(r["wrong"] for r in checked)


def test_a_second_row_under_an_id_is_not_proved(spark, tmp_path):
    rows = [(1, "a"), (2, "a"), (2, "b"), (None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("x"))
    found = merkle.write_manifest(table, str(tmp_path / "manifest"), merkle.digest(merkle.field(F.col("text")), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))))
    assert sum(r["ok"] for r in found.select((merkle.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("ok")).collect()) == 3


def test_one_row_and_none(spark, tmp_path):
    leaf = merkle.digest(merkle.field(F.col("doc_id")))
    one = _written(spark, [(7, None)], "doc_id long, source string", tmp_path / "one", leaf).collect()
    assert [(r["leaf"], r["subroot"], r["root"]) for r in one] == [(_digest("1:7"),) * 3]
    assert _written(spark, [], "doc_id long, source string", tmp_path / "none", leaf).count() == 0


def test_fields_tell_null_from_text(spark):
    values = spark.createDataFrame([(None,), ("-",), ("",), ("é",)], "v string").select(merkle.field(F.col("v")).alias("f"))
    assert [r["f"] for r in values.collect()] == ["-", "1:-", "0:", "2:é"]
