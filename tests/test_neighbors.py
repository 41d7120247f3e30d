"""Neighbour search, votes, oversampling and the optimiser against direct computation."""

import numpy as np
from pyspark.sql import functions as F

from tablelab.operators import models as M
from tablelab.operators import neighbors as NB


def brute(points, queries, k):
    out = []
    for q in queries:
        d = ((points - q) ** 2).sum(1)
        out.append(sorted(range(len(points)), key=lambda i: (d[i], i))[:k])
    return np.array(out)


def test_nearest_equals_brute_force_with_ties(monkeypatch):
    draw = np.random.default_rng(1)
    points = draw.integers(0, 4, (300, 3)).astype(float)
    queries = np.vstack([points[:40], draw.normal(size=(40, 3))])
    monkeypatch.setattr(NB, "BLOCK", 1000)
    assert (NB.nearest(points, queries, 5) == brute(points, queries, 5)).all()
    assert NB.nearest(points[:2], queries, 5).shape == (80, 2)
    assert NB.nearest(points[:0], queries, 5).shape == (80, 0)


def test_cells_give_the_same_neighbours_from_few_distances(monkeypatch):
    draw = np.random.default_rng(2)
    points = np.column_stack([draw.normal(size=(6000, 2)).round(1), draw.integers(0, 3, 6000)])
    queries = np.vstack([points[:300], draw.normal(size=(300, 3)), [[50.0, -50.0, 9.0]]])
    expected, compared, search = NB.nearest(points, queries, 6), [], NB.nearest
    monkeypatch.setattr(NB, "nearest", lambda p, q, k: compared.append(len(p) * len(q)) or search(p, q, k))
    assert (NB.nearest_in(NB.cells(points, 64), queries, 6) == expected).all()
    assert sum(compared) < len(points) * len(queries) / 3
    assert (NB.nearest_in(NB.cells(points[:5]), queries, 6) == search(points[:5], queries, 6)).all()


def test_silhouettes_need_no_row_for_every_pair(spark):
    draw = np.random.default_rng(4)
    points, label = draw.normal(size=(90, 2)), np.arange(90) % 3
    label[:1] = 7  # a cluster of one row
    df = spark.createDataFrame([(i, p.tolist(), int(c)) for i, (p, c) in enumerate(zip(points, label))],
                               "id long, f array<double>, c int")
    out = M.silhouette_samples(df, ["id"], "f", "c", None)
    assert "NestedLoopJoin" not in out._jdf.queryExecution().toString()
    far = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    for r in out.collect():
        i, c = r["id"], r["c"]
        means = {d: far[i, label == d].sum() / max((label == d).sum() - (d == c), 1) for d in set(label.tolist())}
        a, b = means.pop(c), min(means.values())
        assert np.isclose(r["s"], (b - a) / max(a, b) if c != 7 else 0.0)


def test_vote_prefers_the_smallest_of_equal_labels(spark):
    row = spark.createDataFrame([(["yes", "no", "no", "yes", "yes"],), ([],)], "near array<string>").select(
        *[NB.vote(F.col("near"), k) for k in (1, 2, 3, 4, 5)]).collect()
    assert tuple(row[0]) == ("yes", "no", "no", "no", "yes")
    assert set(row[1]) == {None}


def labelled(spark, n=600):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=3).tolist(), "yes" if i % 4 == 0 else "no") for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, label string")


def test_approximate_neighbours_are_mostly_the_true_ones(spark):
    rows = labelled(spark)
    held = np.array([r[0] for r in rows.orderBy("id").select("features").collect()])
    found = {r["id"]: r["near"] for r in NB.approx_knn(rows, rows, ["id"], ["id"], "features", 5, "id").collect()}
    true = brute(held, held, 5)
    assert np.mean([len(set(found.get(i, [])) & set(true[i])) / 5 for i in range(len(held))]) > 0.9


def test_regions_stay_small_and_neighbours_are_found_across_them(spark):
    draw = np.random.default_rng(3)
    points = np.column_stack([draw.normal(size=3000), draw.normal(size=3000), draw.integers(0, 2, 3000)])
    rows, at = NB.regions(points, 100).holding(points)
    assert sorted(rows) == list(range(3000)) and np.bincount(at).max() <= 100
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "id long, features array<double>")
    found = {r["id"]: r["near"] for r in NB.approx_knn(df, df, ["id"], ["id"], "features", 5, "id", size=100).collect()}
    true = brute(points, points, 5)
    assert np.mean([len(set(found[i]) & set(true[i])) / 5 for i in range(3000)]) > 0.97


def test_copies_do_not_hide_each_other(spark):
    df = spark.createDataFrame([(i, [float(i >= 400)]) for i in range(500)], "id long, features array<double>")
    found = {r["id"]: r["near"] for r in NB.approx_knn(df, df, ["id"], ["id"], "features", 3, "id", size=10).collect()}
    assert found == {i: [0, 1, 2] if i < 400 else [400, 401, 402] for i in range(500)}


def test_synthetic_rows_lie_between_near_rows_of_their_class(spark):
    rows = labelled(spark, 200)
    grown = M.smote(rows, ["id"], "features", "label").collect()
    assert sum(r["label"] == "yes" for r in grown) == sum(r["label"] == "no" for r in grown) == 150
    own = {r["id"]: np.array(r["features"]) for r in rows.where("label = 'yes'").collect()}
    for r in grown:
        if r["synthetic"]:
            x, point = own[r["id"]], np.array(r["features"])
            others = sorted((z for i, z in own.items() if i != r["id"]), key=lambda z: ((z - x) ** 2).sum())[:5]
            gaps = [np.linalg.norm(point - x) + np.linalg.norm(point - z) - np.linalg.norm(z - x) for z in others]
            assert min(gaps) < 1e-9


def test_a_class_of_one_row_is_repeated(spark):
    rows = spark.createDataFrame([(i, [float(i)], "no" if i else "yes") for i in range(5)],
                                 "id long, features array<double>, label string")
    made = M.smote(rows, ["id"], "features", "label").where("synthetic").collect()
    assert [r["features"] for r in made] == [[0.0]] * 3


def test_minimise_finds_the_lowest_point():
    def bowl(x):
        return float((x[0] - 1) ** 2 + 50 * (x[1] + 2) ** 2), np.array([2 * (x[0] - 1), 100 * (x[1] + 2)])

    assert np.allclose(M.minimise(bowl, np.zeros(2), 100), [1, -2], atol=1e-3)
