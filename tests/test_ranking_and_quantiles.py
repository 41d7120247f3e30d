"""Distributed ranking and exact quantiles agree with plain single-machine answers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablelab.functions import ranking
from tablelab.functions.ranking import dense_codes, row_numbers, running_totals
from tablelab.functions.stats import exact_quantiles


def _rows(n=500, groups=3, seed=7):
    rnd = random.Random(seed)
    return [(rnd.randrange(groups), rnd.choice([None, rnd.uniform(-5, 5), float(rnd.randrange(4))]))
            for _ in range(n)]


def test_row_numbers_are_gapless_with_null_groups(spark):
    df = spark.createDataFrame([(g or None, i) for i, (g, _) in enumerate(_rows())], "g long, k long")
    got = row_numbers(df, ["g"], ["k"], "rn", partitions=4).toPandas()
    assert len(got) == 500
    for _, part in got.groupby("g", dropna=False):
        part = part.sort_values("k")
        assert list(part["rn"]) == list(range(1, len(part) + 1))


def test_dense_codes_range_path_keeps_every_value(spark):
    vals = [(g, f"v{v}") for g in range(3) for v in range(40)] * 2
    df = spark.createDataFrame(vals, "g long, value string")
    got = dense_codes(df, ["g"], "value", partitions=4).toPandas()
    assert len(got) == 120
    for _, part in got.groupby("g"):
        assert sorted(part["code"]) == list(range(40))
        assert list(part.sort_values("value")["code"]) == list(range(40))


def test_running_totals_match_cumsum(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(300)], "k long, x double")
    got = running_totals(df, ["k"], ["x"], partitions=5).orderBy("k").toPandas()
    assert np.allclose(got["cum_x"], np.cumsum([float(i % 7) for i in range(300)]))


def test_exact_quantiles_match_numpy(spark):
    """One group has a null key and one holds a single value over and over."""
    rows = [(g or None, v) for g, v in _rows(800)] + [(9, 4.0)] * 300
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    assert set(got) == {None, 1, 2, 9}
    for g, r in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert r["n"] == len(vals)
        assert np.allclose([r["a"], r["b"], r["c"]], np.quantile(vals, [0.25, 0.5, 0.75]))


def test_exact_quantiles_skip_all_null_groups(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0)], "g long, v double")
    got = exact_quantiles(df, ["g"], "v", [0.5], ["m"]).where(F.col("g") == 1).count()
    assert got == 0


def test_small_and_large_groups_have_the_same_quantiles_and_codes(spark, monkeypatch):
    """Only the groups above the bound, one of them with a null key, go through range partitions."""
    monkeypatch.setattr(ranking, "SMALL_GROUP", 50)
    sizes = {None: 120, 1: 300, 2: 7, 3: 50, 4: 1}
    rows = [(g, float(i * 37 % 11)) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g long, v double")
    small, large = ranking.split_by_size(df, ["g"])
    assert {r["g"] for r in small.distinct().select("g").collect()} == {2, 3, 4}
    assert {r["g"] for r in large.distinct().select("g").collect()} == {None, 1}
    got = {r["g"]: (r["n"], r["a"], r["b"]) for r in exact_quantiles(df, ["g"], "v", [0.3, 0.5], ["a", "b"]).collect()}
    codes = {(r["g"], r["v"]): r["code"] for r in dense_codes(df, ["g"], "v").collect()}
    for g, n in sizes.items():
        values = [v for key, v in rows if key == g]
        assert np.allclose(got.pop(g), (n, *np.quantile(values, [0.3, 0.5])))
        assert [codes.pop((g, v)) for v in sorted(set(values))] == list(range(len(set(values))))
    assert not got and not codes
