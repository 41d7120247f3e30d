"""Many small groups and many small files are handled together."""

from __future__ import annotations

import datetime

from tablelab.operators.profile import approx_column_profile


def test_small_groups_are_profiled_exactly(spark):
    rows = [(g, float(i), f"{g}-{i}") for g in range(4) for i in range(1, 3001)]
    df = spark.createDataFrame([*rows, (9, None, None)], "g long, x double, t string")
    got = {(r["g"], r["column_name"]): tuple(r)[2:] for r in approx_column_profile(df, "g", ["x"], ["t"]).collect()}
    want = {(g, "x"): (750.0, 1500.0, 2250.0, None) for g in range(4)} | {(g, "t"): (None, None, None, 3000) for g in range(4)}
    assert got == want | {(9, "x"): (None, None, None, None), (9, "t"): (None, None, None, 0)}
