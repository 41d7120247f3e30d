"""Spend regression: scoring against NumPy, and the learning curve against separate fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.plans import regression_jobs as R


def test_scores_equal_numpy(spark, small_dir):
    scored = R.score_regression(spark, small_dir).toPandas()
    raw = R.observations(spark, small_dir)
    assert len(scored) == raw.count() and scored["predicted"].notna().all()
    _, known = R.RegressionPipeline.fit(raw, R.FEATURES, R.TARGET)
    table = known.toPandas()
    x = np.column_stack([np.ones(len(table)), table[R.FEATURES].to_numpy(float)])
    weights = np.linalg.lstsq(x, table[R.TARGET].to_numpy(float), rcond=None)[0]
    want = dict(zip(zip(table["obs_id"], table["dataset_id"]), x @ weights))
    got = scored[scored[R.TARGET].notna()]
    assert np.allclose(got["predicted"], [want[k] for k in zip(got["obs_id"], got["dataset_id"])])
    mse = ((got["predicted"] - got[R.TARGET]) ** 2).mean()
    assert scored["mse"].unique() == pytest.approx(mse, abs=1e-3)
    assert scored["r2"].unique() == pytest.approx(1 - mse / got[R.TARGET].var(ddof=0), abs=1e-3)


def test_a_row_scores_the_same_alone(spark, small_dir, tmp_path):
    raw = R.observations(spark, small_dir)
    R.RegressionPipeline.fit(raw, R.FEATURES, R.TARGET)[0].save(str(tmp_path / "pipeline"))
    loaded = R.RegressionPipeline.load(spark, str(tmp_path / "pipeline"))
    one = raw.orderBy("obs_id").limit(1).withColumn("age", F.lit(None).cast("double"))
    together = loaded.predict(one.union(raw)).orderBy("obs_id", F.col("age").isNotNull()).first()
    assert loaded.predict(one).first()["predicted"] == together["predicted"]
    with pytest.raises(ValueError, match="income"):
        loaded.predict(raw.drop("income"))


@pytest.mark.parametrize("n", [3, 57, 200])
def test_curve_equals_separate_fits(spark, n):
    draw = np.random.default_rng(n)
    a, b = draw.normal(50, 1, n), draw.normal(0, 3, n)
    twin, flat = 2 * a, np.full(n, 4.0)  # the best fit isn't unique
    y = 3 * a - b + draw.normal(0, 2, n)
    x = np.column_stack([a, b, twin, flat])
    rows = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))], "i long, a double, b double, c double, d double, y double")
    got = R.regression_curve(rows.repartition(3), [F.col("i")], ["a", "b", "c", "d"], "y")
    folds, most = np.array_split(np.arange(n), 5), n - -(-n // 5)
    for step, size, train, valid in got:
        assert size == step * most // 10
        scores = []
        for fold in folds:
            rest = np.setdiff1d(np.arange(n), fold)[:size]
            if not len(rest) or len(fold) == 0 or np.ptp(y[rest]) == 0 or np.ptp(y[fold]) == 0:
                scores.append((None, None))
                continue
            weights = np.linalg.pinv(x[rest] - x[rest].mean(0), rcond=1e-9) @ (y[rest] - y[rest].mean())
            r2 = lambda at: 1 - ((y[at] - y[rest].mean() - (x[at] - x[rest].mean(0)) @ weights) ** 2).sum() / ((y[at] - y[at].mean()) ** 2).sum()
            scores.append((r2(rest), r2(fold)))
        if any(t is None for t, _ in scores):
            continue
        assert train == pytest.approx(np.mean([t for t, _ in scores]), abs=1e-6)
        assert valid == pytest.approx(np.mean([v for _, v in scores]), rel=1e-5, abs=1e-5)
