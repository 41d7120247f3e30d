"""Term weights of small documents and the ranges of model features."""

import math

from tablelab.functions.hashing import seeded_hash
from tablelab.operators import models as M
from tablelab.plans import model_jobs, profiling_jobs


def test_feature_ranges_clean_the_features_alone(spark, monkeypatch):
    asked, names = [], profiling_jobs.MODEL_FEATURES
    rows = spark.createDataFrame([[float(i)] * len(names) for i in range(3)], ", ".join(f"{c} double" for c in names))
    monkeypatch.setattr(profiling_jobs, "cleaned_observations",
                        lambda session, folder, columns=None: asked.append(columns) or (rows, None))
    assert profiling_jobs.feature_ranges(spark, "").count() == len(names)
    assert asked == [names]


def test_test_rows_are_the_first_by_hash(spark):
    rows = spark.range(1003).selectExpr("id AS obs_id", "id % 7 AS dataset_id")
    keys = ["obs_id", "dataset_id"]
    split = M.exact_split(rows, keys).withColumn("h", seeded_hash(42, keys)).toPandas().sort_values("h")
    assert len(split) == 1003 and not split["is_train"][:201].any() and split["is_train"][201:].all()
    assert M.exact_split(rows.limit(0), keys).count() == 0


def test_balanced_rows_are_kept_for_the_fit(spark):
    """A fit reads its rows many times, and every reading would search for neighbours again."""
    rows = spark.range(60).selectExpr("id AS obs_id", "1L AS dataset_id", "array(id * 1D, id % 5 * 1D) AS features",
                                      "if(id % 4 = 0, 'yes', 'no') AS label")
    grown = model_jobs.balanced_training(rows)
    assert grown.is_cached and grown.where("y = 1").count() == grown.where("y = 0").count() == 45
    grown.unpersist()
