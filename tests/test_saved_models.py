"""Cleaning some columns equals cleaning all of them, and every kind of classifier predicts alike after reloading."""

from __future__ import annotations

import os

import pytest

from tablelab.operators import models as M
from tablelab.operators.cleaning import clean
from tablelab.plans import cleaning_jobs
from tablelab.plans.model_jobs import MODEL_KINDS, TrainedPipeline


@pytest.fixture(scope="module")
def customers(spark):
    rows = [(i, 1 + i % 2, None if i % 9 == 0 else float(i % 30), ["pro", "basic", None][i % 3], f"note {i}",
             "yes" if i % 30 > 14 else "no") for i in range(90)]
    rows += rows[:5]
    return spark.createDataFrame(rows, "obs_id long, dataset_id long, age double, plan string, comment string, churned string")


def test_some_columns_clean_like_all(customers):
    everything, _ = clean(customers, target="churned")
    some, model = clean(customers, target="churned", columns=["age", "plan"])
    assert some.columns == ["obs_id", "dataset_id", "age", "plan", "churned"]
    assert model.roles.text == ["plan"]
    assert sorted(map(str, some.collect())) == sorted(map(str, everything.select(*some.columns).collect()))


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_reloaded_model_predicts_alike(spark, customers, tmp_path, kind):
    features = ["age", "plan"]
    cleaned, cleaner = clean(customers, target="churned", columns=features)
    scaler = M.fit_scaler(cleaned, features)
    train = M.apply_scaler(cleaned, scaler).selectExpr("array(double(age), double(plan)) features", "double(churned = 'yes') y")
    fitted = M.fit_classifier(kind, M.to_vectors(train), n_features=2, n_estimators=5, max_depth=4, max_iter=50)
    pipe = TrainedPipeline(cleaner, scaler, fitted, features, kind)
    pipe.save(str(tmp_path / kind))
    before, after = ({r["obs_id"]: r["predicted"] for r in p.predict(customers).collect()}
                     for p in (pipe, TrainedPipeline.load(spark, str(tmp_path / kind))))
    assert before == after and len(before) == 90
    right = sum(before[r["obs_id"]] == r["churned"] for r in customers.dropDuplicates().collect())
    assert right >= 70


def test_each_dataset_gets_few_files(spark, small_dir):
    written = cleaning_jobs.clean_dataset(spark, small_dir)
    folders = [os.path.dirname(f) for f in written.inputFiles()]
    assert len(folders) == len(set(folders))
