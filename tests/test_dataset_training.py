"""A model for every dataset: outcomes, sizes, quality, saved models and recorded runs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators.run_log import stored_records
from tablelab.plans import dataset_training as D


@pytest.fixture(scope="module")
def folder(spark, mid_dir, tmp_path_factory):
    """The given tables with a few made-up datasets that need care."""
    out = tmp_path_factory.mktemp("tables")
    registry = spark.read.parquet(f"{mid_dir}/dataset_registry.parquet")
    rows = spark.read.parquet(f"{mid_dir}/observations.parquet")
    one = registry.limit(1)
    extra = [(9001, "processed", " AGE "), (9002, "processed", "comment"), (9003, "processed", "is_member"), (9004, "processed", "churned"),
             (9005, "processed", "churned"), (9006, "pending", "churned"), (9007, "processed", None), (9008, "processed", "last_active")]
    for i, status, target in extra:
        registry = registry.unionByName(one.withColumns({"dataset_id": F.lit(i).cast("long"), "status": F.lit(status), "target_class": F.lit(target).cast("string")}))
        copied = rows.where("dataset_id = 1").withColumn("dataset_id", F.lit(i).cast("long"))
        if i == 9004:
            copied = copied.withColumn("churned", F.lit("yes"))
        if i != 9005:  # it has no rows
            rows = rows.unionByName(copied)
    registry.write.parquet(str(out / "dataset_registry.parquet"))
    rows.write.parquet(str(out / "observations.parquet"))
    for name in ("model_runs", "run_results"):
        os.symlink(f"{mid_dir}/{name}.parquet", out / f"{name}.parquet")
    return str(out)


def test_every_dataset(spark, folder):
    before = {t: stored_records(spark, folder, t).count() for t in ("model_runs", "run_results")}
    found = {r["dataset_id"]: r for r in D.train_every_dataset(spark, folder).collect()}
    assert len(found) == spark.read.parquet(f"{folder}/dataset_registry.parquet").count()
    kind = {i: (found[i]["outcome"], found[i]["task"]) for i in range(9001, 9009)}
    assert kind == {9001: ("trained", "regression"), 9002: ("trained", "classification"), 9003: ("trained", "classification"),
                    9004: ("untrainable", None), 9005: ("untrainable", None), 9006: ("not_processed", None), 9007: ("no_target", None),
                    9008: ("trained", "regression")}
    rows = spark.read.parquet(f"{folder}/observations.parquet").dropDuplicates()
    for i, r in found.items():
        if r["outcome"] == "trained":
            n = r["n_train"] + r["n_test"]
            assert r["n_test"] == -(-n // 5)
        else:
            assert r["target"] is None and r["n_train"] is None and r["score"] is None
    assert found[9001]["n_train"] + found[9001]["n_test"] == rows.where("dataset_id = 9001 AND age IS NOT NULL").count()
    churned = [r for r in found.values() if r["target"] == "churned"]
    assert np.average([r["score"] for r in churned], weights=[r["n_test"] for r in churned]) >= 0.6
    spend = [r for r in found.values() if r["target"] == "monthly_spend" and r["n_test"] >= 15]
    assert np.mean([r["score"] for r in spend]) > 0.5
    trained = [r for r in found.values() if r["outcome"] == "trained"]
    runs = stored_records(spark, folder, "model_runs")
    assert runs.count() == before["model_runs"] + len(trained) == runs.select("model_id").distinct().count()
    assert stored_records(spark, folder, "run_results").count() == before["run_results"] + sum(r["score"] is not None for r in trained)
    path = runs.where("dataset_id = 9001").orderBy(F.desc("model_id")).first()["model_path"]
    model = spark.read.parquet(path).first()
    assert model["target"] == "age" and "age" not in model["features"] and len(model["weights"]) == 7


def test_job_count_is_independent_of_datasets(spark, folder, tmp_path):
    """Ten datasets take as many jobs as a hundred, but for adaptive execution."""
    def jobs(path):
        spark.sparkContext.setJobGroup(path, path)
        D.train_every_dataset(spark, path)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    few = str(tmp_path / "few")
    for name in ("observations", "dataset_registry"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("dataset_id < 40 OR dataset_id = 9001").write.parquet(f"{few}/{name}.parquet")
    for name in ("model_runs", "run_results"):
        os.symlink(os.path.realpath(f"{folder}/{name}.parquet"), f"{few}/{name}.parquet")
    assert abs(jobs(folder) - jobs(few)) <= 15
