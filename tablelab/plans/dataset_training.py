"""One model for every registered dataset, trained by grouped sums.

The number of Spark jobs doesn't grow with the datasets, and no dataset has to fit in one task: rows are
added up per dataset (and class), the models are made from the sums, and every row is scored by an
expression on the model of its dataset.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.hashing import seeded_hash
from tablelab.functions.ranking import row_numbers
from tablelab.functions.text import strip_unicode
from tablelab.operators import cleaning as C
from tablelab.operators.run_log import append_runs
from tablelab.plans.cleaning_jobs import observations
from tablelab.plans.regression_jobs import smallest_solution
from tablelab.session import run_folder
from tablelab.sources.tables import read_table

FEATURES = ["age", "income", "tenure_months", "is_member", "plan", "city"]
#: A classifier knows the most frequent classes of its dataset; rows of rarer ones count as wrong.
CLASSES = 50
#: A class's means and variances count as if this many average rows belonged to it too.
SHRINK = 5.0
#: Numeric targets with fewer distinct values are classes.
FEW = 10

_X = [f"x{i}" for i in range(len(FEATURES))]


def _targets(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """dataset_id, status and ``target``, the column that the user named."""
    named = F.lower(strip_unicode(F.col("target_class")))
    target = reduce(lambda found, c: F.when(named == c.lower(), F.lit(c)).otherwise(found), rows.columns, F.lit(None).cast("string"))
    return registry.select("dataset_id", "status", target.alias("target"))


def _picked(rows: DataFrame, names: list[str], as_number: bool) -> Column:
    """The value of the column that ``target`` names, as text or as a number."""
    found = F.lit(None).cast("double" if as_number else "string")
    for c in names:
        kind, value = rows.schema[c].dataType, F.col(c)
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast("double"))
        if as_number:
            value = value.cast("timestamp").cast("double") if isinstance(kind, (T.TimestampNTZType, T.TimestampType)) else value.try_cast("double")
        found = F.when(F.col("target") == c, value.cast("double" if as_number else "string")).otherwise(found)
    return found


def _classifiers(train: DataFrame) -> DataFrame:
    """dataset_id and ``classes``: Gaussian classes with shrunken means and variances."""
    sums = train.groupBy("dataset_id", "label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"s_{x}") for x in _X], *[F.sum(F.col(x) * F.col(x)).alias(f"q_{x}") for x in _X])
    whole = sums.groupBy("dataset_id").agg(F.sum("n").alias("rows"), *[F.sum(f"{k}_{x}").alias(f"all_{k}_{x}") for k in "sq" for x in _X])
    most = Window.partitionBy("dataset_id").orderBy(F.col("n").desc(), "label")
    kept = sums.withColumn("_rank", F.row_number().over(most)).where(F.col("_rank") <= CLASSES).join(whole, "dataset_id")
    weight = F.col("n") + F.lit(SHRINK)
    parts, score = [], F.log(F.col("n") / F.col("rows"))
    for x in _X:
        mean = (F.col(f"s_{x}") + F.lit(SHRINK) * F.col(f"all_s_{x}") / F.col("rows")) / weight
        square = (F.col(f"q_{x}") + F.lit(SHRINK) * F.col(f"all_q_{x}") / F.col("rows")) / weight
        spread = F.greatest(square - mean * mean, F.lit(1e-9) * (1 + mean * mean))
        parts.append(F.struct(mean.alias("mean"), spread.alias("spread")))
        score = score - 0.5 * F.log(2 * math.pi * spread)
    return kept.groupBy("dataset_id").agg(F.collect_list(F.struct("label", score.alias("base"), F.array(*parts).alias("parts"))).alias("classes"))


def _regressions(train: DataFrame) -> DataFrame:
    """dataset_id and ``weights``, intercept first, of least squares on the dataset's rows."""
    names = [*_X, "amount"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = train.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in names]).alias("sums"),
                                           F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(pairs).T
        for batch in batches:
            weights = []
            for n, total, flat in zip(batch["n"], batch["sums"], batch["products"]):
                products = np.zeros((len(names),) * 2)
                products[rows, columns] = products[columns, rows] = flat
                weights.append(smallest_solution(float(n), np.array(total), products).tolist())
            yield pd.DataFrame({"dataset_id": batch["dataset_id"], "weights": weights})

    return sums.mapInPandas(solve, "dataset_id long, weights array<double>")


def _predicted_class() -> Column:
    x = F.array(*_X)
    fit = lambda c: F.aggregate(F.zip_with(c["parts"], x, lambda p, v: (v - p["mean"]) * (v - p["mean"]) / (2 * p["spread"])), c["base"], lambda a, d: a - d)
    return F.array_max(F.transform("classes", lambda c: F.struct(fit(c).alias("fit"), c["label"].alias("label"))))["label"]


def _predicted_amount() -> Column:
    x = F.concat(F.array(F.lit(1.0)), F.array(*_X))
    return F.aggregate(F.zip_with("weights", x, lambda w, v: w * v), F.lit(0.0), lambda a, b: a + b)


def train_every_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and record a model for every processed dataset with a usable target.

    A text target or one with fewer than ten values gets a Gaussian classifier, any other a linear
    regression. Models are saved in one folder per dataset beside the cleaner that they share.
    """
    out = run_folder(spark, "train_every_dataset")
    stored = lambda name: os.path.join(out, name)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(stored(name))
        return spark.read.schema(df.schema).parquet(stored(name))

    raw = observations(spark, data_dir)
    datasets = written(_targets(read_table(spark, data_dir, "dataset_registry"), raw), "targets")
    wanted = datasets.where((F.col("status") == "processed") & F.col("target").isNotNull()).select("dataset_id", "target")
    names = [r["target"] for r in wanted.select("target").distinct().collect()]  # columns of one table
    named = raw.join(wanted, "dataset_id")
    named = named.withColumns({"label": _picked(raw, names, False), "amount": _picked(raw, names, True)})
    cleaned, cleaner = C.clean(named, "dataset_id", None, keep=["obs_id", "target", "label", "amount"], columns=FEATURES)
    # A target isn't a feature of its own model, and a column without any value says nothing.
    x = [F.when(F.col("target") == c, F.lit(0.0)).otherwise(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(n) for c, n in zip(FEATURES, _X)]
    known = cleaned.where("label IS NOT NULL").select("dataset_id", "obs_id", "target", "label", "amount", *x)
    rows = written(row_numbers(known, ["dataset_id"], [seeded_hash(42, ["obs_id", "dataset_id"]), "obs_id", "label"], "no"), "rows")
    texts = [c for c in names if isinstance(raw.schema[c].dataType, T.StringType)]
    kinds = (rows.groupBy("dataset_id", "target", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("dataset_id", "target")
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values")).where(F.col("values") >= 2))
    tasks = written(kinds.select("dataset_id", F.ceil(0.2 * F.col("n")).alias("n_test"), "n", F.when(
        F.col("target").isin(texts) | (F.col("values") < FEW), F.lit("classification")).otherwise(F.lit("regression")).alias("task")), "tasks")
    split = rows.join(tasks, "dataset_id").withColumn("is_test", F.col("no") <= F.col("n_test"))
    train = split.where(~F.col("is_test"))
    models = _classifiers(train.where("task = 'classification'")).join(_regressions(train.where("task = 'regression'")), "dataset_id", "full")
    described = models.join(datasets.drop("status"), "dataset_id").join(tasks.select("dataset_id", "task"), "dataset_id").withColumn(
        "features", F.filter(F.array(*[F.lit(c) for c in FEATURES]), lambda c: c != F.col("target")))
    described.repartition("dataset_id").write.partitionBy("dataset_id").parquet(stored("models"))
    cleaner.save(stored("cleaner"))
    models = spark.read.schema(described.schema).parquet(stored("models")).select("dataset_id", "classes", "weights")
    test = split.where("is_test").join(models, "dataset_id").select(
        "dataset_id", "task", "label", "amount", F.when(F.col("task") == "classification", _predicted_class()).alias("class"),
        F.when(F.col("task") == "regression", _predicted_amount()).alias("estimate"))
    right = F.avg((F.col("label").eqNullSafe(F.col("class"))).cast("double"))
    missed = F.avg(F.pow(F.col("amount") - F.col("estimate"), 2))
    scores = test.groupBy("dataset_id", "task").agg(right.alias("right"), missed.alias("missed"), F.var_pop("amount").alias("spread")).select(
        "dataset_id", F.when(F.col("task") == "classification", F.col("right")).when(F.col("spread") > 0, 1 - F.try_divide("missed", "spread")).alias("score"))
    result = datasets.join(tasks, "dataset_id", "left").join(scores, "dataset_id", "left")
    outcome = (F.when(~F.col("status").eqNullSafe(F.lit("processed")), "not_processed").when(F.col("target").isNull(), "no_target")
               .when(F.col("task").isNull(), "untrainable").otherwise("trained"))
    trained = outcome == "trained"
    result = written(result.select("dataset_id", outcome.alias("outcome"), F.when(trained, F.col("target")).alias("target"), "task",
                                   (F.col("n") - F.col("n_test")).alias("n_train"), "n_test", "score"), "result")
    runs = written(row_numbers(result.where("outcome = 'trained'"), [], ["dataset_id"], "run"), "runs")
    kind = F.when(F.col("task") == "classification", F.lit("Naive Bayes")).otherwise(F.lit("Linear Regression"))
    metric = F.when(F.col("task") == "classification", F.lit("accuracy")).otherwise(F.lit("r2_score"))
    append_runs(spark, data_dir, runs.select("run", "dataset_id", kind.alias("algorithm"), F.format_string("%s/dataset_id=%d", F.lit(stored("models")), "dataset_id").alias("model_path")),
                runs.where("score IS NOT NULL").select("run", metric.alias("metric_name"), F.col("score").alias("metric_value")))
    return result
