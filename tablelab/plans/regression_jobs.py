"""Least-squares jobs for monthly spend: a saved pipeline that scores raw rows, and a learning curve."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.functions.text import strip_unicode
from tablelab.operators import cleaning as C
from tablelab.operators import models as M
from tablelab.operators.profile import feature_ranges
from tablelab.plans.cleaning_jobs import observations
from tablelab.session import run_folder

TARGET = "monthly_spend"
FEATURES = ["age", "income", "tenure_months", "is_member", "plan", "city"]
CURVE_FEATURES = ["age", "income", "tenure_months", "is_member", "plan"]


class RegressionPipeline:
    """A fitted cleaner and least-squares weights, saved together for scoring raw rows.

    Rows are cleaned with the saved statistics only, so a row's prediction doesn't depend on the rows
    scored with it. A feature without any value in training counts as 0.
    """

    def __init__(self, cleaner: C.CleanerModel, features: list[str], weights: list[float]):
        self.cleaner, self.features, self.weights = cleaner, features, weights

    @staticmethod
    def fit(rows: DataFrame, features: list[str], target: str) -> tuple["RegressionPipeline", DataFrame]:
        """The pipeline for ``rows`` taken as one dataset, and the cleaned rows with a target."""
        others = [c for c in rows.columns if c not in features and c != target]
        cleaned, cleaner = C.clean(rows, None, target, keep=others, columns=features)
        cleaner.columns = list(features)
        known = cleaned.where(C._nan_to_null(target).isNotNull()).fillna(0, features).persist()
        xtx, xty, _, _ = M.moment_matrices(known, features, target)
        return RegressionPipeline(cleaner, features, [float(w) for w in M.solve_least_squares(xtx, xty)]), known

    def save(self, path: str) -> None:
        self.cleaner.save(os.path.join(path, "cleaner"))
        meta = json.dumps({"features": self.features, "weights": self.weights})
        self.cleaner.fences.sparkSession.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(os.path.join(path, "weights"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RegressionPipeline":
        meta = json.loads(spark.read.text(os.path.join(path, "weights")).first()[0])
        return RegressionPipeline(C.CleanerModel.load(spark, os.path.join(path, "cleaner")), meta["features"], meta["weights"])

    def predict(self, raw: DataFrame) -> DataFrame:
        """``raw`` with ``predicted``; a missing feature column is an error that names it."""
        missing = [c for c in self.features if c not in raw.columns]
        if missing:
            raise ValueError(f"missing feature columns: {', '.join(missing)}")
        row = F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("_row")
        self.cleaner.columns = [*self.features, "_row"]
        cleaned = self.cleaner.transform(raw.select(*self.features, row))
        value = F.lit(self.weights[0])
        for c, w in zip(self.features, self.weights[1:]):
            value = value + F.lit(w) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return cleaned.select("_row.*", value.alias("predicted"))


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored row with a saved and reloaded spend pipeline; mse and r2 stand on every row."""
    out = run_folder(spark, "score_regression")
    rows = observations(spark, data_dir)
    pipeline, known = RegressionPipeline.fit(rows, FEATURES, TARGET)
    path = os.path.join(out, "pipeline")
    pipeline.save(path)
    feature_ranges(known, FEATURES).write.parquet(os.path.join(path, "feature_ranges"))
    known.unpersist()
    scored = RegressionPipeline.load(spark, path).predict(rows).select("obs_id", "dataset_id", C._nan_to_null(TARGET).alias(TARGET), "predicted")
    scored.write.parquet(os.path.join(out, "scored"))
    written = spark.read.schema(scored.schema).parquet(os.path.join(out, "scored"))
    error = F.sum(F.pow(F.col(TARGET) - F.col("predicted"), 2))
    fit = written.where(F.col(TARGET).isNotNull()).agg(
        F.round(error / F.count(F.lit(1)), 3).alias("mse"),
        F.round(1 - F.try_divide(error, F.var_pop(TARGET) * F.count(F.lit(1))), 3).alias("r2"))
    return written.crossJoin(fit)  # one row of metrics


# ---------------------------------------------------------------- learning curve

def smallest_solution(n: float, sums: np.ndarray, products: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    """Intercept-first least-squares weights from the sums and products of (features, target).

    If several fits are equally good, the one with the smallest sum of squared weights is taken, the
    intercept excluded.
    """
    mean = sums / n
    spread = products - n * np.outer(mean, mean)
    floor = rtol * np.maximum(np.diag(products), 1e-300)
    size = np.sqrt(np.where(np.diag(spread) > floor, np.diag(spread), 1.0))[:-1]
    alive = (np.diag(spread) > floor)[:-1].astype(float)
    scaled = spread[:-1, :-1] / np.outer(size, size) * np.outer(alive, alive)
    values, vectors = np.linalg.eigh(scaled)
    used = values > 1e-9 * max(values.max(), 1e-300)
    at = vectors[:, used] @ ((vectors[:, used].T @ (spread[:-1, -1] / size * alive)) / values[used]) / size
    free = vectors[:, ~used] / size[:, None]
    if free.shape[1]:
        at = at - free @ np.linalg.lstsq(free, at, rcond=None)[0]
    return np.r_[mean[-1] - at @ mean[:-1], at]


def _r2(weights: np.ndarray, n: float, sums: np.ndarray, products: np.ndarray) -> float | None:
    """R² of the weights on the rows behind the sums, null if their target is constant."""
    total = products[-1, -1] - sums[-1] ** 2 / n
    if total <= 1e-12 * max(products[-1, -1], 1e-300):
        return None
    full = np.zeros((len(sums) + 1,) * 2)
    full[0, 0], full[0, 1:], full[1:, 0], full[1:, 1:] = n, sums, sums, products
    residual = np.r_[weights, -1.0]
    return float(1 - residual @ full @ residual / total)


def regression_curve(rows: DataFrame, order: list[Column], features: list[str], target: str, folds: int = 5, steps: int = 10) -> list[tuple]:
    """(step, n_train, train_r2, valid_r2) of least squares at growing training sizes.

    Folds are consecutive blocks in ``order``. One pass adds up the rows between two training sizes for
    every fold; the sums of a larger training set are those of the smaller ones and what follows.
    """
    numbered = row_numbers(rows, [], order, "_no").select("_no", *features, target).persist()
    n = numbered.count()
    if n < 2:
        return []
    starts = [f * (n // folds) + min(f, n % folds) for f in range(folds + 1)]
    most = n - -(-n // folds)
    sizes = [i * most // steps for i in range(steps + 1)]
    middle = {c: v or 0.0 for c, v in numbered.agg(*[F.avg(c).alias(c) for c in [*features, target]]).first().asDict().items()}
    at, parts = F.col("_no") - 1, []
    for f in range(folds):
        # The place among the rows outside the fold, and the first step that trains on it; step 0 is the fold itself.
        place = F.when(at < starts[f], at).otherwise(at - (starts[f + 1] - starts[f]))
        step = F.lit(None).cast("int")
        for i in range(steps, 0, -1):
            step = F.when(place < sizes[i], F.lit(i)).otherwise(step)
        inside = (at >= starts[f]) & (at < starts[f + 1])
        parts.append(F.struct(F.lit(f).alias("fold"), F.when(inside, F.lit(0)).otherwise(step).alias("step")))
    # Moments about the overall means lose no digits.
    values = [F.col(c).cast("double") - F.lit(float(middle[c])) for c in [*features, target]]
    width = len(values)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    found = (numbered.select(*[v.alias(f"v{i}") for i, v in enumerate(values)], F.inline(F.array(*parts))).where("step IS NOT NULL")
             .groupBy("fold", "step").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"v{i}").alias(f"s{i}") for i in range(width)],
                                          *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"p{i}_{j}") for i, j in pairs]).collect())
    sums = {}
    for r in found:
        products = np.zeros((width, width))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        sums[r["fold"], r["step"]] = np.array([r["n"]], float), np.array([r[f"s{i}"] for i in range(width)]), products
    numbered.unpersist()
    none = np.zeros(1), np.zeros(width), np.zeros((width, width))
    scores: dict[int, list] = {i: [] for i in range(1, steps + 1)}
    for f in range(folds):
        total, fold = none, sums.get((f, 0), none)
        for i in range(1, steps + 1):
            total = tuple(a + b for a, b in zip(total, sums.get((f, i), none)))
            if total[0][0] and fold[0][0]:
                weights = smallest_solution(total[0][0], *total[1:])
                scores[i].append((_r2(weights, total[0][0], *total[1:]), _r2(weights, fold[0][0], *fold[1:])))
            else:
                scores[i].append((None, None))
    mean = lambda values: None if None in values else float(np.mean(values))
    return [(i, sizes[i], mean([t for t, _ in s]), mean([v for _, v in s])) for i, s in scores.items()]


def regression_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation R² of the spend regression at ten growing training sizes."""
    raw = observations(spark, data_dir)
    text = ["city", "signup_date", "comment", "churned"]
    kept = [c for c in raw.columns if c not in CURVE_FEATURES and c not in ("dataset_id", TARGET)]
    cleaned, _ = C.clean(raw, "dataset_id", TARGET, keep=kept, columns=CURVE_FEATURES)
    rows = cleaned.where(C._nan_to_null(TARGET).isNotNull()).dropna(subset=CURVE_FEATURES)
    # Within a dataset the codes of text columns are in the order of the texts, so these order rows alike.
    order = [strip_unicode(F.coalesce(F.col(c), F.lit(C.FILL_TEXT))) if c in text else F.col(c)
             for c in ["obs_id", "dataset_id", *[c for c in raw.columns if c not in ("obs_id", "dataset_id")]]]
    table = regression_curve(rows, order, CURVE_FEATURES, TARGET)
    return spark.createDataFrame(table, "step int, n_train long, train_r2 double, valid_r2 double")
