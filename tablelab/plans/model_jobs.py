"""Training, selection, evaluation and scoring jobs for the churn and spend targets."""

from __future__ import annotations

import json
import logging
import os

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import (DecisionTreeClassificationModel, LinearSVCModel, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel, RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.hashing import seeded_hash
from tablelab.functions.ranking import row_numbers
from tablelab.operators import metrics as E
from tablelab.operators import models as M
from tablelab.operators.cleaning import CleanerModel
from tablelab.operators.profile import feature_ranges
from tablelab.plans.cleaning_jobs import cleaned_observations
from tablelab.session import run_folder

log = logging.getLogger(__name__)

FEATURES = ["age", "income", "tenure_months", "is_member", "plan", "city"]
NB_FEATURES = ["age", "income", "tenure_months", "is_member", "plan"]
KEYS = ["obs_id", "dataset_id"]
TARGET = "churned"
POSITIVE = "yes"


# ---------------------------------------------------------------- shared preparation

def labelled_rows(spark: SparkSession, data_dir: str, features=NB_FEATURES, target: str = TARGET) -> DataFrame:
    """Cleaned rows with a known target; only the features are cleaned."""
    cleaned, _ = cleaned_observations(spark, data_dir, target, columns=features)
    return cleaned.where(F.col(target).isNotNull())


def prepared_split(spark: SparkSession, data_dir: str, features=FEATURES, target: str = TARGET,
                   drop_null_features: bool = False, seed: int = 42,
                   cleaned: tuple[DataFrame, CleanerModel] | None = None):
    """Cleaned labelled rows, split by seeded hash, standardized with training statistics.

    Returns the split rows (``features`` array, ``label``, ``y`` 0/1, ``is_train``),
    the scaler and the cleaner. ``cleaned`` is the result of an earlier cleaning of these features.
    """
    rows, cleaner = cleaned or cleaned_observations(spark, data_dir, target, columns=features)
    rows = rows.where(F.col(target).isNotNull())
    if drop_null_features:
        for c in features:
            rows = rows.where(F.col(c).isNotNull())
    split = M.exact_split(rows.select(*KEYS, *features, target), KEYS, seed).persist()
    scaler = M.fit_scaler(split.where("is_train"), features)
    scaled = M.apply_scaler(split, scaler)
    out = scaled.select(*KEYS, M.features_array(features, fill=0.0).alias("features"),
                        F.col(target).alias("label"), (F.col(target) == POSITIVE).cast("double").alias("y"),
                        "is_train")
    return out, scaler, cleaner


def balanced_training(train: DataFrame, seed: int = 42) -> DataFrame:
    """SMOTE-grown training rows when the classes are imbalanced (ratio < 0.8).

    They are kept, since a fit reads them many times and each reading would search for neighbours again.
    """
    grown = M.smote(train, KEYS, "features", "label", k=5, seed=seed)
    return grown.withColumn("y", (F.col("label") == POSITIVE).cast("double")).persist()


def _evaluate(model, test: DataFrame, with_score: bool = True) -> DataFrame:
    pred = model.transform(M.to_vectors(test))
    pred = pred.withColumn("predicted", F.when(F.col("prediction") == 1.0, F.lit(POSITIVE)).otherwise(F.lit("no")))
    if with_score and "probability" in pred.columns:
        pred = M.positive_score(pred)
        return E.classification_metrics(pred, "label", "predicted", POSITIVE, "score")
    return E.classification_metrics(pred, "label", "predicted", POSITIVE)


def _fit_and_score(spark: SparkSession, data_dir: str, kind: str, balance: bool, with_auc: bool,
                   **params) -> DataFrame:
    data, _, _ = prepared_split(spark, data_dir)
    train = data.where("is_train")
    if balance:
        train = balanced_training(train)
    model = M.fit_classifier(kind, M.to_vectors(train), **params)
    return _evaluate(model, data.where(~F.col("is_train")), with_auc)


# ---------------------------------------------------------------- pipeline persistence

MODEL_KINDS = {"logistic_regression": LogisticRegressionModel, "decision_tree": DecisionTreeClassificationModel,
               "random_forest": RandomForestClassificationModel, "mlp": MultilayerPerceptronClassificationModel,
               "linear_svc": LinearSVCModel}


class TrainedPipeline:
    """Cleaner, scaler and classifier saved together for scoring raw rows."""

    def __init__(self, cleaner: CleanerModel, scaler: dict, model, features: list[str], kind: str):
        self.cleaner, self.scaler, self.model, self.features, self.kind = cleaner, scaler, model, features, kind

    def save(self, path: str, ranges: DataFrame | None = None) -> None:
        spark = self.cleaner.fences.sparkSession
        self.cleaner.save(os.path.join(path, "cleaner"))
        self.model.write().overwrite().save(os.path.join(path, "model"))
        meta = {"scaler": self.scaler, "features": self.features, "kind": self.kind}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(os.path.join(path, "meta"))
        if ranges is not None:
            ranges.write.mode("overwrite").parquet(os.path.join(path, "feature_ranges"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedPipeline":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        cleaner = CleanerModel.load(spark, os.path.join(path, "cleaner"))
        model = MODEL_KINDS[meta["kind"]].load(os.path.join(path, "model"))
        scaler = {k: tuple(v) for k, v in meta["scaler"].items()}
        return TrainedPipeline(cleaner, scaler, model, meta["features"], meta["kind"])

    def predict(self, raw: DataFrame) -> DataFrame:
        """Clean with the saved statistics, scale, predict 'yes' / 'no'; no row is dropped."""
        missing = [c for c in self.cleaner.columns if c not in raw.columns and c != self.cleaner.target]
        if missing:
            raise ValueError(f"missing feature columns: {', '.join(missing)}")
        cols = [c for c in self.cleaner.columns if c in raw.columns]
        if self.cleaner.target not in raw.columns:
            raw = raw.withColumn(self.cleaner.target, F.lit(None).cast("string"))
        cleaned = self.cleaner.transform(raw.select(*cols, self.cleaner.target))
        scaled = M.apply_scaler(cleaned, self.scaler)
        feats = scaled.withColumn("features", M.features_array(self.features, fill=0.0))
        pred = self.model.transform(M.to_vectors(feats))
        return pred.withColumn("predicted", F.when(F.col("prediction") == 1.0, F.lit(POSITIVE)).otherwise(F.lit("no")))


def train_pipeline(spark: SparkSession, data_dir: str, kind: str = "logistic_regression"):
    """A fitted pipeline, its split rows and the cleaned rows behind them."""
    cleaned = cleaned_observations(spark, data_dir, columns=FEATURES)
    data, scaler, cleaner = prepared_split(spark, data_dir, cleaned=cleaned)
    train = balanced_training(data.where("is_train"))
    model = M.fit_classifier(kind, M.to_vectors(train))
    return TrainedPipeline(cleaner, scaler, model, FEATURES, kind), data, cleaned[0]


def train_classifier_run(spark: SparkSession, data_dir: str, model: str = "logistic_regression") -> DataFrame:
    """Whole run: clean, split, balance, scale, fit, evaluate; save the pipeline and record the run."""
    out = run_folder(spark, "train_classifier_run")
    pipe, data, cleaned = train_pipeline(spark, data_dir, model)
    pipe.save(os.path.join(out, "pipeline"), feature_ranges(cleaned, FEATURES))
    metrics = _evaluate(pipe.model, data.where(~F.col("is_train")))
    metrics.write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    written = spark.read.parquet(os.path.join(out, "metrics"))
    runs = spark.read.parquet(os.path.join(data_dir, "model_runs.parquet"))
    new_id = runs.agg(F.coalesce(F.max("model_id"), F.lit(0)) + 1).first()[0]
    spark.createDataFrame([(new_id, None, model, os.path.join(out, "pipeline"), "completed")],
                          "model_id long, dataset_id long, algorithm string, model_path string, "
                          "training_status string").withColumn("created_at", F.localtimestamp()) \
        .write.mode("overwrite").parquet(os.path.join(out, "model_runs_new"))
    res = spark.read.parquet(os.path.join(data_dir, "run_results.parquet"))
    base = res.agg(F.coalesce(F.max("result_id"), F.lit(0))).first()[0]
    ranked = row_numbers(written, [], ["metric_name"], "_i")
    ranked.select((F.lit(base) + F.col("_i")).alias("result_id"), F.lit(new_id).alias("model_id"), "metric_name",
                  "metric_value", F.lit(None).cast("string").alias("visualization_path"),
                  F.localtimestamp().alias("generated_at")) \
        .write.mode("overwrite").parquet(os.path.join(out, "run_results_new"))
    return written


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted pipeline with feature names and ranges, load it, and score the rows."""
    out = run_folder(spark, "save_and_reload_model")
    pipe, _, cleaned = train_pipeline(spark, data_dir)
    pipe.save(os.path.join(out, "pipeline"), feature_ranges(cleaned, FEATURES))
    loaded = TrainedPipeline.load(spark, os.path.join(out, "pipeline"))
    obs = spark.read.parquet(os.path.join(data_dir, "observations.parquet"))
    before = pipe.predict(obs).select(*KEYS, F.col("predicted").alias("before"))
    after = loaded.predict(obs).select(*KEYS, F.col("predicted").alias("after"))
    return before.withColumn("_i", F.monotonically_increasing_id()).select(*KEYS, "before").join(
        after.groupBy(*KEYS).agg(F.first("after").alias("after")), KEYS)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw observation with the saved pipeline; write scores and their metrics."""
    out = run_folder(spark, "score_batch")
    pipe, _, _ = train_pipeline(spark, data_dir)
    pipe.save(os.path.join(out, "pipeline"))
    loaded = TrainedPipeline.load(spark, os.path.join(out, "pipeline"))
    obs = spark.read.parquet(os.path.join(data_dir, "observations.parquet"))
    scored = loaded.predict(obs).select(*KEYS, TARGET, "predicted")
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    written = spark.read.parquet(os.path.join(out, "scored"))
    labelled = written.where(F.col(TARGET).isNotNull())
    E.accuracy(labelled, TARGET, "predicted").write.mode("overwrite").parquet(os.path.join(out, "accuracy"))
    E.confusion_matrix(labelled, TARGET, "predicted").write.mode("overwrite").parquet(os.path.join(out, "confusion"))
    return written


def predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved pipeline to rows matched by column name."""
    pipe, _, _ = train_pipeline(spark, data_dir)
    obs = spark.read.parquet(os.path.join(data_dir, "observations.parquet"))
    shuffled = obs.select(*reversed(obs.columns))
    return pipe.predict(shuffled).select(*KEYS, "predicted")


# ---------------------------------------------------------------- single models

def decision_tree(spark: SparkSession, data_dir: str, max_depth: int | None = 3) -> DataFrame:
    return _fit_and_score(spark, data_dir, "decision_tree", True, False, max_depth=max_depth)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, "random_forest", True, True, n_estimators=100)


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _ = prepared_split(spark, data_dir)
    model = M.fit_classifier("mlp", M.to_vectors(data.where("is_train")), n_features=len(FEATURES))
    return _evaluate(model, data.where(~F.col("is_train")), with_score=False)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of L2 (C = 1) logistic regression on all labelled rows, standardized."""
    rows = labelled_rows(spark, data_dir)
    scaler = M.fit_scaler(rows, NB_FEATURES)
    scaled = M.apply_scaler(rows, scaler).select(M.features_array(NB_FEATURES, fill=0.0).alias("features"),
                                                 (F.col(TARGET) == POSITIVE).cast("double").alias("y"))
    model = M.fit_classifier("logistic_regression", M.to_vectors(scaled))
    coef = [("intercept", float(model.intercept))] + [(c, float(w)) for c, w in zip(NB_FEATURES, model.coefficients)]
    return spark.createDataFrame(coef, "term string, coefficient double")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of monthly spend on cleaned, unscaled features, with the in-sample MSE."""
    cleaned, _ = cleaned_observations(spark, data_dir, target="monthly_spend", columns=NB_FEATURES)
    rows = cleaned.where(F.col("monthly_spend").isNotNull())
    for c in NB_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    b, mse = M.linear_regression(rows, NB_FEATURES, "monthly_spend")
    terms = [("intercept", float(b[0]))] + [(c, float(w)) for c, w in zip(NB_FEATURES, b[1:])] + [("mse", mse)]
    return spark.createDataFrame(terms, "term string, value double")


def polynomial_regression(spark: SparkSession, data_dir: str, max_degree: int = 10) -> DataFrame:
    """Degrees 1..max: train MSE, test MSE and test R² from two moment passes; best R² selected."""
    cols = ["age", "tenure_months"]
    cleaned, _ = cleaned_observations(spark, data_dir, target="monthly_spend", columns=cols)
    rows = cleaned.where(F.col("monthly_spend").isNotNull() & F.col("age").isNotNull()
                         & F.col("tenure_months").isNotNull())
    split = M.exact_split(rows.select(*KEYS, *cols, "monthly_spend"), KEYS).persist()
    scaled = M.apply_scaler(split, M.fit_scaler(split.where("is_train"), cols))
    terms = M.polynomial_terms(cols, max_degree)
    names = [f"_t{i}" for i in range(len(terms))]
    expanded = scaled.select("is_train", "monthly_spend", *[M.term_expr(cols, e).alias(n) for e, n in zip(terms, names)])
    tr = M.moment_matrices(expanded.where("is_train"), names, "monthly_spend")
    te = M.moment_matrices(expanded.where(~F.col("is_train")), names, "monthly_spend")
    test_mean = te[1][0] / te[3]
    sst = te[2] - te[3] * test_mean ** 2
    out = []
    for d in range(1, max_degree + 1):
        k = 1 + sum(1 for e in terms if sum(e) <= d)
        b = M.solve_least_squares(tr[0][:k, :k], tr[1][:k])
        train_mse = M.sse_from_moments(b, tr[0][:k, :k], tr[1][:k], tr[2]) / tr[3]
        test_sse = M.sse_from_moments(b, te[0][:k, :k], te[1][:k], te[2])
        out.append((d, float(train_mse), float(test_sse / te[3]), float(1 - test_sse / sst)))
    best = max(out, key=lambda r: (r[3], -r[0]))[0]
    rows_out = [(d, a, b_, c, d == best) for d, a, b_, c in out]
    return spark.createDataFrame(rows_out, "degree int, train_mse double, test_mse double, test_r2 double, "
                                           "selected boolean")


def svm_kernels(spark: SparkSession, data_dir: str, landmarks: int = 200) -> DataFrame:
    """A support vector classifier per kernel (Nyström map for non-linear kernels); best accuracy wins."""
    data, _, _ = prepared_split(spark, data_dir)
    train = balanced_training(data.where("is_train"))
    test = data.where(~F.col("is_train"))
    d = len(FEATURES)
    var = train.select(F.explode("features").alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (d * var)
    lm_rows = (train.withColumn("_h", seeded_hash(7, [*KEYS, "synthetic"])).orderBy("_h").limit(landmarks)
               .select("features").collect())
    lm = np.array([r[0] for r in lm_rows])
    results = []
    for kernel in ["linear", "poly", "rbf", "sigmoid"]:
        try:
            if kernel == "linear":
                tr, te, col = train, test, "features"
            else:
                proj = M.nystroem_map(lm, kernel, gamma)
                tr = M.apply_feature_map(train, "features", lm, proj, kernel, gamma)
                te = M.apply_feature_map(test, "features", lm, proj, kernel, gamma)
                col = "mapped"
            model = M.fit_classifier("linear_svc", M.to_vectors(tr, col))
            pred = model.transform(M.to_vectors(te, col))
            r = pred.agg(F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("acc"),
                         F.avg(F.when(F.col("y") == 1, (F.col("prediction") == 1).cast("double"))).alias("r1"),
                         F.avg(F.when(F.col("y") == 0, (F.col("prediction") == 0).cast("double"))).alias("r0")).first()
            results.append((kernel, float(r["acc"]), float(((r["r1"] or 0.0) + (r["r0"] or 0.0)) / 2)))
        except (np.linalg.LinAlgError, ValueError, IllegalArgumentException) as error:
            # A kernel that can't be fitted scores 0, so another one is selected.
            log.warning("no classifier for the %s kernel: %s", kernel, error)
            results.append((kernel, 0.0, 0.0))
    train.unpersist()
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    return spark.createDataFrame([(k, a, b, i == best) for i, (k, a, b) in enumerate(results)],
                                 "kernel string, accuracy double, balanced_accuracy double, selected boolean")


# ---------------------------------------------------------------- naive Bayes family

def nb_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled rows with NB features standardized over these rows."""
    rows = labelled_rows(spark, data_dir)
    rows = rows.select(*KEYS, *NB_FEATURES, F.col(TARGET).alias("label"))
    return M.apply_scaler(rows, M.fit_scaler(rows, NB_FEATURES)).fillna(0.0, subset=NB_FEATURES)


def gaussian_nb(spark: SparkSession, data_dir: str, var_smoothing: float = 1e-9) -> DataFrame:
    rows = nb_rows(spark, data_dir)
    model = M.gnb_model_from_stats(M.gnb_stats(rows, NB_FEATURES, "label").collect(), NB_FEATURES, "label",
                                   var_smoothing)
    out = [(cls, f, float(prior), float(m), float(v)) for cls, (prior, mean, var) in model.items()
           for f, m, v in zip(NB_FEATURES, mean, var)]
    return spark.createDataFrame(out, "class string, feature string, prior double, mean double, var double")


def gaussian_nb_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen smoothing values; one statistics pass, one scoring pass per value."""
    data, _, _ = prepared_split(spark, data_dir, NB_FEATURES)
    flat = data.select("is_train", "label", *[F.col("features")[i].alias(c) for i, c in enumerate(NB_FEATURES)])
    stats = M.gnb_stats(flat.where("is_train"), NB_FEATURES, "label").collect()
    test = flat.where(~F.col("is_train"))
    grid = [10.0 ** e for e in range(-12, 1)]
    preds = test
    for i, vs in enumerate(grid):
        preds = M.gnb_predict(preds, M.gnb_model_from_stats(stats, NB_FEATURES, "label", vs), NB_FEATURES, f"_p{i}")
    acc = preds.agg(*[F.avg((F.col(f"_p{i}") == F.col("label")).cast("double")).alias(f"a{i}")
                      for i in range(len(grid))]).first()
    accs = [float(acc[f"a{i}"]) for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (accs[i], -i))
    return spark.createDataFrame([(vs, a, i == best) for i, (vs, a) in enumerate(zip(grid, accs))],
                                 "var_smoothing double, accuracy double, selected boolean")


def stratified_folds(rows: DataFrame, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """fold = (rank within class by seeded hash) mod folds: class counts per fold differ by at most 1."""
    ranked = row_numbers(rows.withColumn("_h", seeded_hash(seed, KEYS)), [label], ["_h", *KEYS], "_rk")
    return ranked.withColumn("fold", (F.col("_rk") % folds).cast("int")).drop("_h", "_rk")


def _fold_models(stats_rows: list, folds: int, var_smoothing: float = 1e-9) -> dict[int, dict]:
    """Model of each fold from the other folds' sums (totals minus the fold's own)."""
    models = {}
    keys = [k for k in stats_rows[0].asDict() if k.startswith("_")]
    for f in range(folds):
        agg: dict[str, dict] = {}
        for r in stats_rows:
            if r["fold"] == f:
                continue
            cur = agg.setdefault(r["label"], {"label": r["label"], **{k: 0.0 for k in keys}})
            for k in keys:
                cur[k] += r[k]
        models[f] = M.gnb_model_from_stats(list(agg.values()), NB_FEATURES, "label", var_smoothing)
    return models


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    rows = stratified_folds(nb_rows(spark, data_dir), "label", folds).persist()
    stats = M.gnb_stats(rows, NB_FEATURES, "label", ["fold"]).collect()
    models = _fold_models(stats, folds)
    parts = [M.gnb_predict(rows.where(F.col("fold") == f), models[f], NB_FEATURES) for f in range(folds)]
    pred = parts[0]
    for p in parts[1:]:
        pred = pred.unionByName(p)
    per = pred.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                   F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    mean = per.agg(F.avg("accuracy").alias("mean_accuracy"))
    return per.crossJoin(mean).select("fold", "n_test", "accuracy", "mean_accuracy")


def learning_curve(spark: SparkSession, data_dir: str, folds: int = 5,
                   fractions=(0.1, 0.325, 0.55, 0.775, 1.0)) -> DataFrame:
    """Training and validation accuracy by training size, mean and population std over folds."""
    rows = stratified_folds(nb_rows(spark, data_dir), "label", folds).persist()
    n_total = rows.count()
    fold_sizes = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Each row trains for every fold but its own; rank it within each training part.
    trains = rows.withColumn("train_for", F.explode(F.array(*[F.lit(f) for f in range(folds)]))) \
        .where(F.col("train_for") != F.col("fold")).withColumn("_h", seeded_hash(11, KEYS))
    ranked = row_numbers(trains, ["train_for"], ["_h", *KEYS], "_pos").persist()
    sizes = {f: [max(1, int(fr * (n_total - fold_sizes.get(f, 0)))) for fr in fractions] for f in range(folds)}
    size_map = F.create_map(*[x for f in range(folds) for i, s in enumerate(sizes[f]) for x in (F.lit(f * 100 + i), F.lit(s))])
    ex = ranked.withColumn("_si", F.explode(F.sequence(F.lit(0), F.lit(len(fractions) - 1))))
    ex = ex.where(F.col("_pos") <= size_map[F.col("train_for") * 100 + F.col("_si")])
    stats = M.gnb_stats(ex, NB_FEATURES, "label", ["train_for", "_si"]).collect()
    results = []
    for f in range(folds):
        for i in range(len(fractions)):
            srows = [r for r in stats if r["train_for"] == f and r["_si"] == i]
            model = M.gnb_model_from_stats(srows, NB_FEATURES, "label", 1e-9)
            tr = ex.where((F.col("train_for") == f) & (F.col("_si") == i))
            va = rows.where(F.col("fold") == f)
            ta = M.gnb_predict(tr, model, NB_FEATURES).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
            vacc = M.gnb_predict(va, model, NB_FEATURES).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
            results.append((i, sizes[f][i], ta, vacc))
    out = []
    for i in range(len(fractions)):
        r = [x for x in results if x[0] == i]
        ta, va = np.array([x[2] for x in r]), np.array([x[3] for x in r])
        out.append((int(round(np.mean([x[1] for x in r]))), float(ta.mean()), float(ta.std()), float(va.mean()),
                    float(va.std())))
    return spark.createDataFrame(out, "n_train long, train_mean double, train_std double, valid_mean double, "
                                      "valid_std double")


def text_nb(spark: SparkSession, data_dir: str, alpha: float = 1e-9) -> DataFrame:
    """Multinomial naive Bayes on TF-IDF of the comments (vocabulary fitted on training rows)."""
    from tablelab.operators.features import tfidf_fit, tfidf_transform
    obs = spark.read.parquet(os.path.join(data_dir, "observations.parquet")).dropDuplicates()
    rows = obs.where(F.col("comment").isNotNull() & F.col(TARGET).isNotNull()).select(*KEYS, "comment", TARGET)
    split = M.exact_split(rows, KEYS).persist()
    train = split.where("is_train")
    vocab, idf, n_docs = tfidf_fit(train, "comment")
    weights = tfidf_transform(split, KEYS + ["is_train", TARGET], "comment", idf)
    tw = weights.where("is_train").groupBy(TARGET, "term").agg(F.sum("weight").alias("_w"))
    cls = train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("_n"))
    n_train = train.count()
    v = idf.count()
    totals = tw.groupBy(TARGET).agg(F.sum("_w").alias("_tot"))
    # log P(term | class) with additive smoothing over the vocabulary.
    grid = idf.select("term").crossJoin(cls.select(TARGET))
    logp = (grid.join(tw, [TARGET, "term"], "left").join(totals, TARGET, "left")
            .select(TARGET, "term", F.log((F.coalesce("_w", F.lit(0.0)) + alpha) /
                                          (F.coalesce("_tot", F.lit(0.0)) + alpha * v)).alias("_lp")))
    test_w = weights.where(~F.col("is_train")).drop(TARGET)
    scored = (test_w.join(logp, "term").groupBy(*KEYS, F.col(f"{TARGET}").alias("_cls"))
              .agg(F.sum(F.col("weight") * F.col("_lp")).alias("_s")))
    test_rows = split.where(~F.col("is_train")).select(*KEYS, F.col(TARGET).alias("label"))
    priors = cls.select(F.col(TARGET).alias("_cls"), F.log(F.col("_n") / n_train).alias("_prior"))
    cand = test_rows.crossJoin(priors).join(scored, [*KEYS, "_cls"], "left") \
        .withColumn("_total", F.col("_prior") + F.coalesce("_s", F.lit(0.0)))
    pred = cand.groupBy(*KEYS, "label").agg(F.max_by("_cls", "_total").alias("predicted"))
    return E.classification_metrics(pred, "label", "predicted", POSITIVE)


# ---------------------------------------------------------------- regression network

def mlp_regressor(spark: SparkSession, data_dir: str, max_iter: int = 1000) -> DataFrame:
    cleaned, _ = cleaned_observations(spark, data_dir, target="monthly_spend", columns=NB_FEATURES)
    rows = cleaned.where(F.col("monthly_spend").isNotNull())
    split = M.exact_split(rows.select(*KEYS, *NB_FEATURES, "monthly_spend"), KEYS).persist()
    cols = [*NB_FEATURES, "monthly_spend"]
    scaler = M.fit_scaler(split.where("is_train"), cols)
    scaled = M.apply_scaler(split, scaler).select(
        "is_train", M.features_array(NB_FEATURES, fill=0.0).alias("x"), F.col("monthly_spend").alias("y"))
    w = M.fit_mlp_regressor(scaled.where("is_train"), "x", "y", max_iter=max_iter)
    mu, sd = scaler["monthly_spend"]
    pred = M.mlp_predict(scaled.where(~F.col("is_train")), w, "x")
    pred = pred.select((F.col("y") * sd + mu).alias("label"), (F.col("predicted") * sd + mu).alias("predicted"))
    a = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("label") - F.col("predicted"), 2)).alias("mse"),
                 F.var_pop("label").alias("v")).first()
    return spark.createDataFrame([("mse", float(a["mse"]), a["n"]), ("r2", float(1 - a["mse"] / a["v"]), a["n"])],
                                 "metric_name string, metric_value double, n_test long")


# ---------------------------------------------------------------- trees: importances and nodes

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _ = prepared_split(spark, data_dir)
    model = M.fit_classifier("random_forest", M.to_vectors(balanced_training(data.where("is_train"))))
    per_tree = np.array([t.featureImportances.toArray() for t in model.trees])
    per_tree = np.array([r / r.sum() if r.sum() > 0 else r for r in per_tree])
    imp, std = per_tree.mean(0), per_tree.std(0)
    imp = imp / imp.sum()
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], FEATURES[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(FEATURES[i], float(imp[i]), float(std[i]), rank[i]) for i in range(len(FEATURES))],
                                 "feature string, importance double, std double, rank int")


def tree_nodes(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Every node of the depth-3 churn tree, with training rows reaching it."""
    data, _, _ = prepared_split(spark, data_dir)
    train = balanced_training(data.where("is_train"))
    model = M.fit_classifier("decision_tree", M.to_vectors(train), max_depth=max_depth)
    nodes = []

    def walk(node, node_id, parent, depth):
        split = node.split() if node.getClass().getSimpleName() == "InternalNode" else None
        if split is not None:
            nodes.append((node_id, parent, depth, FEATURES[split.featureIndex()], float(split.threshold())))
            walk(node.leftChild(), 2 * node_id + 1, node_id, depth + 1)
            walk(node.rightChild(), 2 * node_id + 2, node_id, depth + 1)
        else:
            nodes.append((node_id, parent, depth, None, None))

    walk(model._call_java("rootNode"), 0, None, 0)
    # Route training rows down the tree in Spark to count the rows reaching every node.
    node_col = F.lit(0).cast("long")
    routed = train.withColumn("_n0", node_col)
    splits = {n[0]: n for n in nodes if n[3] is not None}
    for d in range(max_depth):
        cur = F.col(f"_n{d}")
        nxt = cur
        for nid, (_, _, _, feat, thr) in splits.items():
            idx = FEATURES.index(feat)
            nxt = F.when(cur == nid, F.when(F.col("features")[idx] <= thr, F.lit(2 * nid + 1)).otherwise(F.lit(2 * nid + 2))) \
                .otherwise(nxt)
        routed = routed.withColumn(f"_n{d + 1}", nxt)
    visits = routed.select(F.explode(F.array_distinct(F.array(*[F.col(f"_n{d}") for d in range(max_depth + 1)])))
                           .alias("node_id"), "label")
    counts = visits.groupBy("node_id").agg(F.count_if(F.col("label") == "no").alias("n_no"),
                                           F.count_if(F.col("label") == POSITIVE).alias("n_yes"))
    meta = spark.createDataFrame(nodes, "node_id long, parent_id long, depth int, feature string, threshold double")
    j = meta.join(counts, "node_id", "left").fillna(0, subset=["n_no", "n_yes"])
    tot = F.col("n_no") + F.col("n_yes")
    gini = F.when(tot > 0, 1 - F.pow(F.col("n_no") / tot, 2) - F.pow(F.col("n_yes") / tot, 2)).otherwise(0.0)
    return j.select(F.col("node_id").cast("int"), F.col("parent_id").cast("int"), "depth", "feature", "threshold",
                    F.col("n_no").cast("long"), F.col("n_yes").cast("long"), gini.alias("gini"))
