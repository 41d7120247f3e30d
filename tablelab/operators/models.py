"""Model fitting on Spark: least squares from distributed normal equations,
MLlib classifiers, Gaussian naive Bayes from grouped moments, kernel machines
on a landmark feature map, a small network regressor trained with distributed
gradients, principal components and silhouettes.

Only fixed-size summaries (moment matrices, class statistics, landmark rows,
weights) reach the driver; their size depends on the number of features, not
on the number of rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablelab.functions.blocks import block_sums, packed
from tablelab.functions.hashing import seeded_hash, seeded_uniform
from tablelab.operators.neighbors import distance_sums, neighbour_values, reference_rows, reference_sample, sq_distance


# ---------------------------------------------------------------- features

def features_array(cols: Sequence[str], fill: float | None = None) -> Column:
    vals = [F.col(c).cast("double") for c in cols]
    if fill is not None:
        vals = [F.coalesce(v, F.lit(fill)) for v in vals]
    return F.array(*vals)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (nulls ignored)."""
    r = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
               *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (r[f"m{i}"] if r[f"m{i}"] is not None else 0.0, r[f"s{i}"] or 0.0) for i, c in enumerate(cols)}


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """(x − mean) / σ with the given statistics; 0 when σ is 0; nulls stay null."""
    out = df
    for c, (m, s) in scaler.items():
        x = F.col(c).cast("double")
        out = out.withColumn(c, F.when(x.isNull(), F.lit(None).cast("double"))
                             .otherwise((x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)))
    return out


def exact_split(df: DataFrame, keys: Sequence[str], seed: int = 42, test_frac: float = 0.2) -> DataFrame:
    """Add ``is_train``: the ceil(test_frac·n) rows first in seeded-hash order are test rows.

    The order depends only on the seed and the key values, so sides do not
    depend on partitioning; copies with equal keys sit next to each other.
    """
    from tablelab.functions.ranking import row_numbers
    # A slice holds the rows whose hashes begin alike; only the one in which the test rows end is put in order.
    h = df.withColumn("_h", seeded_hash(seed, list(keys))).withColumn("_slice", F.shiftright("_h", 48)).persist()
    slices = np.array(sorted(h.groupBy("_slice").agg(F.count(F.lit(1)).alias("n")).collect()), np.int64).reshape(-1, 2)
    before = np.cumsum([0, *slices[:, 1]])
    n_test = int(np.ceil(test_frac * before[-1]))
    last = max(int(np.searchsorted(before, n_test)) - 1, 0)
    end, rest = (int(slices[last, 0]), n_test - int(before[last])) if len(slices) else (0, 0)
    ranked = row_numbers(h.where(F.col("_slice") == end), [], ["_h", *keys], "_rank")
    return (h.where(F.col("_slice") != end).withColumn("is_train", F.col("_slice") > end).drop("_h", "_slice")
            .unionByName(ranked.withColumn("is_train", F.col("_rank") > rest).drop("_h", "_slice", "_rank")))


def polynomial_terms(cols: Sequence[str], degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples of all monomials of total degree 1..degree, by degree then lexicographic."""
    terms = []
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(cols)), d):
            e = [0] * len(cols)
            for i in combo:
                e[i] += 1
            terms.append(tuple(e))
    return terms


def term_name(cols: Sequence[str], exps: Sequence[int]) -> str:
    return "*".join(f"{c}^{e}" for c, e in zip(cols, exps))


def term_expr(cols: Sequence[str], exps: Sequence[int]) -> Column:
    out = F.lit(1.0)
    for c, e in zip(cols, exps):
        if e:
            out = out * F.pow(F.col(c).cast("double"), F.lit(float(e)))
    return out


# ---------------------------------------------------------------- least squares

def moment_matrices(df: DataFrame, cols: Sequence[str], label: str) -> tuple[np.ndarray, np.ndarray, float, int]:
    """X'X, X'y, y'y and n with an intercept column, from one aggregation pass."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    y = F.col(label).cast("double")
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y).alias(f"b{i}") for i in range(k)]
    aggs += [F.sum(y * y).alias("yy"), F.count(F.lit(1)).alias("n")]
    r = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"a{i}_{j}"] or 0.0
    xty = np.array([r[f"b{i}"] or 0.0 for i in range(k)])
    return xtx, xty, float(r["yy"] or 0.0), int(r["n"])


def solve_least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve the normal equations with every column scaled to unit length, which high powers need."""
    size = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
    return np.linalg.lstsq(xtx / np.outer(size, size), xty / size, rcond=None)[0] / size


def sse_from_moments(b: np.ndarray, xtx: np.ndarray, xty: np.ndarray, yy: float) -> float:
    return float(yy - 2 * b @ xty + b @ xtx @ b)


def linear_regression(df: DataFrame, features: Sequence[str], label: str) -> tuple[np.ndarray, float]:
    """Intercept-first OLS coefficients and the in-sample mean squared error."""
    xtx, xty, yy, n = moment_matrices(df, features, label)
    b = solve_least_squares(xtx, xty)
    pred = F.lit(float(b[0]))
    for c, w in zip(features, b[1:]):
        pred = pred + F.lit(float(w)) * F.col(c).cast("double")
    mse = df.agg(F.avg(F.pow(F.col(label) - pred, 2))).first()[0]
    return b, float(mse)


# ---------------------------------------------------------------- MLlib classifiers

def to_vectors(df: DataFrame, feat: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(feat)))


def fit_classifier(kind: str, train: DataFrame, label_idx: str = "y", seed: int = 42, **params):
    """Fit an MLlib classifier on ``_vec`` / ``label_idx``."""
    if kind == "logistic_regression":
        n = train.count()
        est = LogisticRegression(featuresCol="_vec", labelCol=label_idx, regParam=1.0 / max(n, 1),
                                 elasticNetParam=0.0, standardization=False, maxIter=params.get("max_iter", 1000),
                                 tol=1e-6)
    elif kind == "decision_tree":
        depth = params.get("max_depth", 3)
        est = DecisionTreeClassifier(featuresCol="_vec", labelCol=label_idx, impurity="gini",
                                     maxDepth=30 if depth is None else depth, maxBins=256, seed=seed)
    elif kind == "random_forest":
        est = RandomForestClassifier(featuresCol="_vec", labelCol=label_idx, impurity="gini",
                                     numTrees=params.get("n_estimators", 100), featureSubsetStrategy="sqrt",
                                     maxDepth=params.get("max_depth", 30), bootstrap=True, subsamplingRate=1.0,
                                     maxBins=64, seed=seed, cacheNodeIds=True)
    elif kind == "mlp":
        layers = [params["n_features"], *params.get("hidden", (8, 4)), params.get("n_classes", 2)]
        est = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol=label_idx, layers=layers,
                                             maxIter=params.get("max_iter", 1000), seed=seed, solver="l-bfgs")
    elif kind == "linear_svc":
        n = train.count()
        est = LinearSVC(featuresCol="_vec", labelCol=label_idx, regParam=1.0 / max(n, 1), maxIter=200,
                        standardization=False)
    else:
        raise ValueError(f"unknown classifier {kind}")
    return est.fit(train)


def positive_score(pred: DataFrame) -> DataFrame:
    """Probability of class 1 from an MLlib prediction frame."""
    return pred.withColumn("score", vector_to_array(F.col("probability"))[1])


# ---------------------------------------------------------------- Gaussian naive Bayes

def gnb_stats(df: DataFrame, features: Sequence[str], label: str, group: Sequence[str] = ()) -> DataFrame:
    """Per (group, class): count, and per feature the sum and sum of squares."""
    return df.groupBy(*group, label).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(F.col(c)).alias(f"_s{i}") for i, c in enumerate(features)],
        *[F.sum(F.col(c) * F.col(c)).alias(f"_q{i}") for i, c in enumerate(features)])


def gnb_model_from_stats(rows: list, features: Sequence[str], label: str, var_smoothing: float) -> dict:
    """Priors, means and smoothed population variances from collected class sums."""
    total = sum(r["_cnt"] for r in rows)
    k = len(features)
    all_s = np.array([sum(r[f"_s{i}"] for r in rows) for i in range(k)])
    all_q = np.array([sum(r[f"_q{i}"] for r in rows) for i in range(k)])
    all_var = np.maximum(all_q / total - (all_s / total) ** 2, 0.0)
    eps = var_smoothing * float(all_var.max()) if k else 0.0
    model = {}
    for r in rows:
        n = r["_cnt"]
        mean = np.array([r[f"_s{i}"] / n for i in range(k)])
        var = np.maximum(np.array([r[f"_q{i}"] / n for i in range(k)]) - mean ** 2, 0.0) + eps
        model[r[label]] = (n / total, mean, var)
    return model


def gnb_predict(df: DataFrame, model: dict, features: Sequence[str], out: str = "predicted") -> DataFrame:
    """Class with the largest log prior + Gaussian log-likelihood (ties: smaller class)."""
    scores = []
    for cls in sorted(model):
        prior, mean, var = model[cls]
        s = F.lit(float(np.log(prior)))
        for c, m, v in zip(features, mean, var):
            s = s - F.lit(0.5 * float(np.log(2 * np.pi * v))) - F.pow(F.col(c) - F.lit(float(m)), 2) / F.lit(2 * float(v))
        scores.append(F.struct(s.alias("s"), F.lit(cls).alias("c")))
    best = F.reduce(F.array(*scores[1:]), scores[0],
                    lambda acc, x: F.when(x["s"] > acc["s"], x).otherwise(acc)) if len(scores) > 1 else scores[0]
    return df.withColumn(out, best["c"])


# ---------------------------------------------------------------- kernel machines

def kernel_matrix(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float, degree: int = 3,
                  coef0: float = 0.0) -> np.ndarray:
    if kernel == "linear":
        return a @ b.T
    if kernel == "poly":
        return (gamma * (a @ b.T) + coef0) ** degree
    if kernel == "rbf":
        d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-gamma * np.maximum(d, 0.0))
    if kernel == "sigmoid":
        return np.tanh(gamma * (a @ b.T) + coef0)
    raise ValueError(kernel)


def nystroem_map(landmarks: np.ndarray, kernel: str, gamma: float):
    """Projection so that φ(x) = K(x, L)·P approximates the kernel; non-positive eigenvalues dropped."""
    kmm = kernel_matrix(landmarks, landmarks, kernel, gamma)
    kmm = (kmm + kmm.T) / 2
    vals, vecs = np.linalg.eigh(kmm)
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    return vecs[:, keep] / np.sqrt(vals[keep])


def apply_feature_map(df: DataFrame, feat: str, landmarks: np.ndarray, proj: np.ndarray, kernel: str,
                      gamma: float, out: str = "mapped") -> DataFrame:
    """Add φ(x) as an array column; landmarks and projection are a fixed, small broadcast."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((landmarks, proj, kernel, gamma))

    @pandas_udf("array<double>")
    def phi(xs: pd.Series) -> pd.Series:
        lm, pj, kn, g = bc.value
        x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, lm.shape[1]))
        return pd.Series(list(kernel_matrix(x, lm, kn, g) @ pj))

    return df.withColumn(out, phi(F.col(feat)))


# ---------------------------------------------------------------- network regressor

def _mlp_forward(w: list[np.ndarray], x: np.ndarray):
    acts = [x]
    h = x
    for i in range(0, len(w) - 2, 2):
        h = np.maximum(h @ w[i] + w[i + 1], 0.0)
        acts.append(h)
    return acts, (h @ w[-2] + w[-1]).ravel()


def _mlp_grad(w: list[np.ndarray], x: np.ndarray, y: np.ndarray):
    acts, out = _mlp_forward(w, x)
    err = out - y
    grads = [None] * len(w)
    delta = err[:, None]
    for i in range(len(w) - 2, -1, -2):
        grads[i] = acts[i // 2].T @ delta
        grads[i + 1] = delta.sum(0)
        if i > 0:
            delta = (delta @ w[i].T) * (acts[i // 2] > 0)
    return float((err ** 2).sum()), grads


def minimise(value_and_slope, start: np.ndarray, max_iter: int, tol: float = 1e-3, memory: int = 10) -> np.ndarray:
    """L-BFGS with step halving; stops when ten steps together gain less than the share ``tol``."""
    at, (value, slope) = start, value_and_slope(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    values = [value]
    for _ in range(max_iter):
        way, used = -slope, []
        for s, y in reversed(moves):
            used.append(s @ way / (s @ y))
            way = way - used[-1] * y
        if moves:
            s, y = moves[-1]
            way = way * (s @ y) / (y @ y)
        for (s, y), a in zip(moves, reversed(used)):
            way = way + (a - y @ way / (s @ y)) * s
        step = 1.0 if moves else min(1.0, 1 / (np.abs(slope).sum() + 1e-12))
        while step > 1e-8:
            new_value, new_slope = value_and_slope(at + step * way)
            if new_value <= value + 1e-4 * step * (slope @ way):
                break
            step /= 2
        else:
            break
        if step * way @ (new_slope - slope) > 1e-12:
            moves = [*moves[1 - memory:], (step * way, new_slope - slope)]
        at, value, slope = at + step * way, new_value, new_slope
        values.append(value)
        if len(values) > 10 and values[-11] - value < tol * abs(value):
            break
    return at


def fit_mlp_regressor(train: DataFrame, feat: str, label: str, hidden=(8, 4), max_iter: int = 1000,
                      seed: int = 42, alpha: float = 1e-4) -> list[np.ndarray]:
    """ReLU network with squared loss, fitted by L-BFGS on all rows.

    Each step is one Spark job whose tasks return the loss and gradient sums of their rows; only the
    weights live on the driver.
    """
    spark = train.sparkSession
    rng = np.random.default_rng(seed)
    sizes = [len(train.select(feat).first()[0]), *hidden, 1]
    w = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (a + b))
        w += [rng.uniform(-bound, bound, (a, b)), rng.uniform(-bound, bound, b)]
    data = packed(train.select(F.concat(feat, F.array(F.col(label).cast("double"))).alias("xy")), "xy").persist()
    n = data.agg(F.sum("rows")).first()[0]
    ends = np.cumsum([p.size for p in w])[:-1]
    decay = np.concatenate([np.full(p.size, alpha if i % 2 == 0 else 0.0) for i, p in enumerate(w)])

    def layers(flat: np.ndarray) -> list[np.ndarray]:
        return [part.reshape(p.shape) for part, p in zip(np.split(flat, ends), w)]

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = layers(flat)

        def sums(rows: np.ndarray) -> np.ndarray:
            value, grads = _mlp_grad(weights, rows[:, :-1], rows[:, -1])
            return np.concatenate([[value], *[g.ravel() for g in grads]])

        total = block_sums(data, sums)
        return (total[0] + decay @ flat ** 2) / (2 * n), (total[1:] + decay * flat) / n

    best = minimise(loss, np.concatenate([p.ravel() for p in w]), max_iter)
    data.unpersist()
    return layers(best)


def mlp_predict(df: DataFrame, weights: list[np.ndarray], feat: str, out: str = "predicted") -> DataFrame:
    bc = df.sparkSession.sparkContext.broadcast(weights)

    @pandas_udf("double")
    def predict(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype="float64")
        return pd.Series(_mlp_forward(bc.value, np.stack(xs.to_numpy()))[1])

    return df.withColumn(out, predict(F.col(feat)))


# ---------------------------------------------------------------- clustering and projection

def nearest_centre(feat: str, centres: np.ndarray) -> Column:
    """Index of the nearest centre (ties to the smaller index), as an expression."""
    best = None
    for i, c in enumerate(centres):
        d = sq_distance(F.col(feat), F.array(*[F.lit(float(x)) for x in c]))
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = cand if best is None else F.when(cand["d"] < best["d"], cand).otherwise(best)
    return best["i"]


def pca_components(df: DataFrame, cols: Sequence[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the top-k covariance eigenvectors (largest-magnitude loading positive)."""
    n_cols = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(n_cols) for j in range(i, n_cols)]
    r = df.agg(*aggs).first()
    mean = np.array([r[f"m{i}"] for i in range(n_cols)])
    cov = np.zeros((n_cols, n_cols))
    for i in range(n_cols):
        for j in range(i, n_cols):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T
    for i in range(len(comps)):
        if comps[i][np.argmax(np.abs(comps[i]))] < 0:
            comps[i] = -comps[i]
    return mean, comps


def project(df: DataFrame, cols: Sequence[str], mean: np.ndarray, comps: np.ndarray,
            names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    out = df
    for name, comp in zip(names, comps):
        e = F.lit(0.0)
        for c, m, w in zip(cols, mean, comp):
            e = e + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        out = out.withColumn(name, e)
    return out


def silhouette_samples(df: DataFrame, ids: Sequence[str], feat: str, cluster: str,
                       sample_per_cluster: int | None = 1000, seed: int = 42) -> DataFrame:
    """Per-row silhouette (b − a) / max(a, b) against comparison rows of every cluster.

    Comparison rows are a seeded sample of at most ``sample_per_cluster`` rows
    per cluster (all rows of smaller clusters, every row when None), so work
    per row is bounded by clusters × sample size instead of the table size. A
    row's own cluster excludes the row itself; a singleton scores 0.
    """
    ids = list(ids)
    sizes = df.groupBy(cluster).agg(F.count(F.lit(1)).alias("_size"))
    cmp = df.select(*ids, cluster, feat)
    if sample_per_cluster is not None:
        w = Window.partitionBy(cluster).orderBy("_u", *ids)
        cmp = (cmp.withColumn("_u", seeded_uniform(seed, ids))
               .withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= sample_per_cluster))
    # Comparison rows are bounded (clusters × sample); every task holds them.
    held = cmp.select(F.col(cluster).alias("cluster"), F.col(feat).alias("x"), F.xxhash64(*ids).alias("key")).toPandas()
    held = held.dropna(subset=["cluster"]).sort_values("cluster", ignore_index=True)
    names = held["cluster"].drop_duplicates().tolist()
    sums = distance_sums(df.sparkSession, held)
    # Rows with equal ids are one row here; their distances are pooled.
    parts = df.select(*ids, cluster, sums(F.col(feat), F.xxhash64(*ids)).alias("_d"))
    total = [F.sum(F.col("_d")[i]) for i in range(2 * len(names))]
    per = parts.groupBy(*ids, cluster).agg(*[t.alias(f"_t{i}") for i, t in enumerate(total)])
    means = [F.when(F.col(f"_t{len(names) + i}") > 0, F.col(f"_t{i}") / F.col(f"_t{len(names) + i}")) for i in range(len(names))]
    nothing = F.lit(None).cast("double")
    own = F.coalesce(*[F.when(F.col(cluster) == n, m) for n, m in zip(names, means)], nothing)
    other = F.array_min(F.array(*[F.when(F.col(cluster) != n, m) for n, m in zip(names, means)], nothing))
    per = per.withColumn("_a", own).withColumn("_b", other).join(F.broadcast(sizes), cluster)
    a, b = F.coalesce(F.col("_a"), F.lit(0.0)), F.col("_b")
    s = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0)))
    return per.select(*ids, cluster, s.alias("s"))


# ---------------------------------------------------------------- oversampling

def smote(train: DataFrame, ids: Sequence[str], feat: str, label: str, k: int = 5, seed: int = 42,
          threshold: float = 0.8) -> DataFrame:
    """Grow every class to the largest class with points x + u·(z − x).

    z is one of x's k nearest rows of the same class (among at most ``REFERENCE_ROWS`` of them, see
    ``neighbors``; a class of one row repeats it); u is a seeded uniform in [0, 1). Classes are only grown
    when smallest / largest is below ``threshold``. Returns original and synthetic rows with a
    ``synthetic`` flag.
    """
    from tablelab.functions.ranking import row_numbers
    ids, spark = list(ids), train.sparkSession
    base = train.select(*ids, feat, label).withColumn("synthetic", F.lit(False))
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts or min(counts.values()) / max(counts.values()) >= threshold:
        return base
    out, top = base, max(counts.values())
    for kind, n in sorted(counts.items()):
        if n == top:
            continue
        rows = train.where(F.col(label) == kind).select(*ids, feat, label)
        held = reference_rows(reference_sample(rows, ids), ids, feat, feat)
        near = neighbour_values(spark, held, feat, feat, "array<double>", k, others=True)
        ranked = row_numbers(rows.withColumn("_h", seeded_hash(seed, ids)), [], ["_h", *ids], "_i")
        copies = F.lit((top - n) // n) + (F.col("_i") <= (top - n) % n).cast("int")
        grown = (ranked.withColumn("_copies", copies).where(F.col("_copies") > 0)
                 .withColumn("_near", near(F.col(feat), F.xxhash64(*ids)))
                 .withColumn("_near", F.when(F.size("_near") > 0, F.col("_near")).otherwise(F.array(feat)))
                 .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
        pick = (F.pmod(seeded_hash(seed + 1, [*ids, "_j"]), F.size("_near")) + 1).cast("int")
        grown = grown.withColumn("_z", F.element_at("_near", pick)).withColumn("_u", seeded_uniform(seed + 2, [*ids, "_j"]))
        out = out.unionByName(grown.select(*ids, F.zip_with(feat, "_z", lambda x, z: x + F.col("_u") * (z - x)).alias(feat),
                                           label, F.lit(True).alias("synthetic")))
    return out
