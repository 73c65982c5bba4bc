"""Learners on grid rows: MLlib estimators plus the few MLlib lacks.

Labels are coded in ascending binary string order, so class ``i`` is the
i-th smallest label.  Fitted things that reach the driver are model sized
(class statistics, coefficient vectors, Gram matrices), never rows.

* Gaussian naive Bayes is written out as expressions over per-class means and
  variances (a map-side combined aggregate, broadcast by size).
* Kernel SVM uses random Fourier features (Rahimi & Recht 2007) of an RBF
  kernel, computed anew in every pass, and one-vs-rest linear SVMs.
* Linear support vector regression with epsilon = 0 minimises
  ``0.5 |w|^2 + C sum |r|`` by iteratively reweighted least squares: each
  round is one aggregate of a weighted Gram matrix.
* The feed-forward regressor is a seeded random hidden layer with a trained
  ridge readout (the hidden layer is not trained).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.operators.bayes import best_class, class_model


def features_vector(feats: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(feats), outputCol=out, handleInvalid="error")


def label_coder(label: str) -> StringIndexer:
    return StringIndexer(inputCol=label, outputCol="_y", stringOrderType="alphabetAsc")


def class_names(coder_model) -> list[str]:
    return list(coder_model.labels)


def _name_of(idx: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), (idx + 1).cast("int"))


def fit_mllib_classifier(estimator, train: DataFrame, test: DataFrame, feats: Sequence[str], label: str):
    """Fit ``estimator`` on train rows and return (test predictions, pipeline model, class names).

    Predictions carry ``prediction`` (a class name) and ``probability`` of
    that class when the model has one, else ``margin``.
    """
    coder = label_coder(label).fit(train)
    names = class_names(coder)
    pipe = Pipeline(stages=[features_vector(feats), coder, estimator]).fit(train)
    scored = pipe.transform(test.withColumn(label, F.coalesce(F.col(label), F.lit(names[0]))))
    pred = _name_of(F.col("prediction"), names)
    out = scored.withColumn("_pred", pred)
    if "probability" in scored.columns:
        p = vector_to_array("probability")
        out = out.withColumn("_prob", F.element_at(p, (F.col("prediction") + 1).cast("int")))
    elif "rawPrediction" in scored.columns:
        out = out.withColumn("_prob", F.array_max(vector_to_array("rawPrediction")))
    return out, pipe, names


def tree_classifier(min_leaf: int = 2, max_depth: int = 20, seed: int = 5) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="_y", featuresCol="features", minInstancesPerNode=min_leaf,
                                  maxDepth=max_depth, maxBins=256, seed=seed)


def forest_classifier(trees: int = 50, max_depth: int = 12, seed: int = 5) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="_y", featuresCol="features", numTrees=trees, maxDepth=max_depth,
                                  maxBins=128, seed=seed)


def naive_bayes_classifier() -> NaiveBayes:
    """Gaussian naive Bayes on feature vectors, for feature sets of hundreds of columns."""
    return NaiveBayes(labelCol="_y", featuresCol="features", modelType="gaussian")


def mlp_classifier(n_features: int, n_classes: int, hidden: int = 250, iters: int = 500,
                   seed: int = 5) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(labelCol="_y", featuresCol="features",
                                          layers=[n_features, hidden, n_classes], maxIter=iters, seed=seed)


def logistic_classifier(reg: float) -> LogisticRegression:
    return LogisticRegression(labelCol="_y", featuresCol="features", regParam=reg, family="multinomial",
                              maxIter=200)


# ---------------------------------------------------------------- naive Bayes

def gaussian_nb(train: DataFrame, test: DataFrame, feats: Sequence[str], label: str,
                smoothing: float = 1e-9) -> DataFrame:
    """Gaussian naive Bayes; adds ``prediction`` and ``probability`` to test rows.

    Per class: prior share, feature means and population variances plus
    ``smoothing`` times the largest feature variance over all train rows.
    Ties between classes go to the smaller class name.  Without train rows, or
    if no feature varies among them, there is no model and no row comes back.
    """
    feats = list(feats)
    places = range(len(feats))
    total = train.agg(F.count("*").alias("total"), *[F.var_pop(f).alias(f"w{i}") for i, f in enumerate(feats)])
    total = total.select("total", F.greatest(*[f"w{i}" for i in places], F.lit(0.0)).alias("widest"))
    classes = train.groupBy(label).agg(F.count("*").alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)],
                                       *[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(feats)])
    entry = class_model(F.col("n"), F.col("total"), F.col(label), [F.col(f"m{i}") for i in places],
                        [F.col(f"v{i}") for i in places], F.col("widest"), smoothing)
    model = classes.crossJoin(F.broadcast(total)).agg(F.collect_list(F.when(F.col("widest") > 0, entry)).alias("_model"))
    best = best_class(F.col("_model"), [F.col(f) for f in feats])
    return (test.crossJoin(F.broadcast(model)).where(F.size("_model") > 0).withColumn("_best", best)
            .select(*test.columns, F.col("_best.label").alias("prediction"), "_best.probability"))


def standardise(train: DataFrame, frames: Sequence[DataFrame], feats: Sequence[str]) -> list[DataFrame]:
    """Centre and scale ``feats`` by train means and sample deviations (0 deviation leaves 1)."""
    stats = train.agg(*[F.avg(f).alias(f"_mu{i}") for i, f in enumerate(feats)],
                      *[F.stddev_samp(f).alias(f"_sd{i}") for i, f in enumerate(feats)])
    out = []
    for df in frames:
        j = df.crossJoin(F.broadcast(stats))
        cols = []
        for c in df.columns:
            if c in feats:
                i = list(feats).index(c)
                sd = F.when(F.coalesce(F.col(f"_sd{i}"), F.lit(0.0)) > 0, F.col(f"_sd{i}")).otherwise(1.0)
                cols.append(((F.col(c) - F.col(f"_mu{i}")) / sd).alias(c))
            else:
                cols.append(F.col(c))
        out.append(j.select(*cols))
    return out


def descend_together(evaluate, start: np.ndarray, rounds: int, memory: int = 10,
                     tolerance: float = 1e-5) -> np.ndarray:
    """Minimise one function per column of ``start`` by limited-memory BFGS, all columns in the same passes.

    ``evaluate`` takes a point per column and returns their values and
    gradients.  A column whose step does not lower its value enough tries a
    shorter one in the next pass, while the others go on.  A column is done when a
    step lowers its value by less than ``tolerance`` of the first one.
    """
    at = start.astype(float)
    value, slope = evaluate(at)
    least = tolerance * np.abs(value)
    heading = -slope / np.maximum(np.linalg.norm(slope, axis=0), 1.0)
    pairs: list[list] = [[] for _ in value]
    step, going = np.ones(len(value)), set(range(len(value)))
    for _ in range(rounds):
        if not going:
            break
        trial = at + step * heading
        new_value, new_slope = evaluate(trial)
        for j in sorted(going):
            fall = step[j] * (heading[:, j] @ slope[:, j])
            if new_value[j] > value[j] + 1e-4 * fall:
                # The lowest point of the parabola through both values.
                step[j] *= min(max(-fall / (2 * (new_value[j] - value[j] - fall)), 0.05), 0.5)
                if step[j] < 1e-6:
                    going.discard(j)
                continue
            moved, bent = trial[:, j] - at[:, j], new_slope[:, j] - slope[:, j]
            if moved @ bent > 1e-12 * (moved @ moved):
                pairs[j] = [*pairs[j], (moved, bent)][-memory:]
            if value[j] - new_value[j] <= least[j]:
                going.discard(j)
            at[:, j], value[j], slope[:, j], step[j] = trial[:, j], new_value[j], new_slope[:, j], 1.0
            way, shares = -slope[:, j], []
            for s, y in reversed(pairs[j]):
                shares.append(s @ way / (s @ y))
                way = way - shares[-1] * y
            if pairs[j]:
                s, y = pairs[j][-1]
                way = way * (s @ y) / (y @ y)
            for (s, y), share in zip(pairs[j], reversed(shares)):
                way = way + (share - y @ way / (s @ y)) * s
            heading[:, j] = way
    return at


def hinge_readout(train: DataFrame, feats: Sequence[str], code: str, n_classes: int, fmap, dims: int, reg: float,
                  rounds: int = 100) -> np.ndarray:
    """Weights ``(1 + dims) x n_classes`` of one-vs-rest linear SVMs on ``fmap`` of the features.

    All classes are fitted in the same passes.  A pass maps the features anew
    and sends on one model-sized row per task, so the mapped vectors, ``dims``
    numbers a row, are never stored.  ``fmap`` gives features of variance
    ``1 / dims``; the penalty applies to them scaled to variance 1.
    """
    feats, scale = list(feats), math.sqrt(dims)
    train, n = train.select(*feats, code), max(train.count(), 1)
    # At most one task per core, and fewer for few rows: starting tasks is most of a short pass.
    tasks = min(math.ceil(n / 5000), train.sparkSession.sparkContext.defaultParallelism)
    train = train.coalesce(tasks).persist()

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(batches):
            total = np.zeros((dims + 2, n_classes))
            for pdf in batches:
                rows, codes = pdf[feats].to_numpy(dtype=float), pdf[code].to_numpy(dtype=int)
                for i in range(0, len(rows), 1024):
                    x = fmap(rows[i:i + 1024]) * scale
                    y = np.where(codes[i:i + 1024, None] == np.arange(n_classes), 1.0, -1.0).astype(x.dtype)
                    short = 1 - y * (weights[0] + x @ weights[1:].astype(x.dtype))
                    y[short <= 0] = 0.0
                    total[0] += np.maximum(short, 0).sum(axis=0)
                    total[1] -= y.sum(axis=0)
                    total[2:] -= x.T @ y
            yield pd.DataFrame({"part": [total.ravel().tolist()]})

        parts = train.mapInPandas(part, "part array<double>").collect()
        total = sum(np.array(r["part"]) for r in parts).reshape(dims + 2, n_classes) / n
        total[0] += reg / 2 * (weights[1:] ** 2).sum(axis=0)
        total[2:] += reg * weights[1:]
        return total[0], total[1:]

    weights = descend_together(evaluate, np.zeros((dims + 1, n_classes)), rounds)
    train.unpersist()
    weights[1:] *= scale
    return weights


def kernel_svm(train: DataFrame, test: DataFrame, feats: Sequence[str], label: str, dims: int = 300,
               sigma: float = 1.0, reg: float = 1e-4, seed: int = 3) -> DataFrame:
    """RBF-kernel SVM through random Fourier features and one-vs-rest linear SVMs.

    Test rows come back with ``_pred``, the class of the highest score, and
    ``_prob``, that score.
    """
    tr, te = standardise(train, [train, test], feats)
    coder = label_coder(label).fit(tr)
    names = class_names(coder)
    fmap = random_feature_map(len(feats), dims, "fourier", seed, sigma, np.float32)
    weights = hinge_readout(coder.transform(tr), feats, "_y", len(names), fmap, dims, reg)
    scored = readout_scores(te, feats, fmap, weights, test.columns)
    best = F.array_max("_score")
    return scored.select(*test.columns, _name_of(F.array_position("_score", best) - 1, names).alias("_pred"),
                         best.alias("_prob"))


# ----------------------------------------------------------------- regression

def tree_regressor(min_leaf: int = 5, max_depth: int = 12, seed: int = 5) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(labelCol="_t", featuresCol="features", minInstancesPerNode=min_leaf,
                                 maxDepth=max_depth, maxBins=256, seed=seed)


def forest_regressor(trees: int = 50, max_depth: int = 10, seed: int = 5) -> RandomForestRegressor:
    return RandomForestRegressor(labelCol="_t", featuresCol="features", numTrees=trees, maxDepth=max_depth,
                                 maxBins=128, seed=seed)


def fit_mllib_regressor(estimator, train: DataFrame, test: DataFrame, feats: Sequence[str], target: str):
    pipe = Pipeline(stages=[features_vector(feats), estimator]).fit(train.withColumn("_t", F.col(target)))
    scored = pipe.transform(test)
    return scored, pipe


def gram_sums(df: DataFrame, feats: Sequence[str], target: str, weight: Column | None = None):
    """X'WX and X'Wy with an intercept column, from one aggregate (d+1)^2 sums."""
    xs = [F.lit(1.0)] + [F.col(f) for f in feats]
    w = weight if weight is not None else F.lit(1.0)
    aggs = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"g{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * F.col(target)).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    d = len(xs)
    G = np.zeros((d, d))
    b = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            G[i, j] = G[j, i] = row[f"g{i}_{j}"] or 0.0
        b[i] = row[f"b{i}"] or 0.0
    return G, b


def linear_prediction(coef: np.ndarray, feats: Sequence[str]) -> Column:
    z = F.lit(float(coef[0]))
    for c, f in zip(coef[1:], feats):
        z = z + F.lit(float(c)) * F.col(f)
    return z


def least_squares(train: DataFrame, feats: Sequence[str], target: str, ridge: float = 0.0) -> np.ndarray:
    G, b = gram_sums(train, feats, target)
    reg = np.eye(len(b)) * ridge
    reg[0, 0] = 0.0
    return np.linalg.lstsq(G + reg, b, rcond=None)[0]


def linear_svr(train: DataFrame, feats: Sequence[str], target: str, c: float = 1.0, rounds: int = 60,
               floor: float = 1e-6, tolerance: float = 1e-5) -> np.ndarray:
    """Minimise ``0.5 |w|^2 + C sum |y - w.x - b|`` (epsilon 0) by reweighted least squares.

    ``|r| <= (r^2 / a + a) / 2`` for any ``a > 0``, tight at ``a = |r|``; each
    round minimises that bound with ``a`` the previous residuals: a weighted
    ridge problem solved from one Gram aggregate.
    """
    feats = list(feats)
    d = len(feats) + 1
    train = train.select(*feats, target).persist()

    def weighted_gram(coef: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        def part(batches):
            total = np.zeros((d, d + 1))
            for pdf in batches:
                x = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(dtype=float)])
                y = pdf[target].to_numpy(dtype=float)
                w = np.ones(len(y)) if coef is None else c / np.maximum(np.abs(y - x @ coef), floor)
                total += (x * w[:, None]).T @ np.column_stack([x, y])
            yield pd.DataFrame({"part": [total.ravel().tolist()]})

        # One model-sized row per task, added up place by place.
        rows = (train.mapInPandas(part, "part array<double>").select(F.posexplode("part").alias("i", "v"))
                .groupBy("i").agg(F.sum("v").alias("v")).collect())
        total = np.zeros(d * (d + 1))
        for r in rows:
            total[r["i"]] = r["v"]
        total = total.reshape(d, d + 1)
        return total[:, :d], total[:, d]

    coef = np.linalg.lstsq(*weighted_gram(None), rcond=None)[0]
    reg = np.eye(d)
    reg[0, 0] = 0.0
    for _ in range(rounds):
        gram, b = weighted_gram(coef)
        new = np.linalg.solve(gram + reg, b)
        settled = np.max(np.abs(new - coef)) < tolerance * (1 + np.max(np.abs(coef)))
        coef = new
        if settled:
            break
    train.unpersist()
    return coef


def svr_objective(df: DataFrame, coef: np.ndarray, feats: Sequence[str], target: str, c: float = 1.0) -> float:
    loss = df.agg(F.sum(F.abs(F.col(target) - linear_prediction(coef, feats)))).first()[0] or 0.0
    return 0.5 * float(np.sum(coef[1:] ** 2)) + c * loss


def random_hidden_layer(feats: Sequence[str], units: int, seed: int) -> list[Column]:
    """tanh(W x + b) with seeded Gaussian W, b: the fixed hidden layer of the feed-forward regressor."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, 1.0 / math.sqrt(max(1, len(feats))), size=(units, len(feats)))
    b = rng.normal(0.0, 1.0, size=units)
    out = []
    for j in range(units):
        z = F.lit(float(b[j]))
        for i, f in enumerate(feats):
            z = z + F.lit(float(w[j, i])) * F.col(f)
        out.append(F.tanh(z).alias(f"_h{j}"))
    return out


# ------------------------------------------------------ random-feature readouts

def random_feature_map(n_in: int, dims: int, kind: str, seed: int, sigma: float = 1.0, dtype=np.float64):
    """A seeded NumPy feature map: ``fourier`` (RBF kernel, Rahimi & Recht) or ``tanh`` (a random hidden layer).

    Fourier features are computed in ``dtype``; single precision takes a fraction of the time.
    """
    rng = np.random.default_rng(seed)
    if kind == "fourier":
        w = rng.normal(0.0, 1.0 / sigma, size=(n_in, dims))
        b = rng.uniform(0.0, 2 * math.pi, size=dims)
        w, b, scale = w.astype(dtype), b.astype(dtype), math.sqrt(2.0 / dims)
        return lambda x: scale * np.cos(x.astype(dtype, copy=False) @ w + b)
    w = rng.normal(0.0, 1.0 / math.sqrt(max(1, n_in)), size=(n_in, dims))
    b = rng.normal(0.0, 1.0, size=dims)
    return lambda x: np.tanh(x @ w + b)


def ridge_readout(train: DataFrame, feats: Sequence[str], targets: Sequence[str], fmap, dims: int,
                  ridge: float) -> np.ndarray:
    """Ridge weights ``(1 + dims) x len(targets)`` of the targets on ``fmap`` of the features.

    Every task sums its rows' ``Z'Z`` and ``Z'Y`` (model sized) in Arrow
    batches; one aggregate adds the partial sums.  ``ridge`` is scaled by the
    row count and spares the intercept.
    """
    feats, targets = list(feats), list(targets)
    d, k = dims + 1, len(targets)

    def part(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = np.hstack([np.ones((len(pdf), 1)), fmap(pdf[feats].to_numpy(dtype=float))])
            y = pdf[targets].to_numpy(dtype=float)
            p = np.concatenate([(z.T @ z).ravel(), (z.T @ y).ravel()])
            acc = p if acc is None else acc + p
        if acc is not None:
            yield pd.DataFrame({"part": [acc.tolist()]})

    parts = train.select(*feats, *targets).mapInPandas(part, "part array<double>")
    summed = parts.select(F.posexplode("part").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    vec = np.zeros(d * d + d * k)
    for r in summed:
        vec[r["i"]] = r["v"]
    g, b = vec[: d * d].reshape(d, d), vec[d * d:].reshape(d, k)
    reg = np.eye(d) * ridge * max(g[0, 0], 1.0)
    reg[0, 0] = 0.0
    return np.linalg.lstsq(g + reg, b, rcond=None)[0]


def readout_scores(df: DataFrame, feats: Sequence[str], fmap, beta: np.ndarray, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with ``_score``, the readout outputs per row (Arrow batches)."""
    feats, keep = list(feats), list(keep)
    sub = df.select(*keep, *[f for f in feats if f not in keep])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sub.select(*keep).schema.fields)
    schema += ", _score array<double>"

    def score(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = np.hstack([np.ones((len(pdf), 1)), fmap(pdf[feats].to_numpy(dtype=float))])
            out = pdf[keep].copy()
            out["_score"] = list(z @ beta)
            yield out

    return sub.mapInPandas(score, schema)
