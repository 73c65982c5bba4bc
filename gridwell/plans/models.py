"""Design B learning jobs: splits, classifiers, regressors, tuning and scores.

Classification rows are 250 ms grid rows with exactly one activity set
(``label_strict``), split 70/30 per activity by a seeded hash.  Regression
rows are 60 s grid rows with heart rate and nine motion channels present,
split in time per participant (first 90% train).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import learn
from gridwell.operators.neighbors import knn
from gridwell.operators.series import with_positions
from gridwell.operators.splits import by_time, leading, stratified
from gridwell.plans.common import COARSE_MS, FINE_MS, GRID_BLOCK_STEPS, Wearable
from gridwell.plans.wearable_grid import collapsed_labels
from gridwell.session import scratch_dir

ACC6 = ["acc_phone_x", "acc_phone_y", "acc_phone_z", "acc_watch_x", "acc_watch_y", "acc_watch_z"]
MOTION9 = ACC6[:3] + ACC6[3:] + ["gyr_phone_x", "gyr_phone_y", "gyr_phone_z"]
IDS = ["participant", "step"]
SPLIT_SEED = 7
TRAIN_SHARE = 0.7
TIME_TRAIN_SHARE = 0.9


# ---------------------------------------------------------------- splits

def labelled_rows(src: Wearable) -> DataFrame:
    g = collapsed_labels(src.grid(FINE_MS))
    return g.where(F.col("label_strict").isNotNull()).withColumn("label", F.col("label_strict"))


def stratified_rows(src: Wearable) -> DataFrame:
    return stratified(labelled_rows(src), "label", IDS, TRAIN_SHARE, SPLIT_SEED)


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """70/30 split of clearly labelled rows, exact per activity, fixed by a seed."""
    return stratified_rows(Wearable(spark, folder)).select("participant", "step", "label", "split")


def split_temporal(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    src = Wearable(spark, folder)
    rows = src.positioned(src.grid(FINE_MS).select(*IDS))
    return leading(rows, ["participant"], "pos", fraction).select("participant", "step", "split")


def split_by_time(spark: SparkSession, folder: str, t0: str = "2026-03-02 00:00:00",
                  t1: str = "2026-03-23 00:00:00", t2: str = "2026-03-30 00:00:00") -> DataFrame:
    src = Wearable(spark, folder)
    return by_time(src.grid(FINE_MS).select("participant", "step", "ts"), "ts", t0, t1, t2)


def classifier_rows(src: Wearable, feats=ACC6) -> DataFrame:
    rows = stratified_rows(src)
    ok = None
    for f in feats:
        ok = F.col(f).isNotNull() if ok is None else ok & F.col(f).isNotNull()
    return rows.where(ok).select(*IDS, "label", "split", *feats).persist()


def _train_test(rows: DataFrame):
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


# ------------------------------------------------------------ classifiers

def naive_bayes_predictions(src: Wearable) -> DataFrame:
    train, test = _train_test(classifier_rows(src))
    return learn.gaussian_nb(train, test.select(*IDS, "label", *ACC6), ACC6, "label")


def classify_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return naive_bayes_predictions(Wearable(spark, folder)).select(*IDS, "label", "prediction", "probability")


def knn_vote_predictions(src: Wearable, k: int = 5) -> DataFrame:
    train, test = _train_test(classifier_rows(src))
    nb = knn(test, train, IDS, IDS, ACC6, k, exclude_self=False, payload=["label"])
    votes = nb.groupBy("q_participant", "q_step", "nb_label").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("q_participant", "q_step").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("nv"), F.col("nb_label").alias("l"))))[0]
        .alias("_b"))
    pred = best.select(F.col("q_participant").alias("participant"), F.col("q_step").alias("step"),
                       F.col("_b")["l"].alias("prediction"), (-F.col("_b")["nv"]).cast("int").alias("votes"))
    return test.select(*IDS, "label").join(pred, on=IDS, how="inner")


def classify_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return knn_vote_predictions(Wearable(spark, folder), k).select(*IDS, "label", "prediction", "votes")


def _write_nodes(pipe, path: str, spark: SparkSession) -> DataFrame:
    """Save the fitted tree model and expose its node table (the saved model's data)."""
    model = pipe.stages[-1]
    model.write().overwrite().save(path)
    return spark.read.parquet(f"{path}/data")


def classify_tree(spark: SparkSession, folder: str, min_leaf: int = 2, out_dir: str | None = None) -> DataFrame:
    """Decision tree with a minimum leaf size; the fitted tree is exported as a node table."""
    src = Wearable(spark, folder)
    train, test = _train_test(classifier_rows(src))
    scored, pipe, _ = learn.fit_mllib_classifier(learn.tree_classifier(min_leaf), train, test, ACC6, "label")
    path = out_dir or scratch_dir(spark, "tree_model")
    _write_nodes(pipe, path, spark)
    return scored.select(*IDS, "label", F.col("_pred").alias("prediction"))


def importances_table(pipe, feats) -> list[tuple[str, float]]:
    imp = pipe.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(feats, imp)]


def classify_forest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    src = Wearable(spark, folder)
    train, test = _train_test(classifier_rows(src))
    scored, pipe, _ = learn.fit_mllib_classifier(learn.forest_classifier(), train, test, ACC6, "label")
    path = out_dir or scratch_dir(spark, "forest_importances")
    spark.createDataFrame(importances_table(pipe, ACC6), "feature string, importance double") \
        .write.mode("overwrite").parquet(path)
    return scored.select(*IDS, "label", F.col("_pred").alias("prediction"), F.col("_prob").alias("probability"))


def classify_mlp(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    train, test = _train_test(classifier_rows(src))
    n_classes = train.select("label").distinct().count()
    est = learn.mlp_classifier(len(ACC6), max(2, n_classes))
    scored, _, _ = learn.fit_mllib_classifier(est, train, test, ACC6, "label")
    return scored.select(*IDS, "label", F.col("_pred").alias("prediction"), F.col("_prob").alias("probability"))


def classify_kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    train, test = _train_test(classifier_rows(src))
    scored = learn.kernel_svm(train, test, ACC6, "label")
    return scored.select(*IDS, "label", F.col("_pred").alias("prediction"), F.col("_prob").alias("margin"))


def accuracy_of(pred: DataFrame, model: str) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return pred.agg(F.lit(model).alias("model"), F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")) \
        .withColumn("deviation", F.sqrt(F.col("accuracy") * (1 - F.col("accuracy")) / F.col("n")))


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy with sqrt(a(1-a)/n) per deterministic classifier."""
    src = Wearable(spark, folder)
    nb = accuracy_of(naive_bayes_predictions(src), "naive_bayes")
    kn = accuracy_of(knn_vote_predictions(src), "knn")
    return nb.unionByName(kn).select("model", F.col("n").cast("long"), "accuracy", "deviation")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (label, prediction) on test rows over all class pairs, with row shares."""
    src = Wearable(spark, folder)
    rows = classifier_rows(src)
    pred = naive_bayes_predictions(src)
    classes = rows.select(F.col("label").alias("c")).distinct()
    grid = classes.select(F.col("c").alias("label")).join(classes.select(F.col("c").alias("prediction")),
                                                          how="inner", on=F.lit(True))
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_label = pred.groupBy("label").agg(F.count(F.lit(1)).alias("_tot"))
    out = grid.join(counts, ["label", "prediction"], "left").join(per_label, "label", "left")
    return out.select("label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("_tot")).alias("share"))


# --------------------------------------------------------------- tuning

def grid_search(spark: SparkSession, folder: str, folds: int = 3, seed: int = 13) -> DataFrame:
    """3-fold cross-validated accuracy of decision trees over depth x leaf size."""
    src = Wearable(spark, folder)
    train, _ = _train_test(classifier_rows(src))
    train = train.withColumn("_fold", (F.pmod(F.xxhash64(F.lit(seed), "participant", "step"), F.lit(folds)))
                             .cast("int"))
    coder = learn.label_coder("label").fit(train)
    tree = learn.tree_classifier()
    depths, leaves = [2, 4, 6, 8], [1, 2, 5, 10]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, depths).addGrid(tree.minInstancesPerNode, leaves).build()
    pipe = Pipeline(stages=[learn.features_vector(ACC6), coder, tree])
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, foldCol="_fold",
                        evaluator=MulticlassClassificationEvaluator(labelCol="_y", metricName="accuracy"),
                        parallelism=4, seed=seed)
    model = cv.fit(train)
    rows = []
    for pm, acc in zip(grid, model.avgMetrics):
        rows.append((int(pm[tree.maxDepth]), int(pm[tree.minInstancesPerNode]), float(acc)))
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    return spark.createDataFrame([(d, m, a, (d, m) == best[:2]) for d, m, a in rows],
                                 "max_depth int, min_leaf int, cv_accuracy double, best boolean")


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test accuracy along tree leaf size and logistic penalty."""
    src = Wearable(spark, folder)
    rows = classifier_rows(src)
    train, test = _train_test(rows)
    n_train, n_test = train.count(), test.count()
    both = train.withColumn("_part", F.lit("train")).unionByName(test.withColumn("_part", F.lit("test")))
    out = []
    curves = [("tree_min_leaf", float(v), learn.tree_classifier(v)) for v in (1, 2, 5, 10)]
    curves += [("logistic_penalty", v, learn.logistic_classifier(v)) for v in (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)]
    for curve, value, est in curves:
        scored, _, _ = learn.fit_mllib_classifier(est, train, both, ACC6, "label")
        acc = scored.groupBy("_part").agg(F.avg((F.col("_pred") == F.col("label")).cast("double")).alias("a"))
        got = {r["_part"]: r["a"] for r in acc.collect()}
        out.append((curve, value, n_train, n_test, got.get("train"), got.get("test")))
    return spark.createDataFrame(out, "curve string, value double, n_train bigint, n_test bigint, "
                                      "train_accuracy double, test_accuracy double")


def model_importances(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Feature importances of a fitted forest and tree, and the tree's node table, as tables."""
    src = Wearable(spark, folder)
    train, test = _train_test(classifier_rows(src))
    _, forest, _ = learn.fit_mllib_classifier(learn.forest_classifier(), train, test, ACC6, "label")
    _, tree, _ = learn.fit_mllib_classifier(learn.tree_classifier(), train, test, ACC6, "label")
    path = out_dir or scratch_dir(spark, "model_details")
    nodes = _write_nodes(tree, f"{path}/tree", spark)
    nodes.write.mode("overwrite").parquet(f"{path}/tree_nodes")
    rows = [("forest", f, v) for f, v in importances_table(forest, ACC6)]
    rows += [("tree", f, v) for f, v in importances_table(tree, ACC6)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


# ------------------------------------------------------------ regression

def regression_rows(src: Wearable, feats=MOTION9) -> DataFrame:
    """60 s rows with heart rate and ``feats`` present; first 90% of each participant train."""
    g = src.grid(COARSE_MS)
    ok = F.col("hr_watch_rate").isNotNull()
    for f in feats:
        ok = ok & F.col(f).isNotNull()
    rows = g.where(ok).select(*IDS, "hr_watch_rate", *feats)
    rows = with_positions(rows, ["participant"], ["step"], F.floor(F.col("step") / GRID_BLOCK_STEPS))
    return leading(rows, ["participant"], "pos", TIME_TRAIN_SHARE).persist()


def knn_regression_predictions(src: Wearable, k: int = 5) -> DataFrame:
    rows = regression_rows(src)
    train, test = _train_test(rows)
    nb = knn(test, train, IDS, IDS, MOTION9, k, payload=["hr_watch_rate"])
    pred = nb.groupBy("q_participant", "q_step").agg(F.avg("nb_hr_watch_rate").alias("prediction"))
    pred = pred.select(F.col("q_participant").alias("participant"), F.col("q_step").alias("step"), "prediction")
    return test.select(*IDS, "pos", "hr_watch_rate").join(pred, on=IDS, how="inner")


def regress_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return knn_regression_predictions(Wearable(spark, folder), k).select(*IDS, "hr_watch_rate", "prediction")


def regress_tree(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _train_test(regression_rows(Wearable(spark, folder)))
    scored, _ = learn.fit_mllib_regressor(learn.tree_regressor(), train, test, MOTION9, "hr_watch_rate")
    return scored.select(*IDS, "hr_watch_rate", "prediction")


def regress_forest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    train, test = _train_test(regression_rows(Wearable(spark, folder)))
    scored, pipe = learn.fit_mllib_regressor(learn.forest_regressor(), train, test, MOTION9, "hr_watch_rate")
    path = out_dir or scratch_dir(spark, "forest_regressor_importances")
    spark.createDataFrame(importances_table(pipe, MOTION9), "feature string, importance double") \
        .write.mode("overwrite").parquet(path)
    return scored.select(*IDS, "hr_watch_rate", "prediction")


def regress_linear_svr(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """Linear SVR (epsilon 0, C = 1) on features standardised by train rows."""
    rows = regression_rows(Wearable(spark, folder))
    train, test = _train_test(rows)
    tr, te = learn.standardise(train, [train, test], MOTION9)
    coef = learn.linear_svr(tr, MOTION9, "hr_watch_rate", c)
    return te.select(*IDS, "hr_watch_rate", learn.linear_prediction(coef, MOTION9).alias("prediction"))


def regress_mlp(spark: SparkSession, folder: str, units: int = 100, ridge: float = 1e-3, seed: int = 3) -> DataFrame:
    """Feed-forward regressor: a fixed seeded tanh hidden layer with a least-squares readout."""
    rows = regression_rows(Wearable(spark, folder))
    train, test = _train_test(rows)
    tr, te = learn.standardise(train, [train, test], MOTION9)
    hidden = learn.random_hidden_layer(MOTION9, units, seed)
    names = [f"_h{j}" for j in range(units)]
    tr = tr.select("*", *hidden)
    te = te.select("*", *hidden)
    coef = learn.least_squares(tr, names, "hr_watch_rate", ridge * tr.count())
    return te.select(*IDS, "hr_watch_rate", learn.linear_prediction(coef, names).alias("prediction"))


def error_summary(pred: DataFrame) -> DataFrame:
    e2 = (F.col("prediction") - F.col("hr_watch_rate")) ** 2
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(e2).alias("mse"), F.stddev_samp(e2).alias("mse_std")) \
        .select(F.col("n").cast("long"), "mse", "mse_std", F.sqrt("mse").alias("rmse"))


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    return error_summary(knn_regression_predictions(Wearable(spark, folder)))


def washout_error(spark: SparkSession, folder: str, washout: int = 10) -> DataFrame:
    """Error after dropping each participant's first ``washout`` test rows."""
    pred = knn_regression_predictions(Wearable(spark, folder))
    first_test = pred.groupBy("participant").agg(F.min("pos").alias("_p0"))
    kept = pred.join(first_test, "participant").where(F.col("pos") - F.col("_p0") >= washout)
    return error_summary(kept)

