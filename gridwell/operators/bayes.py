"""Gaussian naive Bayes from sums that Spark keeps per class, also for many held-out parts of the data at once.

A model is an array with one entry per class, so that a row meets all classes in one
expression and is never copied.  Sums are taken around each class's own mean, which
keeps their digits for values far from zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMOOTHING = 1e-9  # share of the largest feature variance that is added to every variance


def class_model(count: Column, total: Column, label: Column, means: Sequence[Column], variances: Sequence[Column],
                widest: Column, smoothing: float) -> Column:
    """One class's entry: its name, the constant part of its score, and per feature the mean and the weight of a deviation."""
    spreads = [v + widest * smoothing for v in variances]
    base = F.log(count / total) - sum((F.log(s * 2 * math.pi) for s in spreads), F.lit(0.0)) / 2
    return F.struct(label.alias("label"), base.alias("base"), F.array(*means).alias("means"),
                    F.array(*[0.5 / s for s in spreads]).alias("weights"))


def best_class(model: Column, features: Sequence[Column]) -> Column:
    """``label`` and ``probability`` of the likeliest class, the smaller name on ties; null for an empty model."""
    x = F.array(*features)

    def score(entry: Column) -> Column:
        gaps = F.zip_with(F.zip_with(x, entry["means"], lambda a, b: a - b), entry["weights"], lambda d, w: d * d * w)
        return F.struct((F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g) - entry["base"]).alias("cost"),
                        entry["label"].alias("label"))

    scores = F.transform(model, score)
    best = F.array_min(scores)
    others = F.aggregate(scores, F.lit(0.0), lambda total, s: total + F.exp(best["cost"] - s["cost"]))
    return F.when(F.size(model) > 0, F.struct(best["label"].alias("label"), (1 / others).alias("probability")))


def held_out_models(rows: DataFrame, key: str, feats: Sequence[str], label: str, later: bool = True,
                    smoothing: float = SMOOTHING) -> DataFrame:
    """For every value of ``key`` the model of all rows with other keys, or with ``later=False`` with smaller ones only.

    Returns ``key``, ``n_train`` and ``model``, which is empty where there are no such
    rows or no feature varies among them.  The rows are read twice, however many
    keys there are: each model is put together from the sums of the keys before and
    after its own, never by taking a key's sums away again, which would lose digits.
    Features must not be null, and the labels must be few.
    """
    feats = list(feats)
    places = range(len(feats))
    centres = rows.groupBy(label).agg(*[F.avg(f).alias(f"c{i}") for i, f in enumerate(feats)])
    near = rows.join(F.broadcast(centres), label)
    kinds = {"s": (F.sum, lambda f, c: f - c), "q": (F.sum, lambda f, c: (f - c) * (f - c)),
             "lo": (F.min, lambda f, c: f), "hi": (F.max, lambda f, c: f)}
    parts = near.groupBy(key, label).agg(F.count("*").alias("n"), *[
        fn(value(F.col(f), F.col(f"c{i}"))).alias(f"{k}{i}") for i, f in enumerate(feats) for k, (fn, value) in kinds.items()])
    every = parts.select(key).distinct().crossJoin(F.broadcast(centres)).join(parts, [key, label], "left")

    order = Window.partitionBy(label).orderBy(key)
    frames = [order.rowsBetween(Window.unboundedPreceding, -1)] + [order.rowsBetween(1, Window.unboundedFollowing)] * later

    def over(name: str, fn) -> Column:
        found = [fn(name).over(w) for w in frames]
        if fn is F.sum:
            return sum((F.coalesce(f, F.lit(0)) for f in found[1:]), F.coalesce(found[0], F.lit(0))).alias(name)
        return (F.least if fn is F.min else F.greatest)(*found, *found[:1]).alias(name)

    rest = every.select(key, label, *[f"c{i}" for i in places], over("n", F.sum), *[
        over(f"{k}{i}", fn) for i in places for k, (fn, _) in kinds.items()]).where("n > 0")
    whole = Window.partitionBy(key)
    shift = [F.col(f"s{i}") / F.col("n") for i in places]
    rest = rest.select(key, label, "n", F.sum("n").over(whole).alias("total"), *[
        x for i in places for x in (
            (F.col(f"c{i}") + shift[i]).alias(f"m{i}"),
            F.greatest(F.col(f"q{i}") / F.col("n") - shift[i] * shift[i], F.lit(0.0)).alias(f"v{i}"),
            (F.max(f"hi{i}").over(whole) - F.min(f"lo{i}").over(whole)).alias(f"range{i}"))])
    rest = rest.select("*", *[(F.sum(F.col(f"m{i}") * F.col("n")).over(whole) / F.col("total")).alias(f"g{i}") for i in places])
    spread = [F.when(F.col(f"range{i}") > 0, F.sum(F.col("n") * (
        F.col(f"v{i}") + (F.col(f"m{i}") - F.col(f"g{i}")) * (F.col(f"m{i}") - F.col(f"g{i}")))).over(whole) / F.col("total"))
        .otherwise(0.0) for i in places]
    rest = rest.withColumn("widest", F.greatest(*spread, F.lit(0.0)))
    entry = class_model(F.col("n"), F.col("total"), F.col(label), [F.col(f"m{i}") for i in places],
                        [F.col(f"v{i}") for i in places], F.col("widest"), smoothing)
    models = rest.groupBy(key).agg(F.sum("n").alias("n_train"), F.collect_list(F.when(F.col("widest") > 0, entry)).alias("model"))
    return parts.select(key).distinct().join(models, key, "left").select(
        key, F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("model", F.array().cast(models.schema["model"].dataType)).alias("model"))


def held_out_predictions(rows: DataFrame, key: str, feats: Sequence[str], label: str, later: bool = True) -> DataFrame:
    """``rows`` with ``n_train`` and the ``prediction`` of the model that has not seen their key (null without a model)."""
    models = held_out_models(rows, key, feats, label, later)
    return (rows.join(models, key).withColumn("prediction", best_class(F.col("model"), [F.col(f) for f in feats])["label"])
            .drop("model"))


def accuracy_by_key(predicted: DataFrame, key: str, label: str) -> DataFrame:
    """``key, n_train, n_test, accuracy``; the accuracy is null where no model could be fitted."""
    hit = (F.col("prediction") == F.col(label)).cast("double")
    return predicted.groupBy(key).agg(F.max("n_train").alias("n_train"), F.count("*").alias("n_test"), F.avg(hit).alias("accuracy"))
