"""Bounded training samples and a small logistic fit, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 30


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from the CRC-32 of its id written as text; null ids have no fold."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int) -> DataFrame:
    """``text, label`` of labelled documents, about ``max_rows`` of each class at most.

    ``labels`` holds the rows that may be learned from.  A document labelled
    more than once counts as 1 if any of its labels is 1.  The choice depends
    on a hash of the id alone, so repeated runs choose the same documents.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0)
    for value, n in sizes.items():
        share = F.when(F.col("label") == value, int(SLOTS * min(1.0, max_rows / n))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)) < share)
    # At most about 2 * max_rows ids and labels, so the broadcast has a fixed bound.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton steps; the last one is the intercept.

    Classes are weighted equally.  With one class or no rows the score is the
    constant that names that class (0.5 without rows).
    """
    z = np.column_stack([x, np.ones(len(x))]) if len(x) else np.zeros((0, x.shape[1] + 1))
    w = np.zeros(z.shape[1])
    if len(np.unique(y)) < 2:
        w[-1] = 0.0 if not len(y) else (5.0 if y[0] else -5.0)
        return w
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (weight * (p - y)) + penalty * w
        curvature = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        w -= step
        if np.abs(step).max() < 1e-7:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
