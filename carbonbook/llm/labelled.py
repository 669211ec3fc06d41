"""Bounded samples of labelled documents, and small logistic fits for the trained operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose labels no model may learn: crc32 of the id as text picks a fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    kept_out: Column | None = None) -> pa.Table:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class, chosen by hash.

    Rows without a label or text, and those ``kept_out`` names, are left out.
    """
    known = (labels.where(F.col(label).isin(0, 1)).where(F.lit(True) if kept_out is None else ~kept_out)
             .select("doc_id", F.col(label).cast("int").alias("label")))
    parts = [known.where(F.col("label") == value)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").toArrow()


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float = 1e-3,
                 weights: np.ndarray | None = None, steps: int = 60) -> np.ndarray:
    """Logistic regression by damped Newton steps; the last feature may be a constant 1."""
    w = np.zeros(features.shape[1])
    share = np.ones(len(targets)) if weights is None else weights
    share = share / max(share.sum(), 1e-12)

    def loss(v):
        return share @ np.logaddexp(0, -(2 * targets - 1) * (features @ v)) + ridge / 2 * v @ v

    now = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -40, 40)))
        gradient = features.T @ (share * (p - targets)) + ridge * w
        curve = (features * (share * p * (1 - p) + 1e-12)[:, None]).T @ features + ridge * np.eye(len(w))
        move, size = np.linalg.solve(curve, gradient), 1.0
        while (new := loss(w - size * move)) > now and size > 1e-6:
            size /= 2
        w, done, now = w - size * move, now - new < 1e-10, new
        if done:
            break
    return w


def probability(margins: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The logistic curve over ``line[0] * margin + line[1]``."""
    return 1 / (1 + np.exp(-np.clip(line[0] * margins + line[1], -40, 40)))
