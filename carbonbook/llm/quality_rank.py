"""Quality scores learned from preference pairs (Bradley-Terry ranking).

Every labelled good text is preferred to labelled bad ones. The chance that one text beats another is
logistic in the difference of their features, which gives each text a score of its own; a curve then
turns scores into the chance of a good label, and a quantile of the scores sets the cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import (ALPHANUMERIC, LOWER, NOT_BLANK, RangeHash, byte_class, map_columns, mix, spans,
                                 text_slices)
from carbonbook.llm.labelled import fit_logistic, labelled_sample, probability

_UPPER, _DIGIT = byte_class([(0x41, 0x5A)]), byte_class([(0x30, 0x39)])
_SIGNS = [byte_class([(ord(c), ord(c)) for c in group]) for group in ("#$%&*<>", "!?", "|", ".,;:", "\n")]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text: shares of letters, signs and repeated words, and lengths."""
    parts = []
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = spans(NOT_BLANK[data], offsets)
        words, size = np.diff(first), np.maximum(np.diff(offsets), 1)

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        count = np.maximum(words, 1)
        hashes = RangeHash(LOWER[data]).of(starts, ends)
        owner = np.repeat(np.arange(len(words)), words)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        keyed = np.sort(mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1))) >> np.uint64(20) | (owner.astype(np.uint64) << np.uint64(44)))
        new = np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]
        distinct = np.bincount((keyed[new] >> np.uint64(44)).astype(np.int64), minlength=len(words))
        shares = np.column_stack([
            *(per_text(table[data], offsets) / size for table in (_UPPER, _DIGIT, *_SIGNS)),
            per_text(~ALPHANUMERIC[data] & NOT_BLANK[data], offsets) / size,
            per_text(same, first) / count, 1 - distinct / count,
        ])
        lengths = np.column_stack([np.log1p(words), np.log1p(np.diff(offsets)) - np.log1p(words)])
        parts.append(np.hstack([shares, np.sqrt(shares), lengths, lengths ** 2]))
    return np.vstack([*parts, np.zeros((0, 24))])


@dataclass
class QualityModel:
    """The features' means, scales and weights, and the curve from scores to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    line: np.ndarray

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        return probability(self.strength(text_features(texts)), self.line)


def train_quality(sample: pa.Table, pairs: int = 60_000) -> QualityModel:
    """Fit the ranking on labelled texts (columns text and label) by at most ``pairs`` preferences.

    Without texts of both classes every text gets the share of good labels as its score.
    """
    labels = np.asarray(sample["label"]).astype(float)
    features = text_features(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        width = features.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), np.array([0.0, np.log(share / (1 - share))]))
    model = QualityModel(features.mean(0), features.std(0) + 1e-6, np.zeros(0), np.zeros(2))
    scaled = np.clip((features - model.mean) / model.scale, -8, 8)
    draw = np.random.default_rng(5)
    won, lost = draw.choice(good, pairs), draw.choice(bad, pairs)
    model.weights = fit_logistic(scaled[won] - scaled[lost], np.ones(pairs), ridge=1e-4)
    model.line = fit_logistic(np.c_[scaled @ model.weights, np.ones(len(labels))], labels, ridge=1e-5)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, kept_out: Column | None = None,
                  per_class: int = 3000) -> QualityModel:
    """Train on a sample of at most ``per_class`` labelled documents of each class."""
    return train_quality(labelled_sample(docs, labels, "quality", per_class, kept_out))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch):
        yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=["doc_id", "score"])

    return map_columns(docs, score, ["doc_id", "text"], "doc_id long, score double")


def above_quantile(scored: DataFrame, lowest_share: float) -> DataFrame:
    """Add ``above_cut``: false for the ``lowest_share`` of rows with the lowest scores.

    The quantile comes from a mergeable sketch with a rank error of 1 in 10,000.
    """
    cut = scored.agg(F.percentile_approx("score", lowest_share, 10_000).alias("cut"))
    return scored.withColumn("above_cut", F.col("score") > cut.scalar())
