"""Toxicity scores from a subsequence string kernel.

The kernel counts, in two words, the common subsequences of three bytes that span at most five, word
ends included. Each gap lowers the weight, so an insult still matches with a letter inserted, dropped
or set apart by signs. A support vector machine learns over Nyström features of landmark words. Because the
decision is linear in the subsequences, the landmarks fold into one weight for each subsequence, and
whole texts are scored by table lookups. A text is as toxic as its worst word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import ALPHANUMERIC, LOWER, NOT_BLANK, map_columns, spans, text_slices
from carbonbook.llm.labelled import fit_logistic, labelled_sample, probability

BUCKETS = 1 << 18
GAP_WEIGHT = 0.6
#: The offsets of the second and third byte from the first.
SHAPES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_CODES = np.random.default_rng(11).integers(0, BUCKETS, (3, 256)).astype(np.uint32)
NO_WORD = -4.0


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts without signs inside or around words, a blank before each, and new offsets.

    All white space becomes a blank and one more ends the array, so every word has two neighbours.
    """
    keep = ALPHANUMERIC[data] | ~NOT_BLANK[data]
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=before[1:])
    counts = np.diff(before[offsets])
    out = np.full(before[-1] + len(counts) + 1, 0x20, np.uint8)
    kept = LOWER[data[keep]]
    kept[~NOT_BLANK[kept]] = 0x20
    out[np.arange(len(kept)) + np.repeat(np.arange(len(counts)) + 1, counts)] = kept
    return out, before[offsets] + np.arange(len(offsets))


def subsequences(data: np.ndarray):
    """For each shape: its span, weight, and the bucket of the subsequence from each position."""
    codes = [table[data] for table in _CODES]
    for second, third in SHAPES:
        n = max(0, len(data) - third)
        yield third, GAP_WEIGHT ** (third - 2), codes[0][:n] ^ codes[1][second:second + n] ^ codes[2][third:third + n]


def scale(lengths: np.ndarray) -> np.ndarray:
    """The norm of a word's subsequence vector, taken as if no subsequence came twice."""
    total = sum(GAP_WEIGHT ** (2 * (third - 2)) * np.maximum(lengths + 2 - third, 0) for _, third in SHAPES)
    return np.sqrt(np.maximum(total, 1.0))


def word_vector(word: bytes) -> dict[int, float]:
    """The normed subsequence vector of a word with a blank on either side."""
    vector: dict[int, float] = defaultdict(float)
    size = float(scale(np.array([len(word)]))[0])
    for _, weight, buckets in subsequences(np.frombuffer(b" " + word + b" ", np.uint8)):
        for b in buckets.tolist():
            vector[b] += weight / size
    return vector


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The summed weights of each word's subsequences, over its norm."""
    sums = np.zeros(len(data), np.float32)
    until = np.zeros(len(data), np.int32)
    until[NOT_BLANK[data]] = np.repeat(ends + 1, ends - starts)
    until[starts - 1] = ends + 1
    place = np.arange(len(data), dtype=np.int32)
    for third, weight, buckets in subsequences(data):
        n = len(buckets)
        sums[:n] += np.where(place[:n] + third < until[:n], weights[buckets], 0) * np.float32(weight)
    return np.add.reduceat(sums, starts - 1) / scale(ends - starts) if len(starts) else np.zeros(0)


@dataclass
class ToxicityModel:
    """Weights of the subsequences, their bias, and the curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    line: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The margin of each text's worst word; ``NO_WORD`` for a text without words."""
        parts = []
        for _, _, data, offsets in text_slices(texts):
            data, offsets = letters_only(data, offsets)
            starts, ends, first = spans(NOT_BLANK[data], offsets)
            scores = word_scores(data, starts, ends, self.weights) + self.bias
            worst = np.full(len(offsets) - 1, NO_WORD)
            filled = np.diff(first) > 0
            if filled.any():
                worst[filled] = np.maximum.reduceat(scores, first[:-1][filled])
            parts.append(worst)
        return np.concatenate([*parts, np.zeros(0)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return probability(self.margins(texts), self.line)


def dense(vectors: list[dict[int, float]], columns: dict[int, int]) -> np.ndarray:
    """The vectors as rows, with only the subsequences in ``columns``."""
    out = np.zeros((len(vectors), len(columns)), np.float32)
    for i, vector in enumerate(vectors):
        for bucket, value in vector.items():
            if bucket in columns:
                out[i, columns[bucket]] = value
    return out


def telling_words(texts: list[bytes], labels: np.ndarray, most: int) -> tuple[list[bytes], list[bytes]]:
    """Words that mark toxic texts, and the commonest words of clean ones.

    A word marks toxic texts if it stands there after at least three different words and far more
    often than in clean texts. Counting the words before it keeps copies of one text from counting.
    """
    after: dict[bytes, set[bytes]] = defaultdict(set)
    found, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        words = text.split()
        (found if label else clean).update(set(words))
        if label:
            for previous, word in zip([b"", *words], words):
                after[word].add(previous)
    ratio = max(1, int((labels == 0).sum())) / max(1, int((labels == 1).sum()))
    marks = [w for w, before in after.items()
             if len(w) > 2 and len(before) >= 3 and found[w] * ratio > 50 * clean[w] and found[w] >= 3]
    marks.sort(key=lambda w: (-len(after[w]), w))
    strongest = len(after[marks[0]]) if marks else 0
    marks = [w for w in marks if len(after[w]) * 20 >= strongest][:most]
    return marks, [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0])) if len(w) > 2]


def train_toxicity(sample: pa.Table, landmarks: int = 600, negatives: int = 4000) -> ToxicityModel:
    """Fit the machine on labelled texts (columns text and label).

    ``landmarks`` bounds the Nyström basis and ``negatives`` the clean words of each training pass;
    the clean words that a pass scores highest join the next. Without any telling word every
    text gets the share of toxic labels as its score.
    """
    labels = np.asarray(sample["label"]).astype(int)
    texts = []
    for _, _, data, offsets in text_slices(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())):
        data, offsets = letters_only(data, offsets)
        raw = data.tobytes()
        texts += [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    marks, clean = telling_words(texts, labels, landmarks // 2)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if not marks or not clean:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, np.array([0.0, np.log(share / (1 - share))]))

    data, _ = letters_only(np.frombuffer(b" ".join(clean), np.uint8), np.array([0, sum(map(len, clean)) + len(clean) - 1]))
    starts, ends, _ = spans(NOT_BLANK[data], np.array([0, len(data)]))
    pool, basis = clean[:negatives], clean[:landmarks // 4]
    for _ in range(4):
        vectors = [word_vector(w) for w in dict.fromkeys([*marks, *basis])]
        columns = {b: i for i, b in enumerate(sorted(set().union(*vectors)))}
        landmark = dense(vectors, columns)
        values, axes = np.linalg.eigh((landmark @ landmark.T).astype(np.float64))
        keep = values > 1e-6 * values[-1]
        project = (landmark.T @ (axes[:, keep] / np.sqrt(values[keep]))).astype(np.float32)
        good, bad = (np.vstack([dense([word_vector(w) for w in words[k:k + 500]], columns) @ project
                                for k in range(0, len(words), 500)]) for words in (marks, pool))
        features = np.hstack([np.vstack([good, bad]), np.ones((len(good) + len(bad), 1))]).astype(np.float64)
        targets = np.r_[np.ones(len(good)), -np.ones(len(bad))]
        model = squared_hinge(features, targets, np.where(targets > 0, len(bad) / len(good), 1.0))
        weights = np.zeros(BUCKETS, np.float32)
        weights[np.fromiter(columns, np.int64, len(columns))] = project @ model[:-1]
        hardest = [clean[i] for i in np.argsort(-word_scores(data, starts, ends, weights), kind="stable")[:negatives // 3]]
        pool, basis = list(dict.fromkeys([*pool, *hardest])), [*basis, *hardest[:landmarks // 4]]
    machine = ToxicityModel(weights, float(model[-1]), np.array([1.0, 0.0]))
    margins = machine.margins(sample["text"].combine_chunks())
    machine.line = fit_logistic(np.c_[margins, np.ones(len(margins))], labels.astype(float))
    return machine


def squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps on its support."""
    w = np.zeros(x.shape[1])
    cost = cost / cost.sum()
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(len(w)), a.T @ y[active])
        if np.abs(new - w).max() < 1e-7:
            break
        w = new
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, kept_out: Column | None = None,
                   per_class: int = 1500) -> ToxicityModel:
    """Train on a sample of at most ``per_class`` labelled documents of each class."""
    return train_toxicity(labelled_sample(docs, labels, "toxic", per_class, kept_out))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, text_hash, score) of every document; null and empty texts count as wordless.

    text_hash is xxhash64 of the text, so that results can be joined to rows with repeated ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch):
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(shared.value.scores(batch.column(1)))],
                              names=["doc_id", "text_hash", "score"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_columns(keyed, score, ["doc_id", "text", "text_hash"], "doc_id long, text_hash long, score double")
