"""Toxicity of documents by subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams (with word boundaries) plus the word
itself, each hashed to one of ``BUCKETS`` embedding rows. A document is the mean of
its words' vectors and a linear softmax tells clean from toxic. Embeddings and
softmax weights are trained jointly. A misspelling nobody labelled still shares most
n-grams, and so most of its vector, with the word it hides.

Because everything after the lookup is linear, a trained model is one number per
bucket: tasks get ``BUCKETS`` floats, whatever the corpus size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.tables import read_table
from tablewash.llm.workers import held

BUCKETS = 1 << 18
DIMENSIONS = 6
NGRAMS = (3, 4, 5, 6)
#: Labelled documents a model is fitted on at most, half of them toxic if there are enough.
MAX_TRAINING_ROWS = 1600
#: Standard errors by which a bucket's share of toxic and of clean documents must differ to get a vector.
LEAST_DEVIATIONS = 4.5
#: Words whose scores a worker remembers at most (about 200 bytes each), and whose n-grams a training task does (about 2 kB).
MAX_REMEMBERED, MAX_FEATURES = 800_000, 20_000

_WORD = re.compile(r"[^\W_]+")


def word_buckets(word: str) -> list[int]:
    """Embedding rows of a lower-case word: its n-grams with boundaries, and itself."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)}
    grams.add(marked)
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


def document_features(text: str | None, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The document's mean word as bucket ids and weights (which sum to 1); empty if it has no word."""
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    ids, weights = [], []
    distinct, counts = np.unique(np.array(words, dtype=object), return_counts=True)
    for word, n in zip(distinct, counts, strict=True):
        rows = known.get(word)
        if rows is None:
            if len(known) >= MAX_FEATURES:
                known.clear()
            rows = known[word] = word_buckets(word)
        ids.extend(rows)
        weights.extend([n / (len(rows) * len(words))] * len(rows))
    dense = np.bincount(ids, weights, BUCKETS)
    used = np.flatnonzero(dense)
    return used.astype(np.int32), dense[used].astype(np.float32)


class ToxicityModel:
    """Toxic minus clean log-odds: one number for each bucket with a vector, and that of an empty document."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.used = np.flatnonzero(weights)
        self.values = weights[self.used]
        self.bias = bias

    def score(self) -> Column:
        """Probability (0 to 1) that the text in column ``text`` is toxic."""

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = held(("toxicity", self.values.tobytes()), dict)
            weights = np.zeros(BUCKETS, np.float32)
            weights[self.used] = self.values
            for texts in batches:
                yield pd.Series([self.bias + mean_score(text, weights, known) for text in texts], dtype=float).pipe(lambda x: 1 / (1 + np.exp(-x.clip(-30, 30))))

        return probability(F.col("text"))


def mean_score(text: str | None, weights: np.ndarray, known: dict[str, float]) -> float:
    """Mean log-odds of the text's words; 0 without words."""
    words = _WORD.findall((text or "").lower())
    scores = list(map(known.get, words))
    if None in scores:
        if len(known) >= MAX_REMEMBERED:
            known.clear()
        for i, s in enumerate(scores):
            if s is None:
                word = words[i]
                if word not in known:
                    known[word] = float(weights[word_buckets(word)].mean())
                scores[i] = known[word]
    return sum(scores) / max(len(words), 1)


def informative(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Buckets whose share of toxic documents differs from that of clean ones by over ``LEAST_DEVIATIONS``
    standard errors. The others could only help to memorise single documents; their vectors stay zero."""
    rows = [np.bincount(np.concatenate([f[0] for f, y in zip(features, labels, strict=True) if y == k]), minlength=BUCKETS) for k in (0, 1)]
    clean, toxic = (labels == 0).sum(), (labels == 1).sum()
    share = (rows[0] + rows[1]) / (clean + toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / clean + 1 / toxic))
    return np.flatnonzero(np.abs(rows[1] / toxic - rows[0] / clean) > LEAST_DEVIATIONS * error)


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 40, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax weights together by gradient descent on shuffled mini-batches.

    Without rows of both classes the model is a constant: the only class there is, or one half."""
    weights = np.zeros(BUCKETS, np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(weights, 0.0 if len(labels) == 0 else 5.0 if labels[0] else -5.0)
    kept = informative(features, labels)
    means = np.zeros((len(features), len(kept)), np.float32)
    for i, (ids, values) in enumerate(features):
        at = np.minimum(np.searchsorted(kept, ids), max(len(kept) - 1, 0))
        known = kept[at] == ids if len(kept) else np.zeros(len(ids), bool)
        means[i, at[known]] = values[known]
    # A toxic word is a few hundredths of its document; frequent n-grams must not drown it.
    scale = 1 / np.sqrt(np.sqrt((means**2).mean(0)) + 1e-9)
    scale *= 3 / max(float(np.median(np.linalg.norm(means * scale, axis=1))), 1e-3)
    means *= scale
    means *= np.minimum(1, 6 / (np.linalg.norm(means, axis=1, keepdims=True) + 1e-9))  # one odd row mustn't throw the descent
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.01, (len(kept), DIMENSIONS))
    soft = np.array([-0.5, 0.5]) + rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 100)):
            hidden = means[batch] @ embed
            logits = hidden @ soft + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            slope = means[batch].T @ (error @ soft.T)
            soft -= 0.1 * hidden.T @ error
            bias -= 0.1 * error.sum(0)
            embed -= 0.5 * slope + 1e-4 * embed
    weights[kept] = embed @ (soft[:, 1] - soft[:, 0]) * scale
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """A model from labelled documents (``labels``: doc_id and a 0/1 column).

    Of each class the ``most`` / 2 rows with the smallest hashes are used at most. Rows without
    an id or a label are ignored, and so are labels without a document."""
    labels = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label_col).cast("int").alias("label"))
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1]).groupBy("doc_id").agg(F.max("label").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            for i, text, label in zip(*(batch.column(k) for k in range(3)), strict=True):
                ids, values = document_features(text.as_py(), known)
                yield pa.RecordBatch.from_arrays([pa.array([i.as_py()], pa.int64()), pa.array([label.as_py()], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])], names=["doc_id", "label", "ids", "shares"])

    # At most ``most`` ids: always small enough to send to every task.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(texts.mapInArrow(run, "doc_id long, label int, ids binary, shares binary").collect())
    features = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    return train(features, np.array([r.label for r in rows], np.int64))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those a model fitted on ``labels`` calls toxic; columns unchanged."""
    return docs.where(fit(docs, labels).score() < 0.5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them (``held_out``)."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), fit(docs, labels.where(~held_out)).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
