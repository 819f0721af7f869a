"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on a bounded sample of labelled documents. Every path from
a root to a node is a rule, a conjunction of thresholds on statistics such as the share of
symbols or of repeated words. A logistic model with a lasso penalty gives weights to a few
of the rules. The result is one Spark expression: scoring runs no Python, and anyone can
read why a document scored low (``RuleModel.describe``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.tables import read_table

#: Labelled documents a model is fitted on at most, half of each class if there are enough.
MAX_TRAINING_ROWS = 6000
TREES, DEPTH, LEAST_ROWS = 24, 3, 5
PENALTY = 0.002

STATISTICS = ("log_words", "word_length", "distinct_words", "upper", "letters", "symbols", "bars", "marks", "line_length")


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` reduced to ``row`` (all its columns) and the statistics of its text; null counts as empty."""
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body"))
    body = F.col("body")
    packed = packed.select("row", "body", F.length("body").alias("chars"), F.split(body, r"\s+").alias("parts"), F.length(F.regexp_replace(body, r"[^\p{L}]+", "")).alias("letter_count"))
    share = lambda n: n / F.greatest(F.col("chars"), F.lit(1))
    without = lambda c: F.length(F.replace(body, F.lit(c)))
    words = F.size("parts")
    return packed.select(
        "row",
        F.log1p(words.cast("double")).alias("log_words"),
        (F.col("chars") / words).alias("word_length"),
        (F.size(F.array_distinct("parts")) / words).alias("distinct_words"),
        share(F.length(F.regexp_replace(body, r"[^\p{Lu}]+", ""))).alias("upper"),
        share(F.col("letter_count")).alias("letters"),
        share(F.length(F.regexp_replace(body, r"[^#$%&*@^~<>{}\\]+", ""))).alias("symbols"),
        share(F.col("chars") - without("|")).alias("bars"),
        share(F.col("chars") - without("!")).alias("marks"),
        (F.col("chars") / (F.col("chars") - without("\n") + 1)).alias("line_length"),
    )


Rule = tuple[tuple[int, bool, float], ...]


def tree_rules(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> set[Rule]:
    """Paths of one tree grown on a bootstrap sample, with three statistics to choose from at each node."""
    rules: set[Rule] = set()

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules.add(tuple(sorted(path)))
        mean = y[rows].mean() if len(rows) else 0
        if len(path) == DEPTH or len(rows) < 2 * LEAST_ROWS or mean in (0, 1):
            return
        best = (0.0, 0, 0.0)
        for j in rng.choice(x.shape[1], min(3, x.shape[1]), replace=False):
            order = np.argsort(x[rows, j], kind="stable")
            values, ones = x[rows[order], j], np.cumsum(y[rows[order]])
            n = np.arange(1, len(rows))
            left, right = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(rows) - n)
            gain = n * (len(rows) - n) / len(rows) ** 2 * (left - right) ** 2
            gain[(values[1:] <= values[:-1]) | (n < LEAST_ROWS) | (len(rows) - n < LEAST_ROWS)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (float(gain[at]), int(j), float((values[at] + values[at + 1]) / 2))
        if best[0] > 1e-4:
            low = x[rows, best[1]] <= best[2]
            grow(rows[low], (*path, (best[1], True, best[2])))
            grow(rows[~low], (*path, (best[1], False, best[2])))

    grow(rng.integers(0, len(y), len(y)), ())
    return rules


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with an L1 penalty, by accelerated proximal gradient."""
    weights, bias = np.zeros(x.shape[1]), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    rate = 4 / (np.linalg.norm(x, 2) ** 2 / len(y) + 1)
    ahead, ahead_bias, speed = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - y
        moved = ahead - rate * (x.T @ error) / len(y)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        moved_bias = ahead_bias - rate * error.mean()
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        push = (speed - 1) / faster
        ahead, ahead_bias = moved + push * (moved - weights), moved_bias + push * (moved_bias - bias)
        weights, bias, speed = moved, moved_bias, faster
    return weights, bias


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: list[float]
    bias: float

    def score(self) -> Column:
        """Probability of label 1, over the columns of ``with_statistics``."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for j, low, limit in rule:
                holds = holds & (F.col(STATISTICS[j]) <= limit if low else F.col(STATISTICS[j]) > limit)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """Rules in words, the weightiest first."""
        ranked = sorted(zip(self.weights, self.rules, strict=True), key=lambda r: -abs(r[0]))
        return [f"{w:+.2f} if " + " and ".join(f"{STATISTICS[j]} {'<=' if low else '>'} {v:.4g}" for j, low, v in rule) for w, rule in ranked]


def train(x: np.ndarray, y: np.ndarray, seed: int = 5) -> RuleModel:
    """Without rows of both classes the model is a constant: the only class there is, or one half."""
    if len(set(y.tolist())) < 2:
        return RuleModel([], [], 0.0 if len(y) == 0 else 5.0 if y[0] else -5.0)
    rng = np.random.default_rng(seed)
    rules = sorted(set().union(*[tree_rules(x, y, rng) for _ in range(TREES)]))
    holds = np.stack([np.all([(x[:, j] <= v) == low for j, low, v in rule], axis=0) for rule in rules], 1).astype(float) if rules else np.zeros((len(y), 0))
    if not rules:
        return RuleModel([], [], float(np.log(y.mean() / (1 - y.mean()))))
    weights, bias = lasso_logistic(holds, y, PENALTY)
    used = np.flatnonzero(np.abs(weights) > 1e-3)
    return RuleModel([rules[i] for i in used], weights[used].tolist(), float(bias))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = MAX_TRAINING_ROWS) -> RuleModel:
    """A model from labelled documents (``labels``: doc_id and a 0/1 column); the driver sees only statistics.

    Of each class the ``most`` / 2 rows with the smallest hashes are used at most. Rows without
    an id or a label are ignored, and so are labels without a document."""
    labels = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label_col).cast("int").alias("label"))
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    # At most ``most`` ids: always small enough to send to every task.
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("row.doc_id", "row.label", *STATISTICS).collect()
    rows.sort()
    return train(np.array([r[2:] for r in rows], float).reshape(-1, len(STATISTICS)), np.array([r[1] for r in rows], np.int64))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a third of them (``held_out``)."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.where(~held_out))
    scored = with_statistics(docs.select("doc_id", held_out.alias("held_out"), "text")).select("row.doc_id", "row.held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
