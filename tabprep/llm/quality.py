"""Quality classifier: logistic regression over hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates, which leave most
of them at exactly zero. A score is the sparse dot product of the weights with the
shares of a text's n-grams, so it doesn't depend on the text's length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabprep.llm.labels import fold, labelled_sample
from tabprep.llm.storage import table

BUCKETS = 1 << 18
# Words and runs of punctuation.
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEATED = zlib.crc32(b"\x00repeated")
MAX_CACHED_WORDS = 500_000
# Folds of the labelled documents: one is held out to measure the classifier.
FOLDS, HELD_OUT = 3, 1


class WordHashes(dict):
    """Hash of each word, remembered; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = value = zlib.crc32(word.encode())
        return value


def ngram_buckets(text: str, hashes: WordHashes) -> np.ndarray:
    """Buckets of a text's words and word pairs. A word that repeats the one before it counts as a repetition."""
    words = np.array([hashes[w] for w in TOKEN.findall(text)], dtype=np.uint32)
    words[1:][words[1:] == words[:-1]] = REPEATED
    pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:] * np.uint32(0x85EBCA6B)
    return np.concatenate([words, pairs ^ (pairs >> np.uint32(15))]) % BUCKETS


def train(texts: list[str], labels: np.ndarray, rounds: int = 4, alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1, scale: float = 30.0) -> np.ndarray:
    """Weights by bucket, already scaled; the last one is the bias. Both classes weigh the same."""
    z, n, weights = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    if not len(texts):
        return weights
    hashes = WordHashes()
    examples = []
    for text in texts:
        at, count = np.unique(ngram_buckets(text, hashes), return_counts=True)
        examples.append((np.append(at, BUCKETS), np.append(count * scale / max(1, count.sum()), 1.0)))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    for _ in range(rounds):
        for (at, value), label in zip(examples, labels):
            w = np.where(np.abs(z[at]) <= l1, 0.0,
                         (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))
            p = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
            gradient = (p - label) * value * (0.5 / share if label else 0.5 / (1 - share))
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    weights[:-1] *= scale
    return weights


class QualityModel:
    """Learned weights, shared with the executors once; their size doesn't depend on the data."""

    def __init__(self, spark: SparkSession, weights: np.ndarray):
        self.weights = spark.sparkContext.broadcast(weights.astype(np.float32))

    def score(self, text: Column) -> Column:
        """0 to 1, higher for better texts; null counts as empty, and empty texts get the bias's score."""
        shared = self.weights

        @pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weights, hashes = shared.value, WordHashes()
            for texts in batches:
                logits = np.full(len(texts), float(weights[-1]))
                for i, t in enumerate(texts):
                    if t and len(at := ngram_buckets(t, hashes)):
                        logits[i] += weights[at].mean(dtype=np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

        return scores(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4_000) -> QualityModel:
    """Learn from a bounded sample of the labelled documents. Without any, every score is 0.5."""
    sample = labelled_sample(docs, labels, label, per_class)
    return QualityModel(docs.sparkSession, train(sample.text.tolist(), sample.label.to_numpy()))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier, learned from all folds but the one held out."""
    return fit_quality(docs, labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it belongs to the fold that the classifier never saw."""
    docs = table(spark, root, "documents")
    model = learn(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
