"""Text quality learned from trusted good documents and unlabelled ones.

Nobody marks the bad documents of a crawl exhaustively, but some good ones are known, and
the rest is a mixture.  The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: the loss of trusted documents as good ones, weighted by the
share of good documents (the class prior), plus the loss of unlabelled documents as bad
ones less what the good ones among them are expected to add, held at zero or above.

A document is described by the shapes of its words (letters, digits and marks, not the
words themselves), how often words and lines repeat, and how long words and text are.
The language, the source and the id of a document take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import start_python, whole_text

SHAPES = 96
# Rows the model is fitted on, of trusted and of unlabelled documents each.
FIT_ROWS = 10_000
_RUNS = [(re.compile(p), r) for p, r in ((r"[^\W\d_A-Z]+", "a"), (r"[A-Z]{2,}", "AA"), (r"\d+", "9"), (r"([^\w\s])\1+", r"\1\1"))]


class _Shapes(dict):
    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, mark in _RUNS:
            shape = pattern.sub(mark, shape)
        number = xxhash.xxh32_intdigest(shape[:12]) % SHAPES
        if len(self) < 300_000:
            self[word] = number
        return number


def describe(text: str | None, shapes: dict[str, int]) -> np.ndarray:
    """The features of a text: a fixed number of values between about 0 and 3."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return np.zeros(SHAPES + 8, np.float32)
    counts = np.bincount(np.fromiter(map(shapes.__getitem__, words), np.int64, n), minlength=SHAPES) / n
    letters = sum(map(len, words))
    lines = [line for line in text.split("\n") if line]
    return np.concatenate([
        np.sqrt(counts),
        [
            1.0,
            np.log1p(n) / 5,
            len(set(words)) / n,
            sum(map(str.__eq__, words, words[1:])) / n,
            letters / n / 10,
            len(set(lines)) / max(len(lines), 1),
            np.log1p(n / max(len(lines), 1)) / 5,
            min(3.0, max(map(len, words)) / 50),
        ],
    ]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that documents are good."""
        margin = np.clip(((features - self.centre) / self.scale) @ self.weights[1:] + self.weights[0], -30, 30)
        return 1 / (1 + np.exp(-margin))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2500, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by gradient steps (Adam) over the given features."""
    both = np.concatenate([trusted, unlabelled]).astype(np.float64)
    centre, scale = both.mean(axis=0), both.std(axis=0)
    scale[scale < 1e-6] = 1.0
    good, mixed = (np.column_stack([np.ones(len(x)), (x - centre) / scale]) for x in (trusted, unlabelled))
    weights = np.zeros(good.shape[1])
    weights[0] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        p, q = sigmoid(good @ weights), sigmoid(mixed @ weights)
        as_good = prior * (good.T @ (p - 1)) / len(good)
        as_bad = mixed.T @ q / len(mixed) - prior * (good.T @ p) / len(good)
        loss_bad = -np.log1p(-np.minimum(q, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        # A negative risk of the bad class means overfitting: step back from it instead.
        gradient = as_good + as_bad if loss_bad >= 0 else -as_bad
        gradient[1:] += penalty * weights[1:]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        rate = 0.15 * (1 - step / (steps + 1))
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return QualityModel(weights, centre, scale, prior)


def _features(docs: DataFrame) -> np.ndarray:
    """Features of a bounded set of documents, on the driver."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = _Shapes()
        for batch in batches:
            yield pd.DataFrame({"features": [describe(t, shapes).tobytes() for t in batch["text"]]})

    rows = docs.select("text").mapInPandas(of, "features binary").collect()
    return np.frombuffer(b"".join(bytes(r[0]) for r in rows), np.float32).reshape(-1, SHAPES + 8)


def train_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the documents without a label.

    At most ``fit_rows`` trusted and as many unlabelled documents are used, chosen by a
    hash of their id.  The class prior is the share of good documents among all labels.
    Without trusted documents every text is scored 0.5.
    """
    start_python(docs.sparkSession)
    marks = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    good, total = marks.agg(F.sum((F.col("quality") == 1).cast("long")), F.count("*")).first()

    def chosen(ids: DataFrame) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id", F.lit("fit")), "doc_id").limit(fit_rows)

    others = docs.filter("doc_id is not null").select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    trusted = _features(docs.join(F.broadcast(chosen(marks.filter("quality = 1").select("doc_id"))), "doc_id", "left_semi"))
    mixed = _features(docs.join(F.broadcast(chosen(others)), "doc_id", "left_semi"))
    size = SHAPES + 8
    if not len(trusted) or not len(mixed):
        return QualityModel(np.zeros(size + 1), np.zeros(size), np.ones(size), 0.5)
    return fit(trusted, mixed, min(max(good / total, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good in column ``into``.

    Null texts are scored as empty ones.
    """
    start_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = _Shapes()
        for texts in batches:
            yield pd.Series(shared.value.score(np.stack([describe(t, shapes) for t in texts])) if len(texts) else [], dtype=float)

    return docs.withColumn(into, F.pandas_udf(of, "double")(whole_text("text")))
