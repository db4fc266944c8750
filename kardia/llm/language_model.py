"""A maximum-entropy language model with hashed context features.

The probability of a word is that of its class given the words before it, times that of
the word within its class.  Classes come from a softmax over weights of hashed features:
the previous word, the two previous words, and the word before the previous one.  The
most frequent words are classes of their own; all others are classed by their ending.
Within a class, words follow their counts plus one, and a word never seen counts as one, so
it is never likelier than a known word of its class.

Training is distributed: every task takes gradient steps on its share of the texts, and
the tasks' changes are averaged, feature by feature, weighted by how often each task met
the feature.  Each training document is used once.  Word counts are exact and stay in a
table; tasks get those of the most frequent words, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import stage, start_python
from kardia.llm.words import mix, word_hashes

TOP_WORDS, ENDINGS, FEATURES = 32, 32, 8192
CLASSES = TOP_WORDS + ENDINGS
ROUNDS, BATCH, STEP = 2, 4096, 1024
# Words whose counts every task holds, at most; 16 bytes each.
HELD_WORDS = 500_000
# Steps into which counts are sorted, for each doubling, to find the words that are held.
COUNT_STEPS = 16
COUNTED_TOGETHER = 4_000_000
END = np.uint64(0x6A09E667F3BCC909)  # stands for the end of a text


def tokens_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and class of ending for each word of a text and for its end."""
    hashes, last = word_hashes(text)
    return np.append(hashes, END), np.append((mix(last) % np.uint64(ENDINGS)).astype(np.int64), 0)


@dataclass(frozen=True)
class Model:
    """What the tasks need: class weights, and counts of frequent words and of classes."""

    weights: np.ndarray  # FEATURES x CLASSES
    prior: np.ndarray  # log probability of each class
    top: np.ndarray  # hashes of the words that are classes, sorted
    held: np.ndarray  # hashes of the words with counts at hand, sorted
    counts: np.ndarray
    class_tokens: np.ndarray  # by ending, without the top words
    class_words: np.ndarray
    tokens: int
    words: int

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return TOP_WORDS + endings
        at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
        return np.where(self.top[at] == hashes, at, TOP_WORDS + endings)


def context_features(hashes: np.ndarray) -> np.ndarray:
    """Three feature numbers for every token of a text."""
    mix = np.uint64(0x9E3779B97F4A7C15)
    last = np.concatenate([[np.uint64(1)], hashes[:-1]])
    before = np.concatenate([[np.uint64(2)], last[:-1]])
    each = [last * mix, (last * mix ^ before) * np.uint64(0xD6E8FEB86659FD93), (before + np.uint64(7)) * np.uint64(0xA0761D6478BD642F)]
    return np.stack([x >> np.uint64(64 - 13) for x in each]).astype(np.int64)


def _exponentials(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, a value for every class that is in proportion to its probability, and their sum."""
    z = weights.take(features[0], axis=0)
    z += weights.take(features[1], axis=0)
    z += weights.take(features[2], axis=0)
    z += prior
    np.clip(z, -80, 80, out=z)  # within what a 32-bit float can hold
    np.exp(z, out=z)
    return z, z @ np.ones(z.shape[1], z.dtype)


def class_log_probabilities(model: Model, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each token's class."""
    values, sums = _exponentials(model.weights, model.prior, features)
    return np.log(values[np.arange(len(classes)), classes]) - np.log(sums)


def train_step(weights: np.ndarray, met: np.ndarray, prior: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on a batch, in place, by the sum over all tokens of each feature.

    ``met`` counts how often each feature was seen; its steps shrink with that.
    """
    slope, sums = _exponentials(weights, prior, features)
    slope /= sums[:, None]
    slope[np.arange(len(classes)), classes] -= 1
    for row in features:
        order = np.argsort(row.astype(np.uint16), kind="stable")  # short keys sort fastest
        ordered = row[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        used, times = ordered[first], np.diff(first, append=len(row))
        total = slope.take(order[first], axis=0)
        several = times > 1  # sums are slow to make, and most features have one token
        if several.any():
            starts = np.cumsum(times[several]) - times[several]
            total[several] = np.add.reduceat(slope.take(order[np.repeat(several, times)], axis=0), starts, axis=0)
        met[used] += times
        total *= (rate / np.sqrt(met[used] * times)).astype(np.float32)[:, None]
        weights[used] -= total


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers, hashes and endings of whole texts, about ``BATCH`` tokens or more at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        for text in batch["text"]:
            hashes, endings = tokens_of(text)
            held.append((context_features(hashes), hashes, endings))
            size += len(hashes)
            if size >= BATCH:
                yield tuple(np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x, axis=-1) for x in zip(*held, strict=True))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, times): the exact count of every token of ``docs``, words as hashes."""

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        hashes, endings = (np.concatenate(x) for x in zip(*held, strict=True))
        words, first, times = np.unique(hashes, return_index=True, return_counts=True)
        return pd.DataFrame({"word": words.view(np.int64), "ending": endings[first], "times": times})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(tokens_of(text))
                size += len(held[-1][0])
                if size > COUNTED_TOGETHER:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    found = docs.select("text").mapInPandas(run, "word long, ending int, times long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times"))


def _words_held(vocabulary: DataFrame, top: pd.DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, sorted by hash: those in ``top``, and up to
    ``most`` others.

    Only the numbers of words by size of count, and then these words, leave the executors.
    """
    level = F.floor(F.log2("times") * COUNT_STEPS)
    held, lowest = 0, None
    for size, number in sorted(vocabulary.groupBy(level).count().collect(), reverse=True):
        held += number
        if held > most:
            break
        lowest = size
    rows = top
    if lowest is not None:
        rows = pd.concat([top, vocabulary.filter(level >= lowest).select("word", "times").toArrow().to_pandas()])
    hashes, first = np.unique(rows["word"].to_numpy(np.int64).view(np.uint64), return_index=True)
    return hashes, rows["times"].to_numpy(np.int64)[first]


def train_language_model(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the texts in ``docs`` (doc_id, text), and the table of word counts."""
    start_python(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    vocabulary = stage(count_words(docs), "word-counts")

    most = vocabulary.orderBy(F.desc("times"), "word").limit(TOP_WORDS).select("word", "times").toPandas()
    top, top_times = _words_held(vocabulary, most, 0)
    held, counts = _words_held(vocabulary, most, HELD_WORDS)
    others = vocabulary.filter(~F.col("word").isin(top.view(np.int64).tolist()))
    class_tokens, class_words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for ending, words, times in others.groupBy("ending").agg(F.count("*"), F.sum("times")).collect():
        class_words[ending], class_tokens[ending] = words, times
    size = np.concatenate([np.pad(top_times, (0, TOP_WORDS - len(top))), class_tokens]) + 0.5
    model = Model(
        np.zeros((FEATURES, CLASSES), np.float32), np.log(size / size.sum()).astype(np.float32), top, held, counts,
        class_tokens, class_words, int(top_times.sum() + class_tokens.sum()), len(top) + int(class_words.sum()),
    )
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS))
    for number in range(ROUNDS):
        shared = context.broadcast((model, 1.0 / (number + 1)))

        def learn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            start, rate = shared.value
            weights, met = start.weights.copy(), np.zeros(FEATURES, np.int64)
            for features, hashes, endings in _batches(batches):
                classes = start.classes(hashes, endings)
                for i in range(0, len(classes), STEP):
                    train_step(weights, met, start.prior, features[:, i : i + STEP], classes[i : i + STEP], rate)
            if met.any():
                change = (weights - start.weights).astype(np.float16)
                yield pd.DataFrame({"met": [met.tobytes()], "change": [change.tobytes()]})

        def weigh(row) -> tuple[np.ndarray, np.ndarray]:
            met = np.frombuffer(row.met, np.int64).astype(np.float32)
            return met, np.frombuffer(row.change, np.float16).astype(np.float32).reshape(FEATURES, CLASSES) * met[:, None]

        changes = docs.filter(turn == number).select("text").mapInPandas(learn, "met binary, change binary")
        # Changes are summed inside each partition, then in a tree; one model's size reaches the driver.
        empty = np.zeros(FEATURES, np.float32), np.zeros((FEATURES, CLASSES), np.float32)
        met, total = changes.rdd.treeAggregate(
            empty, lambda sums, row: tuple(a + b for a, b in zip(sums, weigh(row), strict=True)),
            lambda a, b: (a[0] + b[0], a[1] + b[1]),
        )
        model = replace(model, weights=model.weights + total / np.maximum(met, 1)[:, None])
    return model, vocabulary


def score_texts(docs: DataFrame, model: Model, vocabulary: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, more) without the text, with n_tokens, n_known (tokens seen in
    training), base_score (log10 probability by add-one word counts alone) and score (by the
    model).  Null texts are empty: the end alone."""
    start_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        room = np.log10(model.class_tokens + model.class_words + 1.0)
        for texts in batches:
            rows = []
            for text in texts:
                hashes, endings = tokens_of(text)
                features, classes = context_features(hashes), model.classes(hashes, endings)
                score = 0.0
                for i in range(0, len(classes), BATCH):
                    found = class_log_probabilities(model, features[:, i : i + BATCH], classes[i : i + BATCH])
                    score += float(found.sum(dtype=np.float64)) / np.log(10)
                inside = classes >= TOP_WORDS
                score -= room[endings[inside]].sum()
                times = np.zeros(len(hashes), np.int64)
                if len(model.held):
                    at = np.minimum(np.searchsorted(model.held, hashes), len(model.held) - 1)
                    times = np.where(model.held[at] == hashes, model.counts[at], 0)
                held = times > 0
                score += np.log10(times[held & inside] + 1.0).sum()
                base = np.log10(times[held] + 1.0).sum() - len(hashes) * np.log10(model.tokens + model.words + 1.0)
                rare, often = np.unique(hashes[~held], return_counts=True)
                rows.append((len(hashes), int(held.sum()), base, score, rare.view(np.int64), often))
            yield pd.DataFrame(rows, columns=["n_tokens", "known", "base", "score", "words", "times"])

    kind = "n_tokens long, known long, base double, score double, words array<long>, times array<int>"
    scored = stage(
        docs.withColumn("__row", F.monotonically_increasing_id()).select(*others, "__row", F.pandas_udf(run, kind)("text").alias("__s")),
        "text-scores",
    )
    rare = scored.select("__row", F.explode(F.arrays_zip("__s.words", "__s.times")).alias("r")).select(
        "__row", F.col("r.words").alias("word"), F.col("r.times").alias("n")
    )
    counted = rare.join(vocabulary.select("word", F.col("times").alias("count")), "word", "left").groupBy("__row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1.0)).alias("counts"),
    )

    def both(name: str, rest: str) -> Column:
        return F.col(f"__s.{name}") + F.coalesce(counted[rest], F.lit(0))

    return scored.join(counted, "__row", "left").select(
        *[scored[c] for c in others], "__s.n_tokens", both("known", "known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), both("base", "counts").alias("base_score"), both("score", "counts").alias("score"),
    )
