import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kardia.llm import language_model
from kardia.llm.language_model import class_log_probabilities, score_texts, train_language_model, train_step
from tests.llm.helpers import documents, odd_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), b"end of text"]


def test_counts_are_exact_and_held_out_texts_likelier_than_by_counts_alone(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 300)  # most words are looked up in the table
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    held_out = F.col("doc_id") % 7 == 2
    model, vocabulary = train_language_model(docs.filter(~held_out))
    found = {r.doc_id: r for r in score_texts(docs, model, vocabulary).collect()}
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id % 7 != 2 for t in tokens(r.text))
    total, words = sum(counts.values()), len(counts)
    gain = known_gain = 0.0
    for r in rows:
        own, row = tokens(r.text), found[r.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + words + 1)) for t in own))
        if r.doc_id % 7 == 2:
            gain += row.score - row.base_score
            known_gain += row.score - row.base_score if row.n_known == row.n_tokens else 0
    assert gain > 0 and known_gain > 0
    # The classes of any context, and the words of any class with one for unseen words, add up to one.
    features = np.random.default_rng(1).integers(0, language_model.FEATURES, (3, 1)).repeat(language_model.CLASSES, axis=1)
    assert np.exp(class_log_probabilities(model, features, np.arange(language_model.CLASSES))).sum() == pytest.approx(1, abs=1e-4)
    assert model.class_tokens.sum() + model.class_words.sum() < model.tokens + model.words


def test_unseen_words_are_never_likelier_than_known_ones_of_their_class(spark):
    # Made-up words with equal endings, so that each pair has one class and one context.
    known = [f"w{i}-{i % 9}end" for i in range(400)]
    model, vocabulary = train_language_model(documents(spark, [" ".join(["the"] * 40 + known)] + [f"x{i} " * 40 for i in range(40)]))
    texts = [word for i in range(0, 400, 20) for word in (known[i], f"zzz{i}-{i % 9}end")]
    scores = [r.score for r in score_texts(documents(spark, texts), model, vocabulary).orderBy("doc_id").collect()]
    assert all(a > b for a, b in zip(scores[::2], scores[1::2], strict=True))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    model, vocabulary = train_language_model(docs)
    found = score_texts(docs, model, vocabulary)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(r.n_known == r.n_tokens and r.score <= 0 for r in rows)
    assert score_texts(documents(spark, []), model, vocabulary).count() == 0
    model, vocabulary = train_language_model(documents(spark, []))
    assert all(r.n_known == 0 and r.score <= 0 for r in score_texts(docs, model, vocabulary).collect())


def test_a_step_sums_the_gradients_of_all_tokens_of_a_feature():
    draw = np.random.default_rng(3)
    features, classes = draw.integers(0, 5, (1, 200)).repeat(3, axis=0) + [[0], [5], [10]], draw.integers(0, 4, 200)
    prior = np.log(np.full(4, 0.25, np.float32))
    weights, met = np.zeros((15, 4), np.float32), np.zeros(15, np.int64)
    train_step(weights, met, prior, features, classes, 0.5)
    for feature in range(15):
        own = classes[(features == feature).any(axis=0)]
        assert met[feature] == len(own)
        expected = (np.bincount(own, minlength=4) - len(own) / 4) * 0.5 / len(own)
        assert weights[feature] == pytest.approx(expected, abs=1e-5)
