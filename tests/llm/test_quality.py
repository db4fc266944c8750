import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kardia.llm.quality import fit, score_quality, train_quality_model
from tests.llm.helpers import documents, odd_documents


def test_unlabelled_mixture_separates_the_classes():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(0, 1, (3000, 5)), draw.normal(0, 1, (600, 5)) + [5, 0, 0, 0, 0]
    model = fit(good[:1000], np.concatenate([good[1000:], bad]), prior=2000 / 2600)
    assert (model.score(good) > 0.5).mean() > 0.95
    assert (model.score(bad) < 0.5).mean() > 0.9
    assert model.score(np.concatenate([good[1000:], bad])).mean() == pytest.approx(2000 / 2600, abs=0.05)


def test_held_out_labels_are_ranked(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_quality_model(docs.filter(~held_out), labels.filter(~held_out))
    rows = score_quality(docs.filter(held_out), model).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    pairs = [(a > b) + 0.5 * (a == b) for a in good for b in bad]
    assert sum(pairs) / len(pairs) > 0.95
    assert np.mean([s >= 0.3 for s in good]) > 0.97


def test_odd_rows_empty_tables_and_no_labels(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(docs, none)
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["fine", "words", "here"]) for _ in range(30)) for _ in range(40)]
    noise = ["## && %% !! " * 9 for _ in range(10)]  # made-up junk
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 20)] + [(41, 0, 0), (None, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    table = documents(spark, texts + noise)
    model = train_quality_model(table, labels)
    scores = score_quality(docs.unionByName(table), model).collect()
    assert len(scores) == docs.count() + 50 and all(0 <= r.score <= 1 for r in scores)
    assert score_quality(documents(spark, []), model).count() == 0
