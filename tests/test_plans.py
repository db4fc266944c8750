"""Properties the named jobs promise, checked on the small data folder."""

import math

import numpy as np
from pyspark.sql import functions as F

from kardia.plans import  preparation
from kardia.plans.common import catalog, clean


def _clean_ids(spark, d):
    return {r["response_id"]: r["label"] for r in clean(spark, d).select("response_id", "label").collect()}


def test_split_quotas_and_coverage(spark, sf0001):
    labels = _clean_ids(spark, sf0001)
    rows = preparation.stratified_split_assign(spark, sf0001).collect()
    assert sorted(r["response_id"] for r in rows) == sorted(labels)
    n = len(labels)
    test = [r for r in rows if r["side"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    pos = sum(labels.values())
    want = preparation.sampling.largest_remainder_quotas({0: n - pos, 1: pos}, math.ceil(0.2 * n))
    assert sum(r["label"] for r in test) == want[1]


def test_balanced_samples(spark, sf0001):
    split = {r["response_id"]: (r["label"], r["side"]) for r in preparation.stratified_split_assign(spark, sf0001).collect()}
    train = preparation.balanced_train_sample(spark, sf0001).collect()
    assert len(train) == 2000
    for lab in (0, 1):
        assert sorted(r["draw_no"] for r in train if r["label"] == lab) == list(range(1000))
    assert all(split[r["response_id"]] == (r["label"], "train") for r in train)
    test = preparation.balanced_test_sample(spark, sf0001).collect()
    p = sum(1 for lab, side in split.values() if lab == 1 and side == "test")
    assert len(test) == 2 * p
    positives = [r["response_id"] for r in test if r["label"] == 1]
    assert sorted(positives) == sorted(i for i, (lab, side) in split.items() if lab == 1 and side == "test")
    assert all(split[r["response_id"]] == (0, "test") for r in test if r["label"] == 0)


def test_fold_audit_agrees_with_sample(spark, sf0001):
    train = preparation.balanced_train_sample(spark, sf0001).collect()
    audit = {r["label"]: r for r in preparation.fold_leakage_audit(spark, sf0001).collect()}
    for lab in (0, 1):
        rows = [r for r in train if r["label"] == lab]
        folds = {}
        for r in rows:
            folds.setdefault(r["response_id"], set()).add(r["draw_no"] // 200)
        assert audit[lab]["draws"] == 1000
        assert audit[lab]["distinct_ids"] == len(folds)
        assert audit[lab]["leaked_ids"] == sum(1 for f in folds.values() if len(f) > 1)


def test_sample_n_rows(spark, sf0001):
    rows = preparation.sample_n_rows(spark, sf0001).collect()
    assert len({r["response_id"] for r in rows}) == 10


def test_fitted_one_hot_rejects_unseen_on_request(spark, sf0001):
    import pytest

    with pytest.raises(ValueError, match="unseen"):
        preparation.one_hot_fitted_apply(spark, sf0001, handle_unknown="error")
    assert preparation.one_hot_fitted_apply(spark, sf0001, write_unseen=False).where(F.col("value") > 1).count() == 0
