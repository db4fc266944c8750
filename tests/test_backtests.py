"""Repeated samples on made-up respondents, and votes against a plain search."""

import numpy as np
from kardia.operators.prefix import running_totals
from kardia.plans import backtests
from kardia.plans.backtests import repeated_samples


def test_samples_follow_the_quotas(spark):
    rows = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "response_id bigint, label int")
    found = repeated_samples(rows, 3, n=50).toPandas()
    sizes = found.groupby(["repetition", "side", "label"]).size()
    assert all(sizes[r, "train", label] == 50 and sizes[r, "test", label] == 20 for r in range(3) for label in (0, 1))
    assert (found["label"] == (found["response_id"] % 10 == 0)).all()
    tests = [set(found[(found.repetition == r) & (found.side == "test")].response_id) for r in range(3)]
    trains = [set(found[(found.repetition == r) & (found.side == "train")].response_id) for r in range(3)]
    assert tests[0] != tests[1] and not any(a & b for a, b in zip(tests, trains, strict=True))
    assert found[(found.side == "test") & (found.label == 1)].groupby("repetition").response_id.nunique().tolist() == [20] * 3


def test_repetitions_share_the_sort(spark, monkeypatch):
    sorted_rows = []

    def counted(df, *args, **kwargs):
        sorted_rows.append(df.count())
        return running_totals(df, *args, **kwargs)

    monkeypatch.setattr(backtests, "running_totals", counted)
    rows = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "response_id bigint, label int")
    assert repeated_samples(rows, 5, n=10).count() == 5 * (2 * 10 + 2 * 6)
    assert sorted_rows == [300]
