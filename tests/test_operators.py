"""Hand cases and properties of the building blocks, on small frames built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kardia.functions.text import canonical_level, exact_yes_no_label, yes_no_label
from kardia.operators import encoding, metrics, sampling


def test_label_maps(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), (None,), (" no\t",), ("Y",)], "v string")
    exact = [r[0] for r in df.select(exact_yes_no_label(F.col("v"))).collect()]
    loose = [r[0] for r in df.select(yes_no_label(F.col("v"))).collect()]
    assert exact == [1, 0, None, None, None, None]
    assert loose == [1, 0, 1, None, 0, None]


def test_one_hot_keeps_all_levels_and_nulls_give_zeros(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "response_id long, c string")
    levels = encoding.observed_levels(df, ["c"])
    got = {(r["response_id"], r["feature"]): r["value"] for r in encoding.one_hot_long(df, levels, ["c"]).collect()}
    assert got == {(1, "c_a"): 0, (1, "c_b"): 1, (2, "c_a"): 1, (2, "c_b"): 0, (3, "c_a"): 0, (3, "c_b"): 0}


def test_one_hot_finds_the_levels_once(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a")], "response_id long, c string")
    plan = encoding.one_hot_long(df, encoding.observed_levels(df, ["c"]), ["c"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_unseen_values_listed(spark):
    fit = spark.createDataFrame([(1, "a"), (2, "b")], "response_id long, c string")
    apply = spark.createDataFrame([(3, "z"), (4, "a")], "response_id long, c string")
    unseen = encoding.unseen_values(apply, encoding.observed_levels(fit, ["c"]), ["c"]).collect()
    assert [(r["value"], r["rows"]) for r in unseen] == [("z", 1)]


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    stats = encoding.fit_scaler(df, ["x", "k"])
    assert stats.scale["x"] == pytest.approx(0.816496580927726)
    assert stats.scale["k"] == 1.0
    z = [r[0] for r in stats.apply(df, ["x"]).select("x").collect()]
    assert z == pytest.approx([-1.224744871391589, 0.0, 1.224744871391589])
    assert [r[0] for r in stats.apply(df, ["k"]).select("k").collect()] == [0.0, 0.0, 0.0]


def test_levels_are_matched_after_stripping_and_ignoring_case(spark):
    df = spark.createDataFrame([("Yes",), (" yes\t",), ("NO",), ("Y",), (None,), ("yes",)], "v string")
    got = [r[0] for r in df.select(canonical_level(F.col("v"), ["Yes", "No", "yes"])).collect()]
    assert got == ["Yes", "Yes", "No", None, None, "Yes"]


def _totals(spark, pairs):
    df = spark.createDataFrame([(0, y, p) for y, p in pairs], "g int, label int, predicted int")
    return metrics.confusion_totals(df, ["g"])


def test_report_hand_case(spark):
    rep = {r["row_label"]: r for r in metrics.classification_report(_totals(spark, [(0, 0), (0, 0), (0, 0), (1, 0)]), ["g"]).collect()}
    assert rep["1"]["precision"] == 0 and rep["1"]["f1_score"] == 0
    assert rep["accuracy"]["support"] == 0.75
    assert rep["macro avg"]["f1_score"] == pytest.approx(3 / 7)
    assert rep["weighted avg"]["f1_score"] == pytest.approx(9 / 14)


@pytest.mark.parametrize(
    "tn,fp,fn,tp,acc,f1,macro",
    [
        (4014, 1461, 1571, 3904, 0.7231050228310503, 0.7202952029520295, 0.7230770770637183),
        (4084, 1391, 1351, 4124, 0.7495890410958904, 0.7505004549590537, 0.7495856995235233),
        (4027, 1448, 1410, 4065, 0.7389954337899544, 0.7398980706224972, 0.7389922904432134),
        (4077, 1398, 1195, 4280, 0.7631963470319635, 0.7675065004931408, 0.763114932576523),
    ],
)
def test_golden_reports(spark, tn, fp, fn, tp, acc, f1, macro):
    totals = spark.createDataFrame([(0, tn, fp, fn, tp)], "g int, tn long, fp long, fn long, tp long")
    rep = {r["row_label"]: r for r in metrics.classification_report(totals, ["g"]).collect()}
    assert abs(rep["accuracy"]["precision"] - acc) < 1e-12
    assert abs(rep["1"]["f1_score"] - f1) < 1e-12
    assert abs(rep["macro avg"]["f1_score"] - macro) < 1e-12


def _roc_input(spark):
    labels = [1, 1, 1, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.1]
    return spark.createDataFrame([(0, s, y) for s, y in zip(scores, labels)], "g int, score double, label int")


def test_split_is_exact_and_partition_independent(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "response_id long, label int")
    a = {r["response_id"]: r["side"] for r in sampling.stratified_split(df).collect()}
    b = {r["response_id"]: r["side"] for r in sampling.stratified_split(df.repartition(13)).collect()}
    assert a == b and len(a) == 1000
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == 200
    pos = sum(1 for i in range(1, 1001) if i % 7 == 0)
    assert sum(1 for i in test if i % 7 == 0) == sampling.largest_remainder_quotas({0: 1000 - pos, 1: pos}, 200)[1]


def test_quota_ties_go_to_smaller_label():
    assert sampling.largest_remainder_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}


def test_kfold_blocks(spark):
    df = spark.createDataFrame([(i, 0) for i in range(12)], "response_id long, label int")
    folds = [r["fold"] for r in sampling.stratified_kfold(df, k=5).orderBy("response_id").collect()]
    # 12 rows in 5 blocks: positions j % 5 give block sizes 3, 3, 2, 2, 2.
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_draws_exact_and_partition_independent(spark):
    df = spark.createDataFrame([(i, int(i < 5)) for i in range(100)], "response_id long, label int")
    a = sorted(tuple(r) for r in sampling.draw_with_replacement(df, 50, "t").select("label", "draw_no", "response_id").collect())
    b = sorted(tuple(r) for r in sampling.draw_with_replacement(df.repartition(7), 50, "t").select("label", "draw_no", "response_id").collect())
    assert a == b and len(a) == 100
    assert all((lab == 1) == (rid < 5) for lab, _, rid in a)


def test_draws_tell_rows_of_one_id_apart(spark):
    df = spark.createDataFrame([(None, 0, "a"), (None, 0, "b"), (5, 0, "c"), (5, 0, "d"), (5, 0, "e")], "response_id bigint, label int, t string")
    drawn = sampling.draw_with_replacement(df, 400, "draw").collect()
    assert sorted(r["draw_no"] for r in drawn) == list(range(400))
    assert {r["t"] for r in drawn} == set("abcde")


def test_split_finds_the_end_of_a_quota_within_a_range(spark, monkeypatch):
    df = spark.range(900).select((F.col("id") % 300).alias("response_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    whole = sampling.stratified_split(df).groupBy("response_id", "label", "side").count().collect()
    monkeypatch.setattr(sampling, "ROWS_PER_RANGE", 20)
    parts = sampling.stratified_split(df).groupBy("response_id", "label", "side").count().collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, parts))
    assert sum(r["count"] for r in parts if r["side"] == "test") == 180
