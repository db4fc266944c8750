"""Approximate jobs stay within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from kardia.plans import evaluation, profiling
from kardia.plans.common import respondents


def test_distinct_respondents_within_five_percent(spark, sf001):
    s = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    exact = s.groupBy("site_id", F.trunc(F.to_date("collected_at"), "month").alias("month")).agg(
        F.countDistinct("response_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    got = profiling.approx_distinct_respondents_by_site(spark, sf001).join(exact, ["site_id", "month"])
    assert got.count() == exact.count()
    assert got.where((F.abs(F.col("approx_respondents") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("approx_respondents") > F.col("rows"))).count() == 0


def test_quantile_ranks_within_one_percent(spark, sf001):
    cur = respondents(spark, sf001).where(F.col("site_id") == 1007).select("bmi").toPandas()["bmi"].to_numpy()
    vals = np.sort(cur[~np.isnan(cur.astype(float)) & (cur >= 12) & (cur <= 95)].astype(float))
    row = profiling.approx_numeric_quantiles(spark, sf001).where((F.col("site_id") == 1007) & (F.col("field_name") == "bmi")).first()
    n = len(vals)
    assert row["n"] == n
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
        lo, hi = np.searchsorted(vals, row[name], "left"), np.searchsorted(vals, row[name], "right")
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, lo, hi, target)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r["run_id"]: r["auc"] for r in evaluation.roc_auc_by_run(spark, sf001).collect()}
    approx = {r["run_id"]: r["auc"] for r in evaluation.approx_auc_by_run(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(exact[k] - approx[k]) <= 0.002 for k in exact)
