"""Streaming jobs: a stopped and restarted stream gives the batch answer."""

import os

import pyspark.sql.functions as F

from kardia.plans import streams
from kardia.plans.common import catalog
from kardia.streaming import survey_stream
from tests.oracle import assert_same, duck


def _split_by_arrival(spark, src, dest, order_col, parts):
    """Write a table as several files in arrival order (made-up landing folder for the test)."""
    from pyspark.sql import Window

    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(dest, f"part{p:02d}"))
    return df.schema


def _land(landing, staged, p):
    for name in os.listdir(os.path.join(staged, f"part{p:02d}")):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, f"part{p:02d}", name), os.path.join(landing, f"{p:02d}-{name}"))


def test_site_daily_counts_restart(spark, sf0001, tmp_path):
    staged, landing, work = str(tmp_path / "staged"), str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    schema = _split_by_arrival(spark, os.path.join(sf0001, "survey_responses.parquet"), staged, "loaded_at", 4)
    for p in (1, 2):
        _land(landing, staged, p)
    survey_stream.site_daily_counts_stream(spark, landing, schema, work, files_per_trigger=1)
    for p in (3, 4):
        _land(landing, staged, p)
    survey_stream.site_daily_counts_stream(spark, landing, schema, work, files_per_trigger=1)
    # A third run with nothing new changes nothing.
    survey_stream.site_daily_counts_stream(spark, landing, schema, work, files_per_trigger=1)
    got = survey_stream.site_daily_counts_result(spark, work)
    assert_same(got, duck(sf0001), streams.STREAMING_SITE_DAILY_COUNTS_SQL)


def test_run_confusion_restart(spark, sf0001, tmp_path):
    staged, landing, work = str(tmp_path / "staged"), str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    schema = _split_by_arrival(spark, os.path.join(sf0001, "model_scores.parquet"), staged, "scored_at", 3)
    _land(landing, staged, 1)
    survey_stream.latest_scores_stream(spark, landing, schema, work, files_per_trigger=1)
    _land(landing, staged, 2)
    _land(landing, staged, 3)
    survey_stream.latest_scores_stream(spark, landing, schema, work, files_per_trigger=1)
    survey = spark.read.parquet(os.path.join(sf0001, "survey_responses.parquet"))
    got = survey_stream.run_confusion_result(spark, work, survey, catalog(spark, sf0001))
    assert_same(got, duck(sf0001), streams.STREAMING_RUN_CONFUSION_SQL)


def test_weekly_prevalence_matches_sql(spark, sf001):
    assert_same(streams.streaming_weekly_prevalence(spark, sf001), duck(sf001), streams.STREAMING_WEEKLY_PREVALENCE_SQL)
