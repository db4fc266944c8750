"""Streaming views of arriving survey rows and model scores.

Each job reads Parquet files as they land in a folder (``readStream``), keeps its
running state in a checkpoint folder, and writes exactly-once micro-batch outputs
(see ``kardia.streaming.sinks``).  ``trigger(availableNow=True)`` processes what has
arrived and stops; run the same job again later to continue from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kardia.functions.text import strip_ws
from kardia.operators.metrics import confusion_totals
from kardia.operators.respondents import respondent_labels
from kardia.sources.catalog import Catalog
from kardia.streaming.sinks import latest_changes, read_batches, write_batch

DAY_US = 86_400_000_000


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append", trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    q.awaitTermination()
    return q


def site_daily_counts_stream(spark: SparkSession, source: str, schema: StructType, work: str, late_days: int = 30,
                             files_per_trigger: int | None = None) -> None:
    """Process arrived survey rows: late rows (loaded more than ``late_days`` after the
    interview) go to ``late/``; the others are pre-aggregated per micro-batch to
    ``(site_id, day, response_id) -> rows, positives`` in ``counts/``."""
    s = read_stream(spark, source, schema, files_per_trigger)
    late = (_micros("loaded_at") - _micros("collected_at")) > F.lit(late_days * DAY_US)
    s = s.select("site_id", "response_id", "collected_at", "loaded_at", "heart_disease", late.alias("is_late"))

    def batch(df: DataFrame, batch_id: int):
        df = df.cache()
        write_batch(df.where("is_late").drop("is_late"), os.path.join(work, "late"), batch_id)
        counted = df.where(~F.col("is_late")).groupBy("site_id", F.to_date("collected_at").alias("day"), "response_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.lower(strip_ws(F.col("heart_disease"))) == "yes").alias("positives")
        )
        write_batch(counted, os.path.join(work, "counts"), batch_id)
        df.unpersist()

    _run(s, batch, os.path.join(work, "checkpoint"))


def site_daily_counts_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(work, "counts"), "site_id int, day date, response_id bigint, rows bigint, positives bigint")
    per_resp = parts.groupBy("site_id", "day", "response_id").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    return per_resp.groupBy("site_id", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("respondents"), F.sum("positives").cast("bigint").alias("positives")
    )


def latest_scores_stream(spark: SparkSession, source: str, schema: StructType, work: str, files_per_trigger: int | None = None) -> None:
    """Keep the latest score per (run, respondent) in streaming state; every micro-batch
    appends the keys it changed to a changelog."""
    s = read_stream(spark, source, schema, files_per_trigger)
    latest = s.groupBy("run_id", "response_id").agg(
        F.max(F.struct("scored_at", "predicted", "score")).alias("v")
    ).select("run_id", "response_id", F.col("v.scored_at").alias("scored_at"), F.col("v.predicted").alias("predicted"))

    def batch(df: DataFrame, batch_id: int):
        write_batch(df, os.path.join(work, "latest"), batch_id)

    _run(latest, batch, os.path.join(work, "checkpoint"), output_mode="update")


def run_confusion_result(spark: SparkSession, work: str, survey: DataFrame, catalog: Catalog) -> DataFrame:
    latest = latest_changes(spark, os.path.join(work, "latest"), ["run_id", "response_id"],
                            "run_id bigint, response_id bigint, scored_at timestamp_ntz, predicted int")
    rows = latest.where(F.col("predicted").isNotNull()).join(respondent_labels(survey, catalog), "response_id")
    return confusion_totals(rows, ["run_id"]).select(
        "run_id", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")]
    )


def latest_respondents_stream(spark: SparkSession, source: str, schema: StructType, work: str, files_per_trigger: int | None = None) -> None:
    """Keep the latest version of each respondent in streaming state; every micro-batch
    appends the respondents it changed to a changelog."""
    s = read_stream(spark, source, schema, files_per_trigger)
    latest = s.groupBy("response_id").agg(F.max(F.struct("loaded_at", "site_id", "collected_at", "heart_disease")).alias("v")).select(
        "response_id", "v.loaded_at", "v.site_id", "v.collected_at", "v.heart_disease"
    )

    def batch(df: DataFrame, batch_id: int):
        write_batch(df, os.path.join(work, "latest"), batch_id)

    _run(latest, batch, os.path.join(work, "checkpoint"), output_mode="update")


def weekly_prevalence_result(spark: SparkSession, work: str) -> DataFrame:
    latest = latest_changes(spark, os.path.join(work, "latest"), ["response_id"],
                            "response_id bigint, loaded_at timestamp_ntz, site_id int, collected_at timestamp_ntz, heart_disease string")
    key = F.lower(strip_ws(F.col("heart_disease")))
    label = F.when(key == "yes", 1).when(key == "no", 0)
    labelled = latest.select("site_id", F.to_date(F.date_trunc("week", F.col("collected_at").cast("timestamp"))).alias("week"), label.alias("label")).where(
        F.col("label").isNotNull()
    )
    return labelled.groupBy("site_id", "week").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum("label").cast("bigint").alias("positives")
    ).withColumn("prevalence", F.col("positives") / F.col("labelled"))
