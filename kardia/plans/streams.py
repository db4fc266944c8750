"""Streaming jobs run over the survey and score files of a data folder.

Each job takes a ``folder`` for its checkpoints and results.  Given the same one again, it
goes on where it stopped; without one it starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kardia.plans.common import catalog, tables
from kardia.session import job_dir
from kardia.streaming import survey_stream


def _source(data_dir: str, name: str) -> str:
    # Every file of the table in the folder (new files named <name>*.parquet join the stream).
    return os.path.join(data_dir, f"{name}*.parquet")


def streaming_site_daily_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rows, respondents and positives per site and interview day from the survey
    stream; rows loaded more than 30 days late are set aside."""
    schema = tables(spark, data_dir).survey_responses.schema
    work = folder or job_dir(spark, "streaming_site_daily_counts")
    survey_stream.site_daily_counts_stream(spark, _source(data_dir, "survey_responses"), schema, work)
    return survey_stream.site_daily_counts_result(spark, work)


def streaming_run_confusion(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Confusion counts per run maintained from the score stream (latest re-score wins)."""
    t = tables(spark, data_dir)
    work = folder or job_dir(spark, "streaming_run_confusion")
    survey_stream.latest_scores_stream(spark, _source(data_dir, "model_scores"), t.model_scores.schema, work)
    return survey_stream.run_confusion_result(spark, work, t.survey_responses, catalog(spark, data_dir))


def streaming_weekly_prevalence(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Positive rate per site and interview week over the survey stream, counting only
    each respondent's latest version."""
    schema = tables(spark, data_dir).survey_responses.schema
    work = folder or job_dir(spark, "streaming_weekly_prevalence")
    survey_stream.latest_respondents_stream(spark, _source(data_dir, "survey_responses"), schema, work)
    return survey_stream.weekly_prevalence_result(spark, work)


STREAMING_SITE_DAILY_COUNTS_SQL = """
SELECT site_id, collected_at::DATE AS day, count(*)::BIGINT AS rows, count(DISTINCT response_id)::BIGINT AS respondents,
       (count(*) FILTER (WHERE lower(regexp_replace(heart_disease, '^\\s+|\\s+$', '', 'g')) = 'yes'))::BIGINT AS positives
FROM survey_responses
WHERE epoch_us(loaded_at) - epoch_us(collected_at) <= 30 * 86400000000
GROUP BY ALL
"""

STREAMING_WEEKLY_PREVALENCE_SQL = """
WITH cur AS (SELECT * FROM survey_responses
             QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY loaded_at DESC) = 1),
lab AS (SELECT site_id, date_trunc('week', collected_at)::DATE AS week,
               CASE lower(regexp_replace(heart_disease, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
        FROM cur)
SELECT site_id, week, count(*)::BIGINT AS labelled, sum(label)::BIGINT AS positives, sum(label) / count(*) AS prevalence
FROM lab WHERE label IS NOT NULL GROUP BY ALL
"""

STREAMING_RUN_CONFUSION_SQL = """
WITH s AS (SELECT * FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY run_id, response_id ORDER BY scored_at DESC) = 1),
cur AS (SELECT * FROM survey_responses
        QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY loaded_at DESC) = 1),
l AS (SELECT response_id, CASE lower(regexp_replace(heart_disease, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM cur),
j AS (SELECT s.run_id, s.predicted, l.label FROM s JOIN l ON s.response_id = l.response_id
      WHERE s.predicted IS NOT NULL AND l.label IS NOT NULL)
SELECT run_id,
       (count(*) FILTER (WHERE label = 0 AND predicted = 0))::BIGINT AS tn,
       (count(*) FILTER (WHERE label = 0 AND predicted = 1))::BIGINT AS fp,
       (count(*) FILTER (WHERE label = 1 AND predicted = 0))::BIGINT AS fn,
       (count(*) FILTER (WHERE label = 1 AND predicted = 1))::BIGINT AS tp
FROM j GROUP BY run_id
"""
