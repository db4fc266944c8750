"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kardia.operators.dedup import current_respondents
from kardia.operators.respondents import clean_respondents, respondent_labels
from kardia.sources.catalog import Catalog
from kardia.sources.tables import Tables

SURVEY = "survey_responses"


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Tables(spark, data_dir).catalog()


def respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_respondents(Tables(spark, data_dir).survey_responses)


def clean(spark: SparkSession, data_dir: str, cat: Catalog | None = None, keep=("site_id", "collected_at")) -> DataFrame:
    cat = cat or catalog(spark, data_dir)
    return clean_respondents(Tables(spark, data_dir).survey_responses, cat, keep=keep)


def labels(spark: SparkSession, data_dir: str, cat: Catalog | None = None) -> DataFrame:
    cat = cat or catalog(spark, data_dir)
    return respondent_labels(Tables(spark, data_dir).survey_responses, cat)


# The latest survey row per respondent, as DuckDB SQL; reused by the reference SQL of
# several jobs.
CURRENT_RESPONDENTS_SQL = """
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY loaded_at DESC) = 1
"""

# Label text to 0/1 after stripping white space and ignoring case, as DuckDB SQL.
LABEL_SQL = (
    "CASE lower(regexp_replace(heart_disease, '^\\s+|\\s+$', '', 'g')) "
    "WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END"
)


def _valid_sql(col: str) -> str:
    return (
        f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} BETWEEN "
        f"(SELECT min_value FROM field_catalog WHERE field_name = '{col}') AND "
        f"(SELECT max_value FROM field_catalog WHERE field_name = '{col}'))"
    )


# Clean, labelled current respondents (numerics valid), as DuckDB SQL; categoricals
# are left raw because the jobs checked with it do not read them.
CLEAN_NUMERIC_RESPONDENTS_SQL = f"""
SELECT response_id, {LABEL_SQL} AS label, bmi, physical_health, mental_health, sleep_time
FROM ({CURRENT_RESPONDENTS_SQL}) cur
WHERE {LABEL_SQL} IS NOT NULL AND {_valid_sql('bmi')} AND {_valid_sql('physical_health')}
  AND {_valid_sql('mental_health')} AND {_valid_sql('sleep_time')}
"""
