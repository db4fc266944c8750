"""Jobs that score respondents with models saved before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kardia.operators.dedup import latest_per_key
from kardia.operators.survey_pipeline import survey_pipeline
from kardia.plans.common import catalog, clean, tables
from kardia.sources import csv_lines
from kardia.sources.published import current_path, publish

# The model that saved_model_score_deliveries publishes.
SURVEY_MODEL = "survey-logistic-regression"


def publish_survey_model(spark: SparkSession, data_dir: str) -> str:
    """Fit logistic regression with its preprocessing on all clean respondents and publish it."""
    cat = catalog(spark, data_dir)
    model = survey_pipeline(cat).fit(clean(spark, data_dir, cat))
    return publish(spark, SURVEY_MODEL, model.save)


def delivered_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last good row of each respondent in the CSV deliveries."""
    good = csv_lines.parse_exports(tables(spark, data_dir).csv_lines, catalog(spark, data_dir)).good
    return latest_per_key(good.where("response_id is not null"), ["response_id"], "batch_id", tie_cols=["line_no"])


def saved_model_score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model, load it again, and score the respondents of new CSV deliveries with it."""
    publish_survey_model(spark, data_dir)
    model = PipelineModel.load(current_path(spark, SURVEY_MODEL))
    return model.transform(delivered_respondents(spark, data_dir)).select("response_id", "score", "prediction")
