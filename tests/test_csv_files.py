"""Headed CSV files: typed read by header name, and a write/read round trip."""

import os

from pyspark.sql import functions as F

from kardia.plans.common import catalog
from kardia.sources.csv_files import read_survey_csv, write_csv


def test_typed_read_binds_by_name(spark, sf0001, tmp_path):
    path = os.path.join(str(tmp_path), "export.csv")
    # Made-up export: columns out of catalog order, a quoted comma, missing tokens.
    with open(path, "w") as fh:
        fh.write("RespondentId,HeartDisease,Diabetic,BMI,CollectedAt,SiteId\n")
        fh.write('7,Yes,"No, borderline diabetes",28.5,2020-03-12 15:33:48,1001\n')
        fh.write("8, no ,NA,NaN,12/03/2020 15:33,1002\n")
    df = read_survey_csv(spark, path, catalog(spark, sf0001))
    rows = {r["response_id"]: r for r in df.collect()}
    assert rows[7]["diabetic"] == "No, borderline diabetes" and rows[7]["bmi"] == 28.5 and rows[7]["site_id"] == 1001
    assert rows[8]["heart_disease"] == " no " and rows[8]["diabetic"] is None and rows[8]["bmi"] is None
    assert str(rows[8]["collected_at"]) == "2020-03-12 15:33:00"


def test_round_trip(spark, sf0001, tmp_path):
    src = spark.read.parquet(os.path.join(sf0001, "survey_responses.parquet")).select(
        "response_id", "site_id", "diabetic", "bmi"
    ).where(F.col("bmi").isNotNull() & ~F.isnan("bmi"))
    path = os.path.join(str(tmp_path), "out")
    write_csv(src, path)
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(src.schema).csv(path))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
