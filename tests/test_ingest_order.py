"""Batches that arrive out of order, and outputs that nothing was written to yet."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kardia.operators.sampling import MOST_CLASSES, class_counts
from kardia.sources.ingest import BatchIngest
from kardia.sources.tables import Tables
from kardia.streaming.sinks import read_batches


def test_a_lower_batch_that_arrives_late_is_ingested_once(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    lines = tables.csv_lines
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    late = ids[len(ids) // 2]
    ingest = BatchIngest(spark, scratch, tables.catalog())
    assert late not in ingest.run(lines.filter(lines.batch_id != late))
    assert ingest.run(lines) == [late]
    assert ingest.run(lines) == []


def test_a_file_delivered_again_counts_once(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    one = tables.csv_lines.select("batch_id").orderBy("batch_id").first()[0]
    first = tables.csv_lines.where(F.col("batch_id") == one)
    again = first.withColumn("batch_id", F.col("batch_id") + 1)
    ingest = BatchIngest(spark, scratch, tables.catalog())
    assert ingest.run(again) == [one + 1]
    rows = ingest.typed().count()
    assert rows and ingest.run(first.unionByName(again)) == [one]
    assert ingest.typed().count() == rows
    assert [r[0] for r in ingest.typed().select("batch_id").distinct().collect()] == [one]


def test_only_a_missing_output_reads_as_empty(spark, scratch, tmp_path):
    assert read_batches(spark, f"{scratch}/none", "a int").count() == 0
    with pytest.raises(AnalysisException):
        read_batches(spark, f"{scratch}/none")


def test_too_many_classes_are_refused(spark):
    with pytest.raises(ValueError):
        class_counts(spark.range(MOST_CLASSES + 1).withColumnRenamed("id", "label"))
