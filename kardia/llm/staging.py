"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.session import job_dir, ship_package


# Texts can be long, so Python workers get them in smaller batches than Spark's default.
TEXTS_PER_BATCH = 500


def start_python(spark: SparkSession) -> None:
    """Prepare the session for steps that hand texts to Python workers."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and continue from the written table.

    Later steps then neither recompute it nor depend on the executors that made it, and
    row numbers given before the write stay as they are.
    """
    path = job_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key), one row for each name.

    ``text_key`` is ``text_key()`` of the text, so documents that share an id, or have
    none, are told apart; exact repeats of a row are the same document and stay once.
    """
    # Null ids in a struct equal each other.  One column as the key of both steps lets the texts be
    # shuffled once.
    names = kept.select(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).alias("__name"))
    named = docs.withColumn("__name", F.struct(F.col("doc_id").alias("id"), text_key("text").alias("key")))
    return named.join(names, "__name", "left_semi").dropDuplicates(["__name"]).select(*docs.columns)


def text_key(column: str) -> Column:
    return F.xxhash64(whole_text(column))
