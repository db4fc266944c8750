"""Stages of the corpus pipeline, each ``(spark, docs, data_dir) -> DataFrame``.

A stage works on all documents that it is given.  All but the last return the documents
that stay, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from kardia.llm import decontamination, exact_dedup, packing, quality, shingle_join
from kardia.llm.jobs import GOOD_FROM, SEQUENCE_END, SEQUENCE_TOKENS
from kardia.llm.staging import keep_documents, text_key
from kardia.llm.token_ids import read_vocabulary
from kardia.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are likely to be good, as the table ``labels`` marks some of them."""
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, "__score").filter(F.col("__score") >= GOOD_FROM).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return keep_documents(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one whose id names the group.

    Documents without an id stay unless their group has one with an id.
    """
    groups = shingle_join.similar_documents(docs)
    return keep_documents(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of the table ``benchmark``."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    match = docs["doc_id"].eqNullSafe(found["__id"]) & (text_key("text") == found["__key"])
    return docs.join(found, match, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the documents' tokens stand in training sequences."""
    return packing.pack_documents(docs, read_vocabulary(), SEQUENCE_TOKENS, SEQUENCE_END)
