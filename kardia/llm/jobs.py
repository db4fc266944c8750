"""The operators applied to the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_model,
    line_dedup,
    packing,
    quality,
    secret_scan,
    shard_tree,
    shingle_join,
    token_store,
)
from kardia.llm.staging import whole_text
from kardia.llm.token_ids import read_vocabulary
from kardia.session import job_dir
from kardia.sources.tables import read_table

SEQUENCE_TOKENS, SEQUENCE_END = 2048, 0
STORE_END = 2
# Documents with at least this probability of being good stay.
GOOD_FROM = 0.3
# 24 shards: 3 regions of 2 racks of 4 shards.
SHARDS = shard_tree.grid_topology(3, 2, 4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, read_vocabulary(), SEQUENCE_TOKENS, SEQUENCE_END)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read every document back from them."""
    folder = job_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), folder, read_vocabulary(), STORE_END)
    return token_store.read_documents(spark, folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard once a new region is added."""
    text = whole_text("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = shard_tree.assign_shard(docs, "doc_id", SHARDS, "shard")
    grown = shard_tree.assign_shard(sharded, "doc_id", shard_tree.with_new_region(SHARDS), "grown_shard")
    slots = shard_tree.number_slots(grown, "shard", ["doc_id", "text_crc32"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal without white space, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how exactly."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark).drop("text_key")


def held_out(folds: int, fold: int) -> Column:
    """Whether the document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train_quality_model(docs.filter(~held_out(5, 0)), labels.filter(~held_out(5, 0)))
    return quality.score_quality(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: at least 85 % of the
    four-word shingles of two linked documents are common."""
    docs = read_table(spark, data_dir, "documents")
    return shingle_join.similar_documents(docs, words=4, percent=85).drop("text_key")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(7, 2).alias("held_out"), "text")
    model, vocabulary = language_model.train_language_model(docs.filter("not held_out"))
    return language_model.score_texts(docs, model, vocabulary)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in each document: by known forms, and values that are hard to guess."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )
