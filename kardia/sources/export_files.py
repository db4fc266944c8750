"""CSV export files on disk, each with a header of its own.

Files lie in folders that say which delivery they are and what they were called, as
``batch_id=<number>/file_name=<name>/``.  Spark's CSV reader would bind all files to one
header; here every file is scanned as text, and its lines bind to its own first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.sources.catalog import Catalog
from kardia.sources.csv_lines import ParsedExports, clean_line, first_deliveries, header_names, parse_lines


def read_export_files(spark: SparkSession, folder: str, catalog: Catalog) -> ParsedExports:
    """Typed rows with the ``batch_id`` of their file, bad lines with a reason, and re-delivered files.

    One physical line, up to a line feed, is one record.  A file name that came under a
    smaller batch id before is skipped.
    """
    lines = (
        spark.read.schema("value string, batch_id bigint, file_name string").option("lineSep", "\n").text(folder)
        .select(
            "batch_id", "file_name", F.col("_metadata.file_block_start").alias("block"), clean_line(F.col("value")).alias("text"),
            # Ascends within a block of a file.  The same files are cut into the same blocks in every scan.
            F.monotonically_increasing_id().alias("place"),
        )
    )
    firsts = lines.where("block = 0").groupBy("batch_id", "file_name").agg(
        F.min("place").alias("header_place"), F.min_by("text", "place").alias("header_text")
    )
    deliveries = firsts.join(first_deliveries(firsts), "file_name")
    skipped = deliveries.where("batch_id > first_batch_id").select("batch_id", "file_name", "first_batch_id")
    headers = deliveries.where("batch_id = first_batch_id").select("batch_id", "header_place", header_names(F.col("header_text")).alias("header"))
    data = lines.join(headers.select("batch_id", "header_place"), "batch_id").where("place <> header_place").select("batch_id", "text")
    return ParsedExports(*parse_lines(data, headers, catalog, ["batch_id"]), skipped)
