"""Exactly-once micro-batch outputs.

``foreachBatch`` may run a micro-batch again after a failure.  Each output here is
written to a folder named after the batch id with ``overwrite``, so a repeated batch
replaces its own earlier attempt; together with the query checkpoint (source offsets
and operator state) a restarted query neither loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.operators.dedup import latest_per_key


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch={int(batch_id)}"))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders of an output; adds the ``batch`` column from the folder names."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch bigint")
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if schema and error.getCondition() == "PATH_NOT_FOUND":  # nothing written yet
            return spark.createDataFrame([], schema + ", batch bigint")
        raise


def latest_changes(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """Resolve a changelog: per key, the row written by the greatest batch."""
    return latest_per_key(read_batches(spark, root, schema), keys, "batch").drop("batch")
