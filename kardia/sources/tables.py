"""Access to the Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def catalog(self):
        from kardia.sources.catalog import load_catalog

        return load_catalog(read_table(self.spark, self.base, "field_catalog"))
