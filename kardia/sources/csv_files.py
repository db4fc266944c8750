"""Headed CSV files read with Spark's own CSV reader.

``read_survey_csv`` binds columns by header name: every column is read as text, the
missing-value tokens become null, and each catalog field is cast to its catalog type
(``typed=True``) -- or the reader infers the types from the values, as an untyped
script would.  Quoted fields may hold commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kardia.sources.catalog import Catalog
from kardia.sources.csv_lines import TIMESTAMP_FORMATS, null_token, typed_value


def read_survey_csv(spark: SparkSession, path: str, catalog: Catalog | None = None, typed: bool = True) -> DataFrame:
    """Survey rows from headed CSV files; columns named by catalog field when typed."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", False)
    if not typed:
        raw = reader.option("inferSchema", True).option("nullValue", "NA").csv(path)
        return raw
    if catalog is None:
        raise ValueError("a typed read needs the field catalog")
    raw = reader.option("inferSchema", False).csv(path)
    by_header = {f.csv_header: f for f in catalog.fields}
    cols = []
    for name in raw.columns:
        clean_name = name.lstrip("﻿").strip()
        f = by_header.get(clean_name)
        text = null_token(F.col(f"`{name}`"))
        if f is None:
            cols.append(text.alias(clean_name))
            continue
        value, _ = typed_value(text, f.value_type)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV output; ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    (out.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("overwrite").csv(path))


__all__ = ["read_survey_csv", "write_csv", "TIMESTAMP_FORMATS"]
