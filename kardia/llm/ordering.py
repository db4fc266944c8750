"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kardia.llm.staging import stage


def join_equal(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """The join of rows equal in the columns ``on``, null being equal to null; they appear once."""
    other = right.withColumnsRenamed({c: f"__{c}" for c in on})
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in on])
    return left.join(other, equal, how).drop(*[f"__{c}" for c in on])


def number_rows(df: DataFrame, group: list[str], order: list[str], into: str, label: str) -> DataFrame:
    """``df`` with a number from 0 within each group, by ``order`` (nulls first), in column ``into``.

    Rows are range-partitioned by group and order, so a large group is spread over many
    tasks; each partition then starts where the one before it ended.  Rows equal in
    ``order`` are numbered in any order, which stays fixed because the table is written.
    """
    keys = [*group, *order]
    rows = stage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id()),
        label,
    )
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(*group, "__part")
        .agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
        .withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first"))
    )
    numbered = join_equal(rows, parts, [*group, "__part"])
    return numbered.select(*df.columns, (F.col("__row") + F.col("__before")).alias(into))
