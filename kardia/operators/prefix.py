"""Running totals over an ordered column without an unpartitioned window.

``Window.partitionBy(g).orderBy(x)`` sends every row of a group to one task; with a
hot group (say, one model run holding a third of all scores) that task holds a third
of the table.  Instead:

1. range-partition the rows by group and order, so that a large group is spread over as
   many tasks as its size asks for, and keep which partition each row is in;
2. total each (group, partition);
3. prefix-sum those totals per group (a window over at most as many rows as partitions);
4. finish with a window partitioned by (group, partition), adding the partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kardia.session import cut_lineage


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str | Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of ``c`` in order) and ``seq`` (0-based
    position in order) per group.

    ``order_col`` is one column or a list; the full order must be unique within a group
    (aggregate ties first).  ``bucket`` may give a ready number of the part that a row is
    in, which never decreases along the order (for example the top bits of a uniform hash).
    """
    g = list(group_cols)
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    whole = not g
    if whole:
        df = df.withColumn("_all", F.lit(0))
        g = ["_all"]
    order = [(F.col(c).desc() if descending else F.col(c).asc()) for c in cols]
    if bucket is not None:
        data = df.withColumn("_bucket", bucket)
    else:
        # The cuts come from a sample and may differ between two computations, so they are kept.
        data = cut_lineage(df.repartitionByRange(*g, *order).withColumn("_bucket", F.spark_partition_id()))
    totals = data.groupBy(*g, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    data = data.join(offsets, [*g, "_bucket"], "inner")
    within = Window.partitionBy(*g, "_bucket").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    out = data.withColumns(
        {f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(running) for c in sum_cols}
        | {"seq": F.col("_off_n") + F.row_number().over(within) - 1}
    )
    out = out.drop("_bucket", "_n", "_off_n", *[f"_off_{c}" for c in sum_cols])
    return out.drop("_all") if whole else out
