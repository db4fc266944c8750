"""Keep the current version of each key.

``row_number() = 1`` over a window partitioned by the key lets Catalyst insert a
partial window-group limit before the shuffle, so each map task already drops the
superseded versions it holds and only one row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, tie_cols: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_col``.

    ``tie_cols`` (descending) break ties; rows equal in keys and order column must be
    copies when no tie columns are given.
    """
    order = [F.col(order_col).desc()] + [F.col(c).desc() for c in tie_cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_respondents(survey: DataFrame) -> DataFrame:
    """The latest row per ``response_id`` by ``loaded_at``; all columns unchanged.

    Rows equal in ``(response_id, loaded_at)`` are copies, so the choice has no tie.
    """
    return latest_per_key(survey, ["response_id"], "loaded_at")
