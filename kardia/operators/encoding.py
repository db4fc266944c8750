"""Feature encoding: one-hot indicators, z-scoring and fixed-width vectors.

Fitted state is small -- a vocabulary of levels, one mean and scale per numeric
column, one weight per encoded feature -- and is applied as literal expressions or
through a broadcast of a size-checked table, so scoring stays one narrow pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kardia.functions.numeric import is_valid_number
from kardia.operators.profile import categorical_long
from kardia.session import cut_lineage

# A vocabulary larger than this is joined with a shuffle instead of a broadcast.
BROADCAST_LEVELS_LIMIT = 100_000


def observed_levels(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field_name, level)``: distinct non-null values of each field, exactly as stored."""
    long = categorical_long(df, fields, [])
    return long.where(F.col("value").isNotNull()).select("field_name", F.col("value").alias("level")).distinct()


def one_hot_long(df: DataFrame, levels: DataFrame, fields: Sequence[str], id_col: str = "response_id") -> DataFrame:
    """``(id, feature, value)``: one row per row, field and level of that field;
    ``feature = field + '_' + level``, value 1 on a match else 0 (null gives zeros).

    The vocabulary is broadcast when its counted size is small, else shuffled.
    """
    long = categorical_long(df, fields, [id_col])
    # Levels are found once, and features named once per level rather than per output row.
    lv = cut_lineage(levels.withColumn("feature", F.concat("field_name", F.lit("_"), "level")))
    lv = F.broadcast(lv) if lv.count() <= BROADCAST_LEVELS_LIMIT else lv
    joined = long.join(lv, "field_name", "inner")
    return joined.select(
        id_col,
        "feature",
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("value"),
    )


def unseen_values(df: DataFrame, levels: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field_name, value, rows)``: non-null values absent from the fitted vocabulary."""
    long = categorical_long(df, fields, []).where(F.col("value").isNotNull())
    lv = levels.select("field_name", F.col("level").alias("value"))
    return long.join(lv, ["field_name", "value"], "left_anti").groupBy("field_name", "value").agg(F.count(F.lit(1)).alias("rows"))


@dataclass(frozen=True)
class ScalerStats:
    """Mean and scale (population deviation, 1 when 0) per numeric column."""

    center: dict[str, float]
    scale: dict[str, float]

    def apply(self, df: DataFrame, cols: Sequence[str] | None = None, suffix: str = "") -> DataFrame:
        cols = list(cols or self.center)
        return df.withColumns({c + suffix: (F.col(c) - F.lit(self.center[c])) / F.lit(self.scale[c]) for c in cols})


def scaler_stats_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(field_name, n, mean, scale)`` in one aggregation; scale is the population
    deviation, replaced by 1 when it is 0."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    wide = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(items))


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerStats:
    """Fit z-score statistics (one row per column reaches the driver)."""
    rows = scaler_stats_frame(df, cols).collect()
    return ScalerStats({r["field_name"]: r["mean"] for r in rows}, {r["field_name"]: r["scale"] for r in rows})


def indicator_columns(fields_levels: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[str, Column]]:
    """``(name, 0/1 expression)`` per (field, level), in the given order; null gives 0."""
    out = []
    for name, levels in fields_levels:
        for lv in levels:
            out.append((f"{name}_{lv}", F.coalesce((F.col(name) == F.lit(lv)).cast("double"), F.lit(0.0))))
    return out


def assemble(df: DataFrame, numeric: Sequence[str], fields_levels: Sequence[tuple[str, Sequence[str]]], out: str = "features") -> tuple[DataFrame, list[str]]:
    """Add ``out`` as ``array<double>``: the numeric columns as they are, then the
    indicators.  The feature names travel in the column metadata and are returned."""
    inds = indicator_columns(fields_levels)
    names = list(numeric) + [n for n, _ in inds]
    arr = F.array(*[F.col(c).cast("double") for c in numeric], *[e for _, e in inds])
    return df.withColumn(out, arr.alias(out, metadata={"feature_names": names})), names


def valid_numeric_all(cols: Sequence[str], ranges: dict[str, tuple[float | None, float | None]]) -> Column:
    cond = F.lit(True)
    for c in cols:
        lo, hi = ranges.get(c, (None, None))
        cond = cond & is_valid_number(F.col(c), lo, hi)
    return cond
