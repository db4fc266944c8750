"""Data-quality profiles of a survey table.

Each profile is one aggregation pass: per-column counters are computed side by side
in a single ``agg`` (partial aggregation on the map side), then turned into rows with
``stack``.  Nothing row-sized is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kardia.functions.numeric import is_valid_number
from kardia.functions.text import canonical_level, strip_ws
from kardia.sources.catalog import Catalog


def _stack(df: DataFrame, id_cols: Sequence[str], pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one output row per ``(name, value)`` pair of every input row."""
    items = F.array(*[F.struct(F.lit(n).alias("n"), v.alias("v")) for n, v in pairs])
    return df.select(*id_cols, F.inline(items)).withColumnRenamed("n", name_col).withColumnRenamed("v", value_col)


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing, rows)`` for every column; NaN counts as missing in float columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    names = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"__m{i}"))
        names.append(f.name)
    wide = df.agg(*aggs)
    return _stack(wide, ["__rows"], [(n, F.col(f"__m{i}")) for i, n in enumerate(names)], "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint"), F.col("__rows").cast("bigint").alias("rows")
    )


def level_frequencies(respondents: DataFrame, catalog: Catalog) -> DataFrame:
    """Every raw value of each label and categorical field, its catalog level and count."""
    fields = catalog.by_role("label", "categorical")
    pairs = [
        (f.name, F.struct(F.col(f.name).alias("raw"), canonical_level(F.col(f.name), f.levels).alias("canon")))
        for f in fields
    ]
    long = _stack(respondents, [], pairs, "field_name", "val")
    return long.groupBy("field_name", F.col("val.raw").alias("raw_value"), F.col("val.canon").alias("canonical_level")).agg(
        F.count(F.lit(1)).alias("respondents")
    )


def validation_classes(respondents: DataFrame, catalog: Catalog) -> dict[str, Column]:
    """Per field, an expression giving ``clean``, ``fixable``, ``missing`` or ``invalid``."""
    out = {}
    for f in catalog.by_role("label", "numeric", "categorical"):
        c = F.col(f.name)
        if f.role == "numeric":
            out[f.name] = (
                F.when(c.isNull() | F.isnan(c), "missing")
                .when(is_valid_number(c, f.min_value, f.max_value), "clean")
                .otherwise("invalid")
            )
        else:
            exact = c.isin(*f.levels) if f.levels else F.lit(False)
            fixable = F.lower(strip_ws(c)).isin(*[lv.lower() for lv in f.levels]) if f.levels else F.lit(False)
            out[f.name] = F.when(c.isNull(), "missing").when(exact, "clean").when(fixable, "fixable").otherwise("invalid")
    return out


def validation_report(respondents: DataFrame, catalog: Catalog) -> DataFrame:
    """``(field_name, clean, fixable, missing, invalid)``: one pass, four counters per field."""
    classes = validation_classes(respondents, catalog)
    kinds = ["clean", "fixable", "missing", "invalid"]
    aggs = []
    for i, (name, cls) in enumerate(classes.items()):
        for k in kinds:
            aggs.append(F.count_if(cls == k).alias(f"__{i}_{k}"))
    wide = respondents.agg(*aggs)
    pairs = [
        (name, F.struct(*[F.col(f"__{i}_{k}").cast("bigint").alias(k) for k in kinds]))
        for i, name in enumerate(classes)
    ]
    return _stack(wide, [], pairs, "field_name", "c").select("field_name", *[F.col(f"c.{k}").alias(k) for k in kinds])


def validation_quarantine(respondents: DataFrame, catalog: Catalog) -> DataFrame:
    """Respondents with at least one invalid value, with the offending field names."""
    classes = validation_classes(respondents, catalog)
    bad = F.filter(
        F.array(*[F.when(cls == "invalid", F.lit(name)) for name, cls in classes.items()]), lambda x: x.isNotNull()
    )
    return respondents.select("response_id", "loaded_at", bad.alias("invalid_fields")).where(F.size("invalid_fields") > 0)


def numeric_long(respondents: DataFrame, catalog: Catalog, id_cols: Sequence[str]) -> DataFrame:
    """``(id_cols..., field_name, value, valid)`` with one row per numeric field."""
    pairs = [
        (f.name, F.struct(F.col(f.name).alias("value"), is_valid_number(F.col(f.name), f.min_value, f.max_value).alias("valid")))
        for f in catalog.numeric
    ]
    long = _stack(respondents, list(id_cols), pairs, "field_name", "v")
    return long.select(*id_cols, "field_name", F.col("v.value").alias("value"), F.col("v.valid").alias("valid"))


def categorical_long(df: DataFrame, fields: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """``(id_cols..., field_name, value)`` with one row per categorical field."""
    return _stack(df, list(id_cols), [(f, F.col(f)) for f in fields], "field_name", "value")
