"""From raw survey rows to clean, labelled respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.functions.numeric import is_valid_number
from kardia.functions.text import canonical_level, yes_no_label
from kardia.operators.dedup import current_respondents
from kardia.sources.catalog import Catalog


def label_column(catalog: Catalog, raw: str | None = None):
    lab = catalog.label
    return yes_no_label(F.col(raw or lab.name), lab.positive_level, catalog.negative_level())


def respondent_labels(survey: DataFrame, catalog: Catalog) -> DataFrame:
    """``(response_id, label)`` of the current version of every labelled respondent."""
    cur = current_respondents(survey.select("response_id", "loaded_at", catalog.label.name))
    return cur.select("response_id", label_column(catalog).alias("label")).where(F.col("label").isNotNull())


def valid_numeric(catalog: Catalog, name: str):
    f = catalog.get(name)
    return is_valid_number(F.col(name), f.min_value, f.max_value)


def canonicalised(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace each categorical by its catalog spelling (stripped, ignoring case), else null."""
    return df.withColumns({f.name: canonical_level(F.col(f.name), f.levels) for f in catalog.categorical})


def clean_respondents(survey: DataFrame, catalog: Catalog, keep: tuple[str, ...] = ("site_id", "collected_at")) -> DataFrame:
    """Current respondents fit to train on.

    Keeps respondents whose label is yes or no (stripped, ignoring case) and whose
    numerics are present, not NaN and inside the catalog range.  Categoricals take the
    catalog spelling of a matching level, else null.  Columns: ``response_id``, the
    ``keep`` columns, ``label``, the numerics and the categoricals in catalog order.
    """
    num = [f.name for f in catalog.numeric]
    cat = [f.name for f in catalog.categorical]
    needed = ["response_id", "loaded_at", catalog.label.name, *keep, *num, *cat]
    cur = current_respondents(survey.select(*dict.fromkeys(needed)))
    cond = F.lit(True)
    for n in num:
        cond = cond & valid_numeric(catalog, n)
    out = cur.withColumn("label", label_column(catalog)).where(F.col("label").isNotNull() & cond)
    out = canonicalised(out, catalog)
    return out.select("response_id", *keep, "label", *num, *cat)
