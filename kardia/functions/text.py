"""Text normalisation for survey answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    Spark's ``trim`` removes only the space character; answers also carry tabs.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def canonical_level(c: Column, levels: Iterable[str]) -> Column:
    """The catalog spelling of a level that equals the stripped value ignoring case, else null."""
    spelling = {}
    for level in levels:
        spelling.setdefault(level.lower(), level)
    if not spelling:
        return F.lit(None).cast("string")
    # Most answers are spelled as in the catalog; only the others are stripped and looked up, once each.
    exact = [level for level in spelling.values() if level == level.strip(WHITE_SPACE)]
    known = F.create_map(*[F.lit(text) for pair in spelling.items() for text in pair])
    return F.when(c.isin(*exact), c).otherwise(F.element_at(known, F.lower(F.trim(c, F.lit(WHITE_SPACE)))))


def yes_no_label(c: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """1 for the positive level, 0 for the negative one, after stripping and ignoring case; else null."""
    key = F.lower(strip_ws(c))
    return (
        F.when(key == F.lit(positive.lower()), F.lit(1))
        .when(key == F.lit(negative.lower()), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def exact_yes_no_label(c: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """1 for exactly the positive text, 0 for exactly the negative text, anything else null.

    This is a plain value map: case and white space matter.
    """
    return (
        F.when(c == F.lit(positive), F.lit(1))
        .when(c == F.lit(negative), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
