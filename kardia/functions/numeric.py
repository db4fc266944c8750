"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den``, or ``zero`` when the denominator is 0 or null (``zero=None`` gives null)."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(float(zero)))


def is_valid_number(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """True when the value is present, not NaN and inside ``[lo, hi]``."""
    cond = c.isNotNull() & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(float(hi)))
    return cond
