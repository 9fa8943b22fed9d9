"""Rounding rules of the client code, written as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, digits: int = 0) -> Column:
    """``floor(x * 10^digits + 0.5) / 10^digits``: JavaScript ``Math.round`` rounding."""
    if digits == 0:
        return F.floor(x + F.lit(0.5))
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
