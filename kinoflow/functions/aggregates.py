"""Aggregate expressions with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and ratings have few decimals; summing them as decimals makes the
# result independent of the order in which partial sums meet.
_EXACT = "decimal(30,12)"


def exact_avg(c: Column) -> Column:
    """Mean of the non-null values, summed exactly; NULL when there are none."""
    return F.avg(c.cast(_EXACT)).cast("double")


def exact_sum(c: Column) -> Column:
    """Sum of the non-null values, exactly; NULL when there are none."""
    return F.sum(c.cast(_EXACT))
