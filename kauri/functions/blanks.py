"""Arithmetic with the model's blank (null) rules.

A sum over no values is blank. In subtraction a blank acts as 0, but blank
minus blank stays blank. Division returns an alternative on a zero or blank
denominator, and a blank numerator stays blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_subtract(a: Column, b: Column) -> Column:
    """``a - b`` with a blank side counting as 0; blank when both are blank."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def safe_divide(n: Column, d: Column, alt: float = 0.0) -> Column:
    """``n / d``; ``alt`` when ``d`` is 0 or blank; blank when ``n`` is blank."""
    return F.when(n.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(alt)))


def ratio_minus_one(n: Column, d: Column) -> Column:
    """``DIVIDE(n, d, 0) - 1``: -1 whenever either side is blank or ``d`` is 0."""
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0)) - 1
