"""Report text in the model's format strings; a null value gives null text.

Rounding is half away from zero (``round``), applied before ``format_number``
so that its own half-even rounding never decides a digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(x: Column) -> Column:
    """``$1,234.57``, with the minus before the dollar: ``-$5.00``."""
    r = F.round(x.cast("double"), 2)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(r.isNotNull(), F.concat(sign, F.lit("$"), F.format_number(F.abs(r), 2)))


def format_count(x: Column) -> Column:
    """Whole number with thousands commas: ``12,345``."""
    return F.format_number(F.round(x.cast("double"), 0), 0)


def format_percent(x: Column) -> Column:
    """Fraction as a whole percent with a space before the sign: ``35 %``."""
    r = F.round(x.cast("double") * 100, 0)
    return F.when(r.isNotNull(), F.concat(F.format_number(r, 0), F.lit(" %")))


def format_short_date(d: Column) -> Column:
    """Day, two-digit month and year: ``5/03/2021``."""
    return F.date_format(d, "d/MM/yyyy")


def format_long_date(d: Column) -> Column:
    """Weekday, day, month name and year in English: ``Sunday, 3 January 2021``."""
    return F.date_format(d, "EEEE, d MMMM yyyy")
