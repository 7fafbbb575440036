"""Text-to-value parsing as Column expressions; a failed cell becomes null.

Every function here is a built-in Spark expression tree, so it runs inside
whole-stage code generation and never drops or reorders rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers with an optional minus, and decimal text with a point.
WHOLE_NUMBER = r"^-?[0-9]+$"
POINT_DECIMAL = r"^-?([0-9]+\.[0-9]*|\.[0-9]+)$"
# German-locale numbers: dots group thousands, a comma marks the decimals.
GERMAN_NUMBER = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$"
# German-locale dates such as 31.12.2019 or 1.2.2019.
GERMAN_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it: blanks, tabs, line breaks and no-break spaces."""
    return F.btrim(_col(c), F.lit(" \t\n\v\f\r\u00a0"))


def parse_integer(c: Column | str) -> Column:
    """Integer text to bigint, rounding decimal text half to even.

    Surrounding white space is ignored; ``2.5`` gives 2 and ``3.5`` gives 4;
    anything else, empty text and a leading plus sign included, gives null.
    Whole numbers take the plain cast; only text the cast rejects is matched
    against the decimal pattern.
    """
    t = trimmed(c)
    whole = F.when(~t.startswith("+"), t.try_cast("bigint"))
    decimal = F.when(t.rlike(POINT_DECIMAL), F.bround(t.try_cast("decimal(38,10)"), 0).try_cast("bigint"))
    return F.coalesce(whole, decimal)


def parse_german_number(c: Column | str) -> Column:
    """German-locale number text (``1.234,56``) to double; other text to null."""
    t = trimmed(c)
    plain = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(GERMAN_NUMBER), plain.try_cast("double"))


def parse_german_date(c: Column | str) -> Column:
    """German-locale date text (``d.M.yyyy``) to date; impossible dates to null."""
    t = trimmed(c)
    return F.when(t.rlike(GERMAN_DATE), F.try_to_date(t, "d.M.yyyy"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to date, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to date, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed whole-number text to bigint; anything else (``12 pcs``) to null."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def parse_grouped_decimal(c: Column | str) -> Column:
    """Point-decimal text with optional thousands commas (``1,234.50``) to double."""
    t = F.regexp_replace(trimmed(c), ",", "")
    return F.when(t.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))
