"""Integrity rules restated as batch jobs over DataFrames.

Declared constraints (checks, not-null and length limits, unique and foreign
keys) become jobs that return the violating rows, so bad data can be logged,
quarantined and kept out of the clean tables instead of failing a load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fails(rule: Column) -> Column:
    """True only when ``rule`` is false; an unknown (null) result passes."""
    return rule.eqNullSafe(F.lit(False))


@dataclass(frozen=True)
class CheckRule:
    """A named constraint; ``predicate`` is a SQL boolean expression over one row."""

    name: str
    predicate: str


def failed_rules(df: DataFrame, rules: list[CheckRule]) -> Column:
    """Array of the names of the rules a row breaks (empty when none)."""
    return F.filter(F.array(*[F.when(fails(F.expr(r.predicate)), F.lit(r.name)) for r in rules]),
                    lambda x: x.isNotNull())


def check_rules(df: DataFrame, table_name: str, id_col: str, rules: list[CheckRule]) -> DataFrame:
    """One row per (row, failed rule) from a single scan of ``df``."""
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"), "rowguid",
                      F.explode(failed_rules(df, rules)).alias("rule"))
            .select(F.lit(table_name).alias("table_name"), "row_id", "rowguid", "rule"))


def check_columns(df: DataFrame, not_null: list[str], max_lengths: dict[str, int]) -> DataFrame:
    """(column_name, rule, violations) for each column rule with failing rows.

    All rules are counted in one aggregate over one scan; lengths are in
    characters and a null passes a length rule.
    """
    counts = []
    for c in not_null:
        counts.append(F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                               F.count_if(F.col(c).isNull()).alias("violations")))
    for c, n in max_lengths.items():
        counts.append(F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"),
                               F.count_if(F.char_length(F.col(c)) > n).alias("violations")))
    one = df.agg(F.array(*counts).alias("r"))
    return one.select(F.explode("r").alias("r")).select("r.*").where(F.col("violations") > 0)


def key_text(df: DataFrame, cols: list[str]) -> Column:
    """Key value as text: text lower-cased and right-trimmed, null as empty, parts joined by '|'."""
    parts = []
    for c in cols:
        v = F.col(c)
        if isinstance(df.schema[c].dataType, StringType):
            v = F.rtrim(F.lower(v))
        parts.append(F.coalesce(v.cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def duplicate_keys(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, key_name, key_value, occurrences) for key values held by several rows.

    Two nulls compare equal and text ignores case and trailing spaces, as in
    the order database's collation.
    """
    return (df.groupBy(key_text(df, cols).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit("+".join(cols)).alias("key_name"),
                    "key_value", "occurrences"))


def missing_references(child: DataFrame, child_table: str, id_col: str, fk_col: str,
                       parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (null references pass)."""
    keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    orphans = (child.where(F.col(fk_col).isNotNull())
               .join(keys, F.col(fk_col) == F.col("_k"), "left_anti"))
    return orphans.select(F.lit(child_table).alias("child_table"), F.lit(fk_col).alias("fk_column"),
                          F.col(id_col).cast("bigint").alias("child_id"),
                          F.col(fk_col).cast("bigint").alias("missing_value"))


def apply_defaults(df: DataFrame, defaults: dict[str, Column], order: list[str]) -> DataFrame:
    """Fill columns the input omits with their declared default; present columns stay as given.

    An explicit null in a present column is never replaced. ``order`` is the
    output column order.
    """
    present = set(df.columns)
    cols = {c: (F.col(c) if c in present else defaults[c]).alias(c) for c in order}
    return df.select(*[cols[c] for c in order])
