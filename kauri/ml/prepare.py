"""Feature preparation on Spark: balance, types, empties, split and imputation.

Every step is an aggregate or a projection over the whole table; only fitted
statistics (a handful of numbers per column) ever reach the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType, LongType, NumericType, TimestampType
from pyspark.sql.window import Window as W

from kauri.plans.star import land_raw, refine
from kauri.session import checkpoint_root, new_run_id
from kauri.sources.tables import read_table

IMBALANCE_LIMIT = 0.8
TEST_SHARE = 0.2
SPLIT_SEED = 41
NUMERIC_FEATURES = ["customer_name_index", "delivery_region_index", "product_description_index",
                    "order_quantity", "unit_price", "total_unit_cost", "total_revenue"]


def typed_lines_with_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines plus ``row_id``, a stable identity of each stored row.

    The id hashes the row's file name and position in that file, so it does
    not depend on the row's values (repeated lines get different ids) nor on
    how Spark happens to partition the scan.
    """
    raw = read_table(spark, root, "sales_orders").select(
        "*", F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("row_id"))
    return refine(land_raw(raw, keep=("row_id",)), keep=("row_id",))


def materialized_lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Typed lines, or only their given columns, parsed once and stored by column for multi-pass fitting.

    Fitting statistics takes many passes over the lines, most of them over one
    column. Parquet files in the cluster's shared checkpoint folder let each
    pass read its own columns only, without parsing the source text again.
    """
    path = f"{checkpoint_root(spark)}/typed_lines/{new_run_id()}"
    lines = typed_lines_with_row_id(spark, root)
    (lines.select(*columns) if columns else lines).write.parquet(path)
    return spark.read.parquet(path)


def class_balance(df: DataFrame, target: str, limit: float = IMBALANCE_LIMIT) -> DataFrame:
    """Share of each non-null class; imbalanced when the largest share is strictly above ``limit``."""
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("row_count"))
    whole = W.partitionBy()
    share = F.col("row_count") / F.sum("row_count").over(whole)
    return (counts.withColumn("share", share)
            .withColumn("is_imbalanced", F.max("share").over(whole) > F.lit(limit)))


def infer_types(df: DataFrame) -> DataFrame:
    """Narrowest type per column: a double column with only whole values becomes bigint.

    One aggregate pass; text is never parsed.
    """
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    checks = []
    for c in doubles:
        col = F.col(c)
        checks.append((F.count(col) > 0) & F.coalesce(F.bool_and(col == F.floor(col)), F.lit(True)))
    flags = df.agg(*[x.alias(c) for x, c in zip(checks, doubles)]) if doubles else None
    rows = []
    for f in df.schema.fields:
        if f.name in doubles:
            rows.append(F.struct(F.lit(f.name).alias("column_name"),
                                 F.when(F.col(f.name), F.lit("bigint")).otherwise(F.lit("double")).alias("inferred_type")))
        else:
            rows.append(F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("inferred_type")))
    base = flags if flags is not None else df.limit(1)
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def apply_inferred_types(df: DataFrame) -> DataFrame:
    """Cast whole-valued double columns to bigint, as :func:`infer_types` decides."""
    decided = {r["column_name"]: r["inferred_type"] for r in infer_types(df).collect()}
    return df.select(*[F.col(c).cast("bigint").alias(c) if decided.get(c) == "bigint" and
                       isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else F.col(c)
                       for c in df.columns])


def non_null_counts(df: DataFrame) -> DataFrame:
    """Non-null values per column and whether the column is kept (it has any)."""
    agg = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null_count")) for c in df.columns])
    return (agg.select(F.explode(rows).alias("r")).select("r.*")
            .withColumn("kept", F.col("non_null_count") > 0))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    empty = [r["column_name"] for r in non_null_counts(df).where(~F.col("kept")).collect()]
    return df.drop(*empty)


def feature_roles(df: DataFrame, target: str, keep: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """(column, role): the target, and every numeric or date column as a feature."""
    out = []
    for f in df.schema.fields:
        if f.name == target:
            out.append((f.name, "target"))
        elif f.name in keep:
            continue
        elif isinstance(f.dataType, (NumericType, DateType, TimestampType)):
            out.append((f.name, "feature"))
    return out


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each run of characters other than letters, digits and _ with _; refuse collisions."""
    names = [re.sub(r"[^A-Za-z0-9_]+", "_", c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after sanitising: {names}")
    return df.toDF(*names)


def split_column(df: DataFrame, row_id: str = "row_id", test_share: float = TEST_SHARE,
                 seed: int = SPLIT_SEED) -> Column:
    """``train`` or ``test`` per row: test when the seeded hash of its id lies in the lowest share.

    The cut is an approximate quantile of the hashes with a rank error far
    below 1% of the rows, so the test share stays within 0.01 of its target
    while the choice never looks at a row's values. It is worked out once, here:
    as a subquery it would be again in every pass over the split rows.
    """
    h = F.xxhash64(F.col(row_id), F.lit(seed))
    cut = df.select(F.percentile_approx(h, test_share, 100000)).first()[0]
    return F.when(h <= F.lit(cut).cast("long"), F.lit("test")).otherwise(F.lit("train"))


@dataclass(frozen=True)
class Imputation:
    column: str
    strategy: str
    skew: float | None
    fill: object | None


def exact_median(df: DataFrame, c: str, accuracy: int = 10000) -> float | None:
    """Exact median of a numeric column without gathering or sorting the column.

    Two approximate quantiles enclose the middle rank, and counting the values
    around them tells where it lies: on one of the two, or in a range between
    them that holds a small part of the values. The range is narrowed in this
    way until at most ``accuracy`` values are left, which are sorted. The median
    of an even count is the midpoint of the two middle values.
    """
    v = F.col("v")
    values = df.select(F.col(c).cast("double").alias("v")).where(v.isNotNull())
    n = values.count()
    if not n:
        return None
    inside, size, rank, lower = values, n, (n - 1) // 2, None
    while lower is None and size > accuracy:
        share, margin = (rank + 0.5) / size, 2 / accuracy
        lo, hi = inside.select(F.percentile_approx(
            "v", [max(0.0, share - margin), min(1.0, share + margin)], accuracy)).first()[0]
        ranges = [(v < lo, None), (v == lo, lo), ((v > lo) & (v < hi), None), ((v == hi) & (v > lo), hi), (v > hi, None)]
        counts = inside.agg(*[F.count_if(part) for part, _ in ranges]).first()
        for (part, value), count in zip(ranges, counts):
            if rank < count:
                inside, size, lower = inside.where(part), count, value
                break
            rank -= count
    if lower is None:
        lower = inside.select(F.sort_array(F.collect_list("v"))[rank]).first()[0]
    up_to, following = values.agg(F.count_if(v <= lower), F.min(F.when(v > lower, v))).first()
    return lower if up_to > n // 2 else (lower + following) / 2


def mode_value(df: DataFrame, c: str) -> object | None:
    """Most frequent non-null value, the smallest one on ties.

    Counting per value is a distributed group-by; the winner is a top-1
    over the per-value counts, which Spark takes per partition first.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    best = (counts.orderBy(F.col("_n").desc(), F.col(c).asc()).select(c).first())
    return None if best is None else best[0]


def choose_imputation(train: DataFrame, columns: list[str]) -> list[Imputation]:
    """Mean or median by skew for numeric columns; mode with fewer than three values.

    Skew is the sample skewness with the bias correction sqrt(n(n-1))/(n-2),
    and 0 for a constant column. Mean at skew up to 1, median above.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.skewness(v).alias(f"{c}__g"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_pop(v).alias(f"{c}__sd")]
    stats = train.agg(*aggs).first()
    plan = []
    for c in columns:
        n, g, mean, sd = stats[f"{c}__n"], stats[f"{c}__g"], stats[f"{c}__mean"], stats[f"{c}__sd"]
        if not n:
            plan.append(Imputation(c, "mean", None, None))
            continue
        if n < 3:
            plan.append(Imputation(c, "mode", None, mode_value(train, c)))
            continue
        skew = 0.0 if (sd is None or sd == 0 or g is None) else g * ((n * (n - 1)) ** 0.5) / (n - 2)
        if skew <= 1:
            plan.append(Imputation(c, "mean", skew, mean))
        else:
            plan.append(Imputation(c, "median", skew, exact_median(train, c)))
    return plan


def imputation_table(spark: SparkSession, plan: list[Imputation]) -> DataFrame:
    rows = [(p.column, p.strategy, p.skew, None if p.fill is None else str(p.fill)) for p in plan]
    return spark.createDataFrame(rows, "column_name string, strategy string, skew double, fill_value string")


def impute(df: DataFrame, plan: list[Imputation]) -> DataFrame:
    """Fill nulls with the fitted values, cast to each column's type (integers rounded half to even)."""
    fills = {p.column: p.fill for p in plan if p.fill is not None}
    out = []
    for f in df.schema.fields:
        if f.name in fills:
            value = F.lit(fills[f.name])
            if isinstance(f.dataType, (IntegralType, LongType)):
                value = F.bround(value.cast("double"), 0).cast(f.dataType)
            else:
                value = value.cast(f.dataType)
            out.append(F.coalesce(F.col(f.name), value).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def date_modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each date column, the earliest on ties."""
    return {c: mode_value(df, c) for c in columns}


def fill_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each null date becomes its column's most frequent date; rows stay aligned."""
    modes = date_modes(df, columns)
    return df.select(*[F.coalesce(F.col(c), F.lit(modes[c]).cast("date")).alias(c)
                       if c in modes and modes[c] is not None else F.col(c) for c in df.columns])
