"""Drifting monthly sales files: land each file, expose them raw, unify them.

The landed files arrive as their text lines (file name, line number, line).
Fields split on commas outside double quotes; every step is a column
expression, so a folder of any size is parsed in parallel without a Python
UDF. The six monthly layouts differ: March lacks revenue, April calls it
``Sales``, May has no header, and June has day-first dates and text units.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.functions.parsing import parse_day_first_date, parse_grouped_decimal, parse_iso_date, parse_whole_number
from kauri.plans.star import money_query, money_sum
from kauri.sources.lake import layer_path, replace_table, source_key
from kauri.sources.tables import table_path

MONTHS = ["January", "February", "March", "April", "May", "June"]

# Declared layout of each month's file: whether it has a header row, and the
# file's columns with their declared types.
MONTH_LAYOUTS = {
    "January": (True, [("Date", "date"), ("Country", "string"), ("Units", "bigint"), ("Revenue", "double")]),
    "February": (True, [("Date", "date"), ("Country", "string"), ("Units", "bigint"), ("Revenue", "double")]),
    "March": (True, [("Date", "date"), ("Country", "string"), ("Units", "bigint")]),
    "April": (True, [("Date", "date"), ("Country", "string"), ("Units", "bigint"), ("Sales", "double")]),
    "May": (False, [("c1", "date"), ("c2", "string"), ("c3", "bigint"), ("c4", "double")]),
    "June": (True, [("SalesDate", "string"), ("Country", "string"), ("Units", "string"), ("Revenue", "double")]),
}

QUOTED_COMMA = "\u0001"


def split_fields(line: Column) -> Column:
    """Fields of a line: trailing carriage return dropped, split outside quotes, quotes removed.

    Splitting the line at its quote marks leaves the quoted stretches at odd
    positions; their commas are masked, the pieces are joined again without
    the quotes, and only the remaining commas separate fields. Linear in the
    line length, with no backtracking regular expression.
    """
    text = F.regexp_replace(line, "\r$", "")
    pieces = F.transform(F.split(text, '"'),
                         lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(QUOTED_COMMA)))
                         .otherwise(piece))
    fields = F.split(F.array_join(pieces, ""), ",")
    return F.transform(fields, lambda f: F.replace(f, F.lit(QUOTED_COMMA), F.lit(",")))


def month_of_file(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"([A-Za-z]+) [0-9]{4}\.csv$", 1)


def _has_header(month: Column) -> Column:
    return ~F.lower(month).isin(*[m.lower() for m, (h, _) in MONTH_LAYOUTS.items() if not h])


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header (all lines of header-less files) that hold more than white space.

    Adds ``month`` and ``fields``.
    """
    month = month_of_file(F.col("file_name"))
    not_blank = F.length(F.regexp_replace(F.col("line"), r"\s", "")) > 0
    after_header = (F.col("line_number") > 1) | ~_has_header(month)
    return (lines.where(not_blank & after_header)
            .withColumn("month", month).withColumn("fields", split_fields(F.col("line"))))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "monthly_lines"))


def external_monthly_view(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """Expose the landed monthly files in place as a view of raw text fields.

    The view is a query over the files themselves; nothing is copied, so a
    reader always sees the files as they are now. Without a name, the view is
    named after the source folder, so views of different folders coexist.
    """
    view = view or f"monthly_raw_fields_{source_key(root)}"
    fields = data_lines(_read_lines(spark, root)).select(
        "file_name", "line_number", *[_field(i).alias(f"f{i + 1}") for i in range(4)])
    fields.createOrReplaceTempView(view)
    return spark.table(view)


def _check_months(files: list[str]) -> None:
    """Every folder must hold each of the six months exactly once."""
    by_folder: dict[str, dict[str, list[str]]] = {}
    for name in files:
        folder, _, base = name.rpartition("/")
        m = re.match(r"([A-Za-z]+) [0-9]{4}\.csv$", base)
        month = m.group(1).capitalize() if m else None
        by_folder.setdefault(folder, {}).setdefault(month, []).append(name)
    for folder, months in by_folder.items():
        for month in MONTHS:
            found = months.get(month, [])
            if len(found) != 1:
                raise ValueError(f"folder {folder!r} has {len(found)} files for {month}: {found}")
        unknown = [f for m, fs in months.items() if m not in MONTHS for f in fs]
        if unknown:
            raise ValueError(f"folder {folder!r} has files of no known month: {unknown}")


def _table_name(file_name: Column) -> Column:
    """A readable name ending in a digest of the file name, since different names can read alike."""
    base = F.regexp_replace(file_name, r"\.csv$", "")
    return F.concat_ws("_", F.lower(F.regexp_replace(base, r"[^A-Za-z0-9]+", "_")), F.substring(F.sha2(file_name, 256), 1, 16))


def _typed(field: Column, kind: str) -> Column:
    """A field cast to its declared type: dates are yyyy-MM-dd, numbers may carry thousands commas."""
    if kind == "date":
        return parse_iso_date(field)
    if kind == "bigint":
        return F.trim(field).try_cast("bigint")
    if kind == "double":
        return parse_grouped_decimal(field)
    return field


def ingest_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Land each monthly file as its own table with that file's declared schema.

    Files of one layout share a schema, so each layout is written once,
    partitioned by table name: one partition folder per file, replaced on
    each load. Returns one row per file with its columns and data-line count.
    """
    lines = _read_lines(spark, root)
    files = [r["file_name"] for r in lines.select("file_name").distinct().collect()]
    _check_months(files)
    parsed = data_lines(lines).withColumn("table_name", _table_name(F.col("file_name")))
    out_root = layer_path(spark, f"monthly/{source_key(root)}", "files")
    for month, (_, columns) in MONTH_LAYOUTS.items():
        typed = parsed.where(F.initcap("month") == month).select(
            "table_name", "file_name", "line_number",
            *[_typed(_field(i), kind).alias(name) for i, (name, kind) in enumerate(columns)])
        (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name").parquet(f"{out_root}/{month.lower()}"))
    headers = (lines.where(F.col("line_number") == 1)
               .select("file_name", split_fields(F.col("line")).alias("header")))
    counts = parsed.groupBy("file_name", "month").agg(F.count(F.lit(1)).alias("row_count"))
    report = (lines.select("file_name").distinct()
              .withColumn("month", month_of_file(F.col("file_name")))
              .join(counts.drop("month"), "file_name", "left").join(headers, "file_name", "left"))
    positional = F.array(*[F.lit(f"c{i}") for i in range(1, 5)])
    return report.select(
        "file_name", _table_name(F.col("file_name")).alias("table_name"),
        F.when(_has_header(F.col("month")), F.col("header")).otherwise(positional).alias("column_names"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def unified_monthly_sales(lines: DataFrame) -> DataFrame:
    """All monthly lines mapped onto date, country, units and revenue."""
    rows = data_lines(lines)
    month = F.initcap("month")
    revenue_field = F.when(month.isin("January", "February", "April", "May", "June"), _field(3))
    sale_date = F.when(month == "June", parse_day_first_date(_field(0))).otherwise(parse_iso_date(_field(0)))
    return rows.select(
        "file_name", "line_number", sale_date.alias("sale_date"), _field(1).alias("country"),
        parse_whole_number(_field(2)).alias("units"), parse_grouped_decimal(revenue_field).alias("revenue"))


def unify_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Combine the six drifting files into one written sales table and return it."""
    out = layer_path(spark, f"monthly/{source_key(root)}", "sales")
    replace_table(unified_monthly_sales(_read_lines(spark, root)), out)
    return spark.read.parquet(out)


@money_query
def monthly_country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per country and month of the combined monthly sales."""
    sales = unified_monthly_sales(_read_lines(spark, root))
    return sales.groupBy(F.trunc("sale_date", "month").alias("sale_month"),
                         F.trim("country").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"))


# Reference SQL (DuckDB dialect).
_LINES = r"""
WITH l AS (
  SELECT file_name, line_number,
         list_transform(string_split(array_to_string(list_transform(
                          string_split(regexp_replace(line, '\r$', ''), '"'),
                          lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), ''), ','),
                        lambda x: replace(x, chr(1), ',')) AS f,
         regexp_extract(file_name, '([A-Za-z]+) [0-9]{4}\.csv$', 1) AS month
  FROM monthly_lines
  WHERE length(regexp_replace(line, '\s', '', 'g')) > 0 AND (line_number > 1 OR month = 'May'))
"""

EXTERNAL_MONTHLY_VIEW_SQL = _LINES + """
SELECT file_name, line_number, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4 FROM l
"""

UNIFY_MONTHLY_SALES_SQL = _LINES + r"""
SELECT file_name, line_number,
  CASE WHEN month = 'June' THEN
         CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(trim(f[1]), '%d/%m/%Y') AS DATE) END
       ELSE CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(f[1]), '%Y-%m-%d') AS DATE) END END AS sale_date,
  f[2] AS country,
  CASE WHEN regexp_full_match(trim(f[3]), '-?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS units,
  CASE WHEN month <> 'March' AND regexp_full_match(replace(trim(f[4]), ',', ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(replace(trim(f[4]), ',', '') AS DOUBLE) END AS revenue
FROM l
"""

MONTHLY_COUNTRY_TOTALS_SQL = "WITH u AS (" + UNIFY_MONTHLY_SALES_SQL + """)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, trim(country) AS country, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue
FROM u GROUP BY 1, 2
"""
