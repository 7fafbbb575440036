"""Keeping the typed sales lines current from daily files of new and corrected orders.

A load writes only what its new files bring. Reading puts the stored lines and the
loaded ones together: each order has the lines of the latest file that holds it, or
its stored lines if none does. So a daily load costs as much as its files, however
many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.functions.parsing import trimmed
from kauri.plans.star import SALES_COLUMNS, land_raw, refine, typed_lines
from kauri.sources.lake import layer_path, publish, read_all_published, source_key
from kauri.sources.tables import read_table

#: A semicolon and the field after it; semicolons between double quotes belong to the field.
FIELD = r';((?:[^;"]++|"[^"]*+(?:"|\z))*+)'


def daily_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_number, text, fields) of each line in the ``.csv`` files, headers and blank lines left out."""
    lines = (files.where(F.col("file_name").endswith(".csv"))
             .select("file_name", F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("place", "text"))
             .where((F.col("place") > 0) & (trimmed("text") != ""))
             .select("file_name", (F.col("place") + 1).alias("line_number"), F.regexp_replace("text", r"\r\z", "").alias("text")))
    inner = r'(?s)\A"(.*)"\z'
    return lines.withColumn("fields", F.transform(
        F.regexp_extract_all(F.concat(F.lit(";"), "text"), F.lit(FIELD), F.lit(1)),
        lambda f: F.when(f.rlike(inner), F.replace(F.regexp_extract(f, inner, 1), F.lit('""'), F.lit('"'))).otherwise(f)))


def current_lines(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each order's lines from the latest file that holds it; the stored lines of all other orders."""
    latest = loaded.groupBy("order_number").agg(F.max("file_name").alias("file_name"))
    return (stored.join(latest, "order_number", "left_anti").select(*SALES_COLUMNS)
            .unionByName(loaded.join(latest, ["order_number", "file_name"], "left_semi").select(*SALES_COLUMNS)))


def load_daily_sales_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the daily files that no earlier run has loaded, and return the sales lines as they then are.

    A line without exactly 13 fields is rejected and kept with its file name and
    line number. Accepted lines, rejected lines and the names of the loaded files
    are published together, so a load that stops halfway is simply done again.
    """
    target = layer_path(spark, "typed/daily_sales", source_key(root))
    files = read_table(spark, root, "landed_files").where(F.col("file_name").endswith(".csv"))
    done = read_all_published(spark, target, "files")
    if done is not None:
        files = files.join(done, "file_name", "left_anti")
    if not files.isEmpty():
        lines = daily_lines(files)
        whole = F.size("fields") == len(SALES_COLUMNS)
        raw = lines.where(whole).select("file_name", "line_number", *[F.col("fields")[i].alias(c) for i, c in enumerate(SALES_COLUMNS)])
        keep = ("file_name", "line_number")
        publish(spark, target, {
            "lines": refine(land_raw(raw, keep=keep), keep=keep),
            "rejected": lines.where(~whole).select("file_name", "line_number", "text"),
            "files": files.select("file_name"),
        })
    loaded = read_all_published(spark, target, "lines")
    stored = typed_lines(spark, root)
    return stored.select(*SALES_COLUMNS) if loaded is None else current_lines(stored, loaded)
