"""Listing landed files as a table, and exposing a folder as a view in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, folder: str | None = None, name: str | None = None) -> DataFrame:
    """Files below ``root`` as a table of path, name, folder, size and modification time.

    The listing reads file metadata only (the ``content`` column is never
    selected, so no file body is loaded). ``folder`` keeps files whose parent
    folder path ends with it; ``name`` keeps files with that exact name.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    out = files.select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))
    if folder is not None:
        out = out.where(F.col("folder").endswith(folder.rstrip("/")))
    if name is not None:
        out = out.where(F.col("name") == name)
    return out


def single_file(files: DataFrame) -> str:
    """The one path in a file listing; no match or several matches is an error."""
    paths = [r["path"] for r in files.select("path").limit(2).collect()]
    if len(paths) != 1:
        raise FileNotFoundError(f"expected exactly one file, found {len(paths)}{'+' if len(paths) == 2 else ''}")
    return paths[0]


def register_external_csv(spark: SparkSession, view: str, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Expose an outside folder of delimited files as a view, without copying it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING csv "
              f"OPTIONS (path '{path}', sep '{sep}', header '{str(header).lower()}')")
    return spark.table(view)


def parameterized_query(spark: SparkSession, sql: str, args: dict[str, object]) -> DataFrame:
    """Run SQL text with named parameters bound as values, never spliced into the text."""
    return spark.sql(sql, args=args)
