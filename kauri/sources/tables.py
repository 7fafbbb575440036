"""Scans of the input tables: one Parquet dataset per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose tables as temporary views so that SQL text can name them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
