"""Writing lake tables: plain replacement and all-or-nothing publication.

``replace_table`` overwrites one table's folder, as a full reload does.

``publish`` writes a set of tables into a fresh version folder and only then
appends one commit record naming that version. Readers resolve the latest
commit record, so they see either the previous set of tables or the new set,
never a mix. A run that fails or stops before its commit leaves an orphan
version folder that no reader ever resolves; a rerun writes a new version.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.session import lake_root, new_run_id


def layer_path(spark: SparkSession, layer: str, name: str) -> str:
    return f"{lake_root(spark)}/{layer}/{name}"


def source_key(root: str) -> str:
    """Short stable key of an input location, to keep per-source state apart."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def replace_table(df: DataFrame, path: str) -> None:
    """Create the table at ``path`` or replace all of its rows and its schema."""
    df.write.mode("overwrite").parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there yet. Any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def sanitize_table_name(name: str) -> str:
    """Dots in a table name become underscores."""
    return name.replace(".", "_")


def _commits_path(root: str) -> str:
    return f"{root}/_commits"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            partition_by: list[str] | None = None) -> str:
    """Write every table into a new version under ``root``, then commit them together.

    Returns the committed version id.
    """
    version = new_run_id()
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{root}/v={version}/{name}")
    record = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), sorted(tables))],
        "version string, committed_at timestamp_ntz, tables array<string>")
    record.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The most recently committed version under ``root``, or None before the first commit."""
    commits = read_if_present(spark, _commits_path(root))
    if commits is None:
        return None
    row = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version").first()
    return None if row is None else row["version"]


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` from the given or the latest committed version."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{root}/v={version}/{name}")


def read_all_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of all committed versions together, for versions that add to each other; None before the first."""
    commits = read_if_present(spark, _commits_path(root))
    versions = [] if commits is None else [r["version"] for r in commits.select("version").collect()]
    return spark.read.parquet(*[f"{root}/v={v}/{name}" for v in versions]) if versions else None
