"""Session construction and the shared locations jobs write to.

Jobs never invent machine-local folders. Tables go under the lake root, which
is the session setting ``spark.kauri.lake.dir`` or, when that is unset, a
``kauri_lake`` folder in ``spark.sql.warehouse.dir``. Checkpoints (lineage cuts
and streaming progress) go under ``spark.checkpoint.dir``; a session that lacks
it gets one below the lake root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.kauri.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "kauri",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's defaults.

    ``conf`` entries win over the defaults. On a cluster, leave ``master``
    unset so that the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake layers (raw, typed, published star, sinks)."""
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{_strip_scheme_slash(warehouse)}/kauri_lake"
    return _strip_scheme_slash(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set below the lake only if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{lake_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_CONF, root)
    return _strip_scheme_slash(root)


def new_run_id() -> str:
    """A unique id for one run of a job, used to name its output folders."""
    return uuid.uuid4().hex
