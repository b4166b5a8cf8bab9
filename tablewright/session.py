"""Session construction and shared-storage locations.

Jobs never invent machine-local folders: anything that has to be materialised
(checkpoints, saved models, intermediate tables) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tablewright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` there
    when the cluster does not already name a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the running context first, then from ``spark.checkpoint.dir``.  A
    session in local mode (driver and executors are one process) without either
    gets a fresh private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        # the context stores a per-application sub-folder; use its parent
        return base.rsplit("/", 1)[0]
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tablewright-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, returning the context's folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_base(spark))
    return sc.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/tablewright/{name}-{uuid.uuid4().hex}"
