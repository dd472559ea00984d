"""Session settings the pipeline relies on, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the parsing and reporting code depends on for correct results.
REQUIRED_CONF = {
    # Timestamps are read and rendered as UTC everywhere.
    "spark.sql.session.timeZone": "UTC",
    # A repeated JSON key keeps its last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect speed; applied when a caller asks for them.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Apply the settings the pipeline needs for correct results."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "disclosure-signals",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the required and performance settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**REQUIRED_CONF, **PERFORMANCE_CONF, "spark.ui.enabled": "false"}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return ensure_conf(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Jobs that need scratch space must fail loudly rather than fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
