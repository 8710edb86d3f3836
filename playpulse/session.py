"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: event clocks are UTC, JSON objects with a repeated
# key keep the last value (as common JSON parsers do), and adaptive execution
# re-plans joins, coalesces small shuffles and splits skewed partitions.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on; returns the same session."""
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``; jobs that need scratch space
    fail clearly when none is configured rather than writing to a local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for scratch data")
    return root.rstrip("/")
