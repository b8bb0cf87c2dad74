"""Spark session settings and the shared work folder.

The engine is a set of DataFrame functions; it never starts its own session
inside a job.  ``build_session`` is a convenience for command-line use and
tests: it applies the settings the jobs are tuned for (adaptive execution with
skew splitting, UTC session time, Arrow transfer for the few pandas steps).

Jobs that must cut lineage or keep streaming state write into the folder the
cluster names in ``spark.checkpoint.dir``.  ``work_folder`` reads that setting
from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins at run time:
# it turns a join into a broadcast only when the materialised side is small,
# splits skewed shuffle partitions, and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage per grid level and per decoded batch; let Spark
    # delete each one once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "aeroflux", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or an error if it is unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/aeroflux-{purpose}-{uuid.uuid4().hex[:12]}"
