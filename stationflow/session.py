"""Session helpers: recommended settings and the shared scratch folder.

Jobs that must cut lineage or stage intermediate tables write below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; only a local-mode session
without the setting gets a fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Report jobs checkpoint a small per-file index; Spark removes this application's checkpoint files
    # once the frames that use them are gone, so the shared folder does not fill up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables, from ``spark.checkpoint.dir``.

    The folder is also registered with the SparkContext when it has none yet (the setting may have been
    made after the context started), so ``DataFrame.checkpoint`` writes there.
    """
    context = spark.sparkContext
    jdir = context._jsc.sc().getCheckpointDir()
    registered = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="stationflow-")
    if not registered:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root, unique for this run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
